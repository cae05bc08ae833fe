"""Test jobs against hand-computed results for a synthetic election, independently of the SQL.

The five clients have weights 1, 1/2, 1/2, 1/4 and 1/4, and ballots ABC, BA, B, C and A. So B
scores 999 + 500 + 500, A 1000 + 499.5 + 250 and C 998 + 250.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import log, sqrt

import numpy as np
import pytest

from namepoll import VoteRules
from namepoll.catalog import JOBS
from namepoll.definitions import load_sql_definition
from namepoll.plans.method import rank_confidence_intervals
from tests.support import assert_same_rows, run_sql, write_tables

A, B, C = "a.x.test", "b.x.test", "c.y.test"
P = "10.0.0.1"
Q = "10.0.1.1"
R = "10.0.1.2"
S = "10.0.2.1"
T = "10.0.3.1"
THURSDAY = date(2024, 2, 29)
FRIDAY = date(2024, 3, 1)
SUNDAY = date(2024, 3, 3)
DAY, NEXT_DAY = date(2024, 3, 4), date(2024, 3, 6)

# Fields: client IP, domain, SLD, request count and active slots.
BUSIEST_CLIENT_VISITS = [
    (P, A, "1", 15, range(6)),
    (P, B, "2", 113, [0, 72]),
    (P, C, "3", 127, [0]),
]
OTHER_VISITS_BY_DAY = {
    DAY: [(Q, B, 8), (Q, A, 7), (R, B, 15), (S, C, 1), (T, A, 1)],
    # R is inactive, Q reorders its ballot, S switches domain and T's volume raises its weight to 1/2.
    NEXT_DAY: [(Q, A, 8), (Q, B, 7), (S, A, 1), (T, A, 15)],
}
VISITS = [
    (day, *visit) for day in OTHER_VISITS_BY_DAY for visit in BUSIEST_CLIENT_VISITS
] + [
    (day, ip, name, "1", requests, [0])
    for day in OTHER_VISITS_BY_DAY
    for ip, name, requests in OTHER_VISITS_BY_DAY[day]
]
ARCHIVED_RANKS = {
    THURSDAY: {A: 2, B: 10, C: 30},
    FRIDAY: {A: 8, B: 11},
    SUNDAY: {A: 1, B: 100, C: 30},
}
TABLES = {
    "daily_trends": [
        (name, 1, 15, 15, day) for day in OTHER_VISITS_BY_DAY for name in (A, B, C)
    ],
    "daily_access": [
        (name, sld, ip, 1, count, day) for day, ip, name, sld, count, _ in VISITS
    ],
    "interval_access": [
        (name, ip, 1, day, slot)
        for day, ip, name, _, _, slots in VISITS
        for slot in slots
    ],
    "ranking_archive": [
        (day, f"{name}\t1.0\t{rank}")
        for day, ranks in ARCHIVED_RANKS.items()
        for name, rank in ranks.items()
    ],
    "client_reviews": [
        (1, P, "ordinary", DAY),
        (2, P, "automated", DAY),
        (3, S, "automated", FRIDAY),
        (4, S, "unclear", SUNDAY),
        (5, R, "automated", NEXT_DAY),
    ],
    "domain_categories": [
        ("X.test", True, "news"),
        ("test", True, "ads"),
        ("y.test", False, "video"),
        (A, True, None),
    ],
    "peer_lists": [("other", DAY, 1, C.upper()), ("other", DAY, 4, "d.test")],
    "suffix_rules": [],
    "customer": [(1, 1), (2, 2)],
    "orders": [(1, 1), (2, 2)],
    "part": [(9, "1"), (10, "2"), (11, "3")],
    "lineitem": [
        (*line, datetime(2024, 1, 1))
        for line in [(1, 9, 85), (1, 10, 85), (1, 11, 85.9), (2, 11, 15), (3, 9, 9)]
    ],
}

SINGLE_DAY_PARAMS = {"days": [DAY]}
SUBNET_WEIGHT = sqrt(log(31) / log(256) / 2)

# Job name -> (arguments, expected rows). Single-day cases omit the leading `pdate` column.
CASES = {
    "daily_full_ranking": (
        SINGLE_DAY_PARAMS,
        [(B, 1999.0, 1), (A, 1749.5, 2), (C, 1248.0, 3)],
    ),
    "vote_summaries": (SINGLE_DAY_PARAMS, [(5, 8, 0, 3)]),
    "pairwise_majorities": (
        SINGLE_DAY_PARAMS,
        [(B, A, 1.0, 1.25, True), (B, C, 2.0, 0.25, False), (A, C, 1.75, 0.25, False)],
    ),
    "manipulation_cost": (
        SINGLE_DAY_PARAMS,
        [
            (1, "lightest", 1999.0, 0.25, 8),
            (1, "median", 1999.0, 0.5, 4),
            (1, "heaviest", 1999.0, 1.0, 2),
        ],
    ),
    "vote_concentration": (
        SINGLE_DAY_PARAMS,
        [
            (A, 3, 3, 1000 / 1749.5, (1000**2 + 499.5**2 + 250**2) / 1749.5**2, 1),
            (B, 3, 2, 1000 / 1999, (999**2 + 1000**2) / 1999**2, 2),
            (C, 2, 2, 998 / 1248, (998**2 + 250**2) / 1248**2, 1),
        ],
    ),
    "score_explanations": (
        SINGLE_DAY_PARAMS | {"count": 1},
        [
            (A, 1, P, 1, 1000.0, 1000 / 1749.5),
            (B, 1, P, 2, 999.0, 999 / 1999),
            (C, 1, P, 3, 998.0, 998 / 1248),
        ],
    ),
    "subnet_voter_ranking": (
        SINGLE_DAY_PARAMS,
        [
            (A, 1250 + 999 * SUBNET_WEIGHT, 1),
            (B, 999 + 1000 * SUBNET_WEIGHT, 2),
            (C, 1248.0, 3),
        ],
    ),
    "ranking_without_flagged_clients": (
        SINGLE_DAY_PARAMS,
        [(B, 1, 2000.0, 1), (A, 2, 999 + 500.0, 2), (C, 3, None, None)],
    ),
    "forged_traffic_trials": (
        SINGLE_DAY_PARAMS
        | {"attackers": [2], "requests": [15, 65535], "cover_names": [0]},
        [
            (2, 15, 0, 0.5, 1000.0, 4, 3, 4),
            (2, 65535, 0, sqrt(0.5), 2000 * sqrt(0.5), 1, 1, 4),
        ],
    ),
    "category_top_lists": (
        SINGLE_DAY_PARAMS,
        [
            ("news", B, 1999.0, 1, 1),
            ("news", A, 1749.5, 2, 2),
            ("ads", C, 1248.0, 3, 1),
        ],
    ),
    "one_name_per_site_list": (
        SINGLE_DAY_PARAMS,
        [(B, "x.test", 2, 1999.0, 1, 1), (C, "y.test", 1, 1248.0, 3, 2)],
    ),
    "consensus_top_list": (
        SINGLE_DAY_PARAMS,
        [
            (C, 2, 1, 4 / 3, 1),
            (B, 1, 1, 1.0, 2),
            (A, 1, 2, 0.5, 3),
            ("d.test", 1, 4, 0.25, 4),
        ],
    ),
    # With one-hour slots, the busiest client's ballot becomes BCA.
    "slot_length_sweep": (
        SINGLE_DAY_PARAMS | {"minutes": [60]},
        [(60, B, 2000.0, 1), (60, A, 1747.5, 2), (60, C, 1249.0, 3)],
    ),
    # When volume dominates, P's ballot becomes CBA. By duration alone, Q's tie resolves to AB.
    "preference_formula_comparison": (
        SINGLE_DAY_PARAMS,
        [
            (formula, *row)
            for formula, scores in {
                "geometric": (1999.0, 1749.5, 1248.0),
                "duration": (1998.5, 1750.0, 1248.0),
                "volume": (1999.0, 1747.5, 1250.0),
                "arithmetic": (1999.0, 1747.5, 1250.0),
            }.items()
            for row in zip((B, A, C), scores, (1, 2, 3))
        ],
    ),
    "score_change_attribution": (
        {},
        [
            (NEXT_DAY, A, DAY, 500.5, 0.0, 250.0, 0.5, 250.0),
            (NEXT_DAY, B, DAY, -500.5, -500.0, 0.0, -0.5, 0.0),
            (NEXT_DAY, C, DAY, -250.0, 0.0, -250.0, 0.0, 0.0),
        ],
    ),
    # The first nation has weight 1 and equal preference for all parts; the second has weight 1/2.
    "purchase_vote_ranking": (
        {"rules": VoteRules(min_clients=1)},
        [(11, 998 + 500.0, 1), (9, 1000.0, 2), (10, 999.0, 3)],
    ),
    "rank_tier_spells": (
        {},
        [
            (A, THURSDAY, None, 10, 3),
            (B, THURSDAY, FRIDAY, 10, 1),
            (B, FRIDAY, None, 100, 2),
            (C, THURSDAY, FRIDAY, 100, 1),
            (C, SUNDAY, None, 100, 1),
        ],
    ),
    "rank_volatility": (
        {},
        [
            (A, 3, 2.0, sqrt(86) / 3, 6.5, 3),
            (B, 3, 11.0, sqrt(16022) / 3, 45.0, 3),
            (C, 2, 30.0, 0.0, None, 1),
        ],
    ),
    "weekend_rank_shift": (
        {},
        [
            (A, 2, 1, 4.0, 1.0, 4.0),
            (B, 2, 1, sqrt(110), 100.0, sqrt(110) / 100),
            (C, 1, 1, 30.0, 30.0, 1.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("election"), TABLES)

    def run_job(job):
        job_kwargs, _ = CASES[job]
        result_df = JOBS[job](spark, data_dir, **job_kwargs)
        return (
            result_df.drop("pdate") if "days" in job_kwargs else result_df
        ).collect()

    with ThreadPoolExecutor(5) as pool:
        yield {job: pool.submit(run_job, job) for job in CASES}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES)
def test_job_matches_hand_computed_rows(results, job):
    assert_same_rows(results[job].result(), CASES[job][1])


def test_rank_confidence_intervals_cover_bootstrap_ranks(spark, supplied_dir):
    [(day,)] = run_sql(supplied_dir, "SELECT max(pdate) FROM daily_trends")
    intervals = sorted(rank_confidence_intervals(spark, supplied_dir, [day]).collect())
    ballots_sql = (
        f"SELECT domain, ip, borda FROM ({load_sql_definition('weighted_ballots')})"
    )
    domains, clients, points = zip(
        *run_sql(supplied_dir, f"{ballots_sql} WHERE pdate = '{day}'")
    )
    domain_ids, client_ids = (
        np.unique(keys, return_inverse=True)[1] for keys in (domains, clients)
    )

    rng, covered = np.random.default_rng(0), []
    for _ in range(50):
        scores = np.bincount(
            domain_ids,
            rng.poisson(1, client_ids.max() + 1)[client_ids] * np.array(points),
        )
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        covered += [
            row.best_rank <= rank <= row.worst_rank
            for row, rank in zip(intervals, ranks)
        ]
    assert 0.88 <= np.mean(covered) <= 0.99
