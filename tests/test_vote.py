"""Tests for voting on a hand-checkable example day, and for invariants that hold for any traffic."""

from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from namepoll import Traffic, Vote, VoteRules
from namepoll.definitions import load_sql_definition
from namepoll.operators.vote import rank_by_score
from namepoll.plans import voting
from namepoll.plans.inputs import load_vote, read_traffic
from namepoll.plans.lists import rolling_week_ranking
from namepoll.plans.manipulation import traffic_surges
from namepoll.sources.releases import ReleaseStore
from tests import awkward, worked_day
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    create_dataframe,
    collect_rounded_rows,
    collect_sorted_rows,
    write_tables,
)
from tests.worked_day import DAY


@pytest.fixture(scope="module")
def vote(spark, worked_dir):
    return load_vote(spark, worked_dir)


def test_eligibility_requires_both_thresholds_and_no_reverse_dns_marker(
    spark, worked_dir
):
    eligible_df = voting.eligible_domains(spark, worked_dir).drop("pdate")
    assert collect_sorted_rows(eligible_df) == [
        ("a.x.test", 100, 20),
        ("b.x.test", 60, 18),
        ("c.y.test", 15, 15),
    ]


def test_preferences_count_distinct_slots_per_client(vote):
    assert collect_rounded_rows(
        vote.preferences.select("ip", "domain", "ad", "nor_cnt", "mean")
    ) == [
        ("i1", "a.x.test", 36, 1.0, 0.5),
        ("i1", "b.x.test", 9, 0.6, 0.193649),
        ("i1", "c.y.test", 9, 0.6, 0.193649),
        ("i2", "a.x.test", 2, 0.4, 0.074536),
        ("i2", "b.x.test", 2, 0.4, 0.074536),
        ("i3", "c.y.test", 72, 0.8, 0.632456),
        ("i5", "a.x.test", 4, 0.316993, 0.093837),
    ]


def test_weights_use_all_forward_traffic_and_require_an_sld(vote):
    assert collect_rounded_rows(
        vote.weights.select("ip", "sum_cnt", "sld_cnt", "weight")
    ) == [
        ("i1", 48, 2, 1.0),
        ("i2", 6, 1, 0.561663),
        ("i3", 16, 2, 0.853224),
    ]


def test_ballots_break_ties_by_domain_and_exclude_clients_without_weight(vote):
    assert collect_rounded_rows(vote.ballots.select("ip", "index", "domain")) == [
        ("i1", 1, "a.x.test"),
        ("i1", 2, "b.x.test"),
        ("i1", 3, "c.y.test"),
        ("i2", 1, "a.x.test"),
        ("i2", 2, "b.x.test"),
        ("i3", 1, "c.y.test"),
    ]


@pytest.mark.parametrize(
    ("ballot_length", "expected"),
    [
        (1000, worked_day.EXPECTED_RANKING),
        (
            2,
            [
                ("a.x.test", 3.123325, 1),
                ("c.y.test", 1.706449, 2),
                ("b.x.test", 1.561663, 3),
            ],
        ),
        (
            1,
            [
                ("a.x.test", 1.561663, 1),
                ("c.y.test", 0.853224, 2),
                ("b.x.test", 0.0, 3),
            ],
        ),
    ],
)
def test_ranking_includes_domains_with_zero_score(vote, ballot_length, expected):
    ranking = replace(vote, rules=VoteRules(ballot_length=ballot_length)).ranking
    assert collect_rounded_rows(ranking.drop("pdate")) == sorted(expected)


def test_top_list_is_ranking_truncated_to_list_length(vote):
    top_list = replace(vote, rules=VoteRules(list_length=2)).top_list
    assert collect_rounded_rows(top_list.drop("pdate")) == sorted(
        worked_day.EXPECTED_RANKING[:2]
    )


def test_mathematically_equal_preferences_tie(spark):
    # 33 * ln(2) equals 11 * ln(8), but not in floating point.
    pairs = [("a", "x", 1, 33), ("b", "x", 7, 11), ("a", "y", 7, 11), ("b", "y", 1, 33)]
    pairs = [(DAY, *pair) for pair in [*pairs, ("c", "z", 100, 1)]]
    clients = [(DAY, ip, 8, 2, 2) for ip in "xy"]
    vote = Vote(
        create_dataframe(
            spark, pairs, "pdate date, domain string, ip string, req long, ad int"
        ),
        create_dataframe(
            spark,
            clients,
            "pdate date, ip string, sum_cnt int, sld_cnt int, name_bound int",
        ),
    )
    top_choices_df = vote.ballots.filter("index = 1").select("ip", "domain")
    assert collect_sorted_rows(top_choices_df) == [("x", "a"), ("y", "a")]


def test_ranking_distinguishes_scores_beyond_double_precision(spark):
    scores = [
        (DAY, domain, Decimal(f"5000000000.00000000000{last_digit}"))
        for domain, last_digit in ("a1", "b2")
    ]
    scores = create_dataframe(
        spark, scores, "pdate date, domain string, score decimal(33,12)"
    )
    assert collect_sorted_rows(rank_by_score(scores).drop("pdate")) == [
        ("a", 5e9, 2),
        ("b", 5e9, 1),
    ]


def test_long_ballot_awards_points_only_up_to_ballot_length(strained_spark):
    domains_df = strained_spark.range(1200).select(
        F.lit(DAY).alias("pdate"), F.expr("id as domain")
    )
    access_df = domains_df.selectExpr(
        "*", "'only' as sld", "'gateway' as ip", "2000 - domain as req"
    )
    ranking = Vote.on(
        Traffic(domains_df, access_df, access_df.withColumn("pnum", F.lit(0)))
    ).ranking
    expected = [
        (DAY, domain, max(1000.0 - domain, 0.0), domain + 1) for domain in range(1200)
    ]
    assert collect_rounded_rows(ranking) == expected


def test_total_score_equals_total_weighted_ballot_points(spark, awkward_dir):
    vote = load_vote(spark, awkward_dir, rules=VoteRules(ballot_length=5))
    ballots = defaultdict(list)
    for row in vote.ballots.collect():
        assert 0 < row.mean <= 1 and 0 < row.weight <= 1
        ballots[row.pdate, row.ip, row.weight].append(row["index"])
    expected_total = 0
    for (_, _, weight), positions in ballots.items():
        assert sorted(positions) == list(range(1, len(positions) + 1))
        expected_total += weight * sum([5, 4, 3, 2, 1][: len(positions)])
    assert sum(row.score for row in vote.ranking.collect()) == pytest.approx(
        expected_total
    )


def test_ranking_is_independent_of_row_order_and_partitioning(
    spark, strained_spark, awkward_dir
):
    traffic = read_traffic(strained_spark, awkward_dir)
    shuffled_traffic = replace(
        traffic,
        access=traffic.access.repartition(7).sortWithinPartitions(F.rand(1)),
        slots=traffic.slots.union(traffic.slots).repartition(5),
    )
    assert collect_sorted_rows(
        Vote.on(shuffled_traffic).ranking
    ) == collect_sorted_rows(load_vote(spark, awkward_dir).ranking)


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (voting.client_weights, "client_weights/pdate="),
        (voting.daily_full_ranking, "full_ranking/"),
    ],
)
def test_single_day_rerun_overwrites_only_its_partition(spark, tmp_path, job, folder):
    other_day = DAY + timedelta(1)
    out_dir = str(tmp_path / "out")
    data_dir = write_tables(tmp_path, worked_day.build_traffic_tables(DAY, other_day))
    job(spark, data_dir, out_dir)
    mtimes_before = {
        day: get_data_file_mtimes(f"{out_dir}/{folder}{day}")
        for day in (DAY, other_day)
    }

    assert job(spark, data_dir, out_dir, days=[DAY]).count() == 3
    assert (
        get_data_file_mtimes(f"{out_dir}/{folder}{other_day}")
        == mtimes_before[other_day]
        != {}
    )
    assert (
        get_data_file_mtimes(f"{out_dir}/{folder}{DAY}")
        .keys()
        .isdisjoint(mtimes_before[DAY])
    )


@pytest.mark.parametrize("job", [rolling_week_ranking, traffic_surges])
def test_single_day_run_reads_lookback_window(spark, awkward_dir, job):
    day = awkward.DAYS[3]
    expected_sql = (
        f"SELECT * FROM ({load_sql_definition(job.__name__)}) WHERE pdate = '{day}'"
    )
    assert (
        assert_matches_sql(
            job(spark, awkward_dir, days=[day]), awkward_dir, expected_sql
        )
        > 0
    )


def test_ranking_round_trips_through_release_store(spark, awkward_dir, tmp_path):
    ranking = voting.daily_full_ranking(spark, awkward_dir, str(tmp_path))
    assert collect_sorted_rows(
        ReleaseStore(spark, str(tmp_path)).read()
    ) == collect_sorted_rows(ranking)


@pytest.mark.parametrize(
    "bad", [{"ballot_length": 0}, {"ballot_length": 10**7}, {"list_length": 0}]
)
def test_invalid_rules_raise_value_error(bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        VoteRules(**bad)
