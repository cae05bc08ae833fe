"""Test that sketch estimates stay within their error bounds relative to exact counts."""

from collections import Counter, defaultdict
from math import ceil, floor

import pytest

from namepoll.definitions import load_sql_definition
from namepoll.plans import profiles
from tests import awkward
from tests.support import collect_sorted_rows, run_sql, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write the edge-case tables with cardinalities too high for any sketch to count exactly."""
    tables = awkward.tables()
    requests = [
        (f"n{i if i % 2 else i % 180}.test", f"c{i % 30_011}", day)
        for i, day in enumerate(awkward.DAYS[:1] * 60_000 + awkward.DAYS[1:2] * 20_000)
    ]
    access_rows = [
        ("popular.test", None, ip, 1, 1 + int(ip[1:]) % 977, day)
        for _, ip, day in requests
    ]
    slot_rows = [(domain, ip, 1, day, len(domain)) for domain, ip, day in requests]
    high_cardinality_tables = {
        "daily_access": tables["daily_access"] + access_rows,
        "interval_access": tables["interval_access"] + slot_rows,
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), high_cardinality_tables)


@pytest.fixture(params=["supplied_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_counts_within_tolerance(count_pairs):
    """Assert that at least 99% of errors are within max(5%, 2) and all are within max(15%, 3)."""
    errors = [(abs(estimate - exact), exact) for estimate, exact in count_pairs]
    assert all(error <= max(0.15 * exact, 3) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.99 * len(
        errors
    )


def test_hourly_cardinalities(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT pdate, hour, count(*), count(DISTINCT ip), count(DISTINCT domain),
                   count(DISTINCT (domain, ip))
            FROM (SELECT *, unnest([pnum // 6, -1]) AS hour
                  FROM ({load_sql_definition("counted_slots")}))
            GROUP BY ALL""",
    )
    estimated = profiles.approx_traffic_cardinalities(spark, data_dir).collect()
    row_pairs = list(zip(sorted(estimated), sorted(exact), strict=True))
    assert all(actual[:3] == expected[:3] for actual, expected in row_pairs)
    assert_counts_within_tolerance(
        pair for actual, expected in row_pairs for pair in zip(actual[3:], expected[3:])
    )


def test_period_reach(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""SELECT domain, count(DISTINCT pdate), sum(req), count(DISTINCT ip)
            FROM ({load_sql_definition("forward_access")}) GROUP BY ALL""",
    )
    estimated = profiles.approx_period_reach(spark, data_dir).collect()
    row_pairs = list(zip(sorted(estimated), sorted(exact), strict=True))
    assert all(
        actual[:3] == expected[:3] and actual.client_est >= 1
        for actual, expected in row_pairs
    )
    assert_counts_within_tolerance(
        (actual[3], expected[3]) for actual, expected in row_pairs
    )


def test_incremental_period_reach_matches_full_recompute(spark, awkward_dir, tmp_path):
    profiles.approx_period_reach(spark, awkward_dir, str(tmp_path), awkward.DAYS[:2])
    incremental_df = profiles.approx_period_reach(
        spark, awkward_dir, str(tmp_path), awkward.DAYS[1:]
    )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(
        profiles.approx_period_reach(spark, awkward_dir)
    )


def test_heavy_hitters(spark, data_dir):
    rows_per_day, exact_counts = Counter(), Counter()
    rows = run_sql(
        data_dir, "SELECT pdate, fqdn, client_ip FROM interval_access WHERE rtype = 1"
    )
    for day, domain, ip in (row for row in rows if None not in row):
        rows_per_day[day] += 1
        exact_counts.update([(day, "name", domain), (day, "client", ip)])
    heavy_hitters = {
        row[:3]: row for row in profiles.approx_heavy_hitters(spark, data_dir).collect()
    }
    assert {
        key for key in exact_counts if exact_counts[key] >= 0.005 * rows_per_day[key[0]]
    } <= heavy_hitters.keys()
    for key, row in heavy_hitters.items():
        assert row.day_rows == rows_per_day[row.pdate]
        assert exact_counts[key] >= 0.004 * row.day_rows
        assert abs(row.row_est - exact_counts[key]) <= 0.001 * row.day_rows


def test_volume_quantiles(spark, data_dir):
    values = defaultdict(list)
    for day, _, *stats in run_sql(
        data_dir, load_sql_definition("client_request_stats")
    ):
        for metric, value in zip(("max_cnt", "fqdn_cnt", "sum_cnt"), stats):
            values[day, metric].append(value)
    quantiles = profiles.approx_client_volume_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 5 * len(values)
    for day, metric, permille, estimate in quantiles:
        sorted_values = sorted(values[day, metric])
        min_rank = max(floor((permille - 1) * len(sorted_values) / 1000), 1)
        assert (
            estimate
            in sorted_values[
                min_rank - 1 : ceil((permille + 1) * len(sorted_values) / 1000)
            ]
        )
