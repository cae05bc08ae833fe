"""Test distributed row numbering, running sums and rank correlations against brute force."""

from itertools import accumulate, combinations, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from namepoll.operators import ordering
from namepoll.operators.correlation import compute_kendall, compute_spearman
from namepoll.operators.skew import tiled_join
from tests.support import assert_same_rows, create_dataframe

SCHEMA = "team string, id int, value long"


@pytest.fixture(scope="module")
def rows():
    """Return skewed data with many ties: a hot key (a third of rows), many small groups and a singleton."""
    rng = Random(11)
    teams = [*["hot"] * 1200, *(f"t{rng.randrange(200)}" for _ in range(2399)), ""]
    return [
        (team, row_id, rng.choice([0, 0, -4, row_id]))
        for row_id, team in enumerate(teams)
    ]


def value_desc_ordering():
    return [F.col("value").desc(), "id"]


def reference_row_numbers_and_running_sums(rows):
    """Yield each row with its row number and running sum within its group."""
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[2], row[1]))
    for _, group in groupby(sorted_rows, key=lambda row: row[0]):
        group = list(group)
        totals = accumulate(value for _, _, value in group)
        yield from (
            (*row, row_number, total)
            for row_number, (row, total) in enumerate(zip(group, totals), 1)
        )


@pytest.fixture(params=["spark", "strained_spark"])
def frame(request, rows):
    return create_dataframe(request.getfixturevalue(request.param), rows, SCHEMA)


def test_row_numbering(frame, rows):
    expected = [row[:4] for row in reference_row_numbers_and_running_sums(rows)]
    assert_same_rows(
        ordering.number_rows(frame, ["team"], value_desc_ordering(), "at").collect(),
        expected,
    )
    group_sizes_df = frame.groupBy("team").count()
    by_group_df = ordering.number_rows_by_group(
        frame, group_sizes_df, ["team"], "count", value_desc_ordering(), "at"
    )
    assert_same_rows(by_group_df.drop("count").collect(), expected)


def test_running_sums(frame, rows):
    sum_exprs = {"at": F.lit(1), "total": F.col("value")}
    running_sums_df = ordering.running_sums(
        frame, ["team"], value_desc_ordering(), sum_exprs
    )
    assert_same_rows(
        running_sums_df.collect(), reference_row_numbers_and_running_sums(rows)
    )
    group_sizes_df = frame.groupBy("team").count()
    by_group_df = ordering.running_sums_by_group(
        frame, group_sizes_df, ["team"], "count", value_desc_ordering(), sum_exprs
    )
    assert_same_rows(
        by_group_df.drop("count").collect(),
        reference_row_numbers_and_running_sums(rows),
    )


@pytest.mark.parametrize("count", [3, 1100])
def test_top_n_per_group(spark, rows, count):
    top_df = ordering.top_n_per_group(
        create_dataframe(spark, rows, SCHEMA),
        ["team"],
        value_desc_ordering(),
        count,
        "at",
    )
    assert_same_rows(
        top_df.collect(),
        [
            row[:4]
            for row in reference_row_numbers_and_running_sums(rows)
            if row[3] <= count
        ],
    )


def test_tiled_join_matches_inner_join(frame):
    right_df = frame.filter("id % 97 = 0").select("team", F.col("id").alias("other"))
    joined_df = tiled_join(frame, right_df, ["team"], "id")
    assert_same_rows(joined_df.collect(), frame.join(right_df, "team").collect())


def test_kendall_counts_every_pair(strained_spark):
    rng = Random(2)
    groups = {
        "ties": [(rng.randrange(6), rng.randrange(6)) for _ in range(80)],
        "wide": [
            (rank, rng.randrange(10 ** rng.randrange(1, 19))) for rank in range(300)
        ],
        "reversed": [(rank, 50 - rank) for rank in range(50)],
        "single": [(1, 1)],
    }
    expected = []
    for group, points in groups.items():
        signs = [(a - c) * (b - d) for (a, b), (c, d) in combinations(points, 2)]
        concordant = sum(sign > 0 for sign in signs)
        discordant = sum(sign < 0 for sign in signs)
        tau = (concordant - discordant) / len(signs) if signs else None
        expected.append((group, len(points), concordant, discordant, tau))
    points = [(group, *point) for group in groups for point in groups[group]]
    points = create_dataframe(strained_spark, points, "list string, old long, new long")
    assert_same_rows(
        compute_kendall(points, ["list"], "old", "new").collect(), expected
    )


def test_spearman_reranks_common_items(spark):
    points = [("x", "a", 1, 70), ("x", "b", 5, 9), ("x", "c", 5, 80), ("y", "a", 3, 3)]
    points = create_dataframe(
        spark, points, "list string, item string, own int, peer int"
    )
    rho_df = compute_spearman(points, ["list"], "own", "peer", "item")
    assert_same_rows(rho_df.collect(), [("x", 3, 0.5), ("y", 1, None)])


@pytest.mark.parametrize("count", [3, 500, 1100, 5000])
def test_top_row_numbers_are_exact_with_ties_and_nulls(strained_spark, rows, count):
    df = create_dataframe(strained_spark, rows, SCHEMA)
    group_sizes_df = df.groupBy("team").count()
    score = F.nullif("value", F.lit(-4))
    numbered_df = ordering.number_top_rows_by_group(
        df, group_sizes_df, ["team"], "count", score, ["id"], count, "at"
    )
    expected = [
        (*row[:3], min(row[3], count + 1))
        for row in reference_row_numbers_and_running_sums(rows)
    ]
    assert_same_rows(numbered_df.drop("count").collect(), expected)
