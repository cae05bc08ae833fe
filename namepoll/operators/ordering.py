"""Skew-tolerant row numbers and running sums for groups of any size.

A window function processes each group in a single task. These operators instead split the sorted
rows into evenly sized range partitions, compute results within each partition, and add offsets
from the preceding partitions.

For all operators, the `by` columns must be non-null and `order` must have no ties within a group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from namepoll.operators.skew import broadcast_if_small, skew_safe_join, split_hot_groups
from namepoll.sources.scratch import store

SortOrder = Sequence[Column | str]


def number_rows(
    rows: DataFrame, by: Sequence[str], order: SortOrder, name: str
) -> DataFrame:
    """Add 1-based row numbers within each group. Intended for a few large groups, such as days."""
    sorted_df = rows.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    return number_sorted_partitions(sorted_df, by, name)


def number_sorted_partitions(
    sorted_df: DataFrame, by: Sequence[str], name: str
) -> DataFrame:
    """Like `number_rows`, for input already range-partitioned and sorted, group keys first."""
    # Materialize to fix each row's partition; recomputing would sample different range boundaries.
    position_cols = {
        "_range": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    materialized_df = store(sorted_df.withColumns(position_cols), compression="zstd")
    partition_stats = materialized_df.groupBy(*by, "_range").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    cumulative_count = F.sum("_rows").over(_cumulative_window(by, ["_range"]))
    offsets = partition_stats.select(
        *by, "_range", (cumulative_count - F.col("_last")).alias("_shift")
    )
    row_number = (F.col("_serial") + F.col("_shift")).alias(name)
    return skew_safe_join(materialized_df, offsets, [*by, "_range"]).select(
        *sorted_df.columns, row_number
    )


def running_sums(
    rows: DataFrame, by: Sequence[str], order: SortOrder, sums: Mapping[str, Column]
) -> DataFrame:
    """Add the named running sums, including the current row. Intended for a few large groups."""
    partitioned_df = rows.repartitionByRange(*by, *order)
    materialized_df = store(
        partitioned_df.withColumn("_range", F.spark_partition_id()), compression="zstd"
    )
    partition_totals = materialized_df.groupBy(*by, "_range").agg(
        *(F.sum(sums[name]).alias(name) for name in sums)
    )
    offset_window = _cumulative_window(by, ["_range"])
    offsets = partition_totals.select(
        *by,
        "_range",
        *((F.sum(name).over(offset_window) - F.col(name)).alias(name) for name in sums)
    )
    partition_window = _cumulative_window([*by, "_range"], order)
    totals = [
        (F.col(name) + F.sum(sums[name]).over(partition_window)).alias(name)
        for name in sums
    ]
    return skew_safe_join(materialized_df, offsets, [*by, "_range"]).select(
        *rows.columns, *totals
    )


def number_rows_by_group(
    rows: DataFrame,
    groups: DataFrame,
    by: Sequence[str],
    size: str,
    order: SortOrder,
    name: str,
    subgroup_cols: Sequence[str] = (),
) -> DataFrame:
    """Like `number_rows`, for many groups. Only hot groups are range-partitioned.

    `groups` has one row per group, with an upper bound on its row count in the `size` column. Its
    columns are joined to the result, and rows with no matching group are dropped. `subgroup_cols`
    names columns of `rows` that split each group into independently numbered subgroups.
    """
    regular_df, hot_df = split_hot_groups(rows, groups, by, size)
    result = _apply_window_functions(
        regular_df, groups, by, order, {name: F.row_number()}, subgroup_cols
    )
    result = result.withColumn(name, F.col(name).cast("bigint"))
    if hot_df is None:
        return result
    return result.unionByName(number_rows(hot_df, [*by, *subgroup_cols], order, name))


def number_top_rows_by_group(
    rows: DataFrame,
    groups: DataFrame,
    by: Sequence[str],
    size: str,
    score: Column,
    ties: SortOrder,
    count: int,
    name: str,
    subgroup_cols: Sequence[str] = (),
) -> DataFrame:
    """Like `number_rows_by_group`, with row numbers capped at `count + 1`.

    Rows are ordered by `score` descending, then by `ties`. In hot groups, only rows that score at
    least as high as the row ranked `count` are shuffled and sorted.
    """
    keys = [*by, *subgroup_cols]
    order = [score.desc(), *ties]
    overflow_rank = F.lit(count + 1).cast("bigint")
    regular_df, hot_df = split_hot_groups(rows, groups, by, size)
    result = _apply_window_functions(
        regular_df, groups, by, order, {name: F.row_number()}, subgroup_cols
    )
    if hot_df is not None:
        with_cutoffs_df = hot_df.join(
            _compute_cutoffs(hot_df, keys, score, count), keys
        )
        meets_cutoff = F.col("_bar").isNull() | (score >= F.col("_bar")).eqNullSafe(
            True
        )
        top_df = number_rows(
            store(with_cutoffs_df.filter(meets_cutoff).drop("_bar")), keys, order, name
        )
        remaining_df = (
            with_cutoffs_df.filter(~meets_cutoff)
            .drop("_bar")
            .withColumn(name, overflow_rank)
        )
        result = result.unionByName(top_df).unionByName(remaining_df)
    return result.withColumn(name, F.least(name, overflow_rank))


def running_sums_by_group(
    rows: DataFrame,
    groups: DataFrame,
    by: Sequence[str],
    size: str,
    order: SortOrder,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Like `running_sums`, for many groups. See `number_rows_by_group` for `groups` and `size`."""
    regular_df, hot_df = split_hot_groups(rows, groups, by, size)
    result = _apply_window_functions(
        regular_df, groups, by, order, {name: F.sum(sums[name]) for name in sums}
    )
    return (
        result
        if hot_df is None
        else result.unionByName(running_sums(hot_df, by, order, sums))
    )


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: SortOrder, count: int, name: str
) -> DataFrame:
    """Return the first `count` rows of each group, numbered from 1.

    When `count` is within the window group limit threshold, Spark applies the per-group limit in
    each task before the shuffle.
    """
    threshold = int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if count <= threshold:
        numbered_df = rows.withColumn(
            name, F.row_number().over(_cumulative_window(by, order))
        )
    else:
        numbered_df = number_rows(rows, by, order, name)
    return numbered_df.filter(F.col(name) <= count).withColumn(
        name, F.col(name).cast("int")
    )


def _compute_cutoffs(
    rows: DataFrame, by: Sequence[str], score: Column, count: int
) -> DataFrame:
    """Use a histogram to find `_bar`, the score of the last of each group's top `count` rows."""
    histogram = rows.groupBy(*by, score.alias("_bar")).agg(F.count("*").alias("_rows"))
    preceding_count = F.sum("_rows").over(
        _cumulative_window(by, [F.desc("_bar")])
    ) - F.col("_rows")
    top_scores = histogram.withColumn("_ahead", preceding_count).filter(
        F.col("_ahead") < count
    )
    cutoffs = store(
        top_scores.groupBy(*by).agg(F.max_by("_bar", "_ahead").alias("_bar"))
    )
    return broadcast_if_small(cutoffs, cutoffs.count())


def _apply_window_functions(
    rows: DataFrame,
    groups: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    functions: Mapping[str, Column],
    subgroup_cols: Sequence[str] = (),
) -> DataFrame:
    """Join the columns of `groups` and apply the window functions over each group.

    The join's output partitioning satisfies the window, and input already bucketed by group is
    not shuffled. The window key starts with a hash because comparing hashes is much faster than
    comparing strings with a common prefix.
    """
    window_keys = ["_lead", *by, *subgroup_cols]
    group_hash = F.xxhash64(*by, *subgroup_cols)
    window_cols = {
        name: function.over(_cumulative_window(window_keys, order))
        for name, function in functions.items()
    }
    joined_df = rows.join(groups.hint("shuffle_hash"), list(by))
    output_cols = dict.fromkeys([*by, *rows.columns, *window_cols, *groups.columns])
    return (
        joined_df.withColumn("_lead", group_hash)
        .withColumns(window_cols)
        .select(*output_cols)
    )


def _cumulative_window(by: Sequence[str], order: SortOrder) -> WindowSpec:
    window = Window.partitionBy(*by).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
