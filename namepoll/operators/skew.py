"""Skew-safe joins for data in which one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.sources.scratch import store

# One task sorts a group of the default size in about a second, which is faster than splitting it.
HOT_GROUP_SETTING = "spark.namepoll.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 200_000

# Broadcast limit for tables with short keys and a known row count.
_MAX_BROADCAST_ROWS = 500_000

# Target number of rows from one side per tile (salt bucket) of a many-to-many join.
_TILE_ROWS = 256


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(HOT_GROUP_SETTING, str(_DEFAULT_HOT_GROUP_ROWS)))


def skew_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    The lookup table is materialized first, so Spark broadcasts it if it is small. Otherwise both
    sides come directly from a shuffle, the only plan shape in which adaptive query execution (AQE)
    splits a hot key across tasks. AQE does not do so when a side is an aggregation on the join keys.
    """
    return df.join(store(lookup), list(keys), how)


def with_daily_totals(
    df: DataFrame, *agg_exprs: Column, of: DataFrame | None = None
) -> DataFrame:
    """Add daily aggregates to each row, computed from `of` if given and from `df` otherwise.

    The aggregates have one row per day, so they are broadcast. Because this is an outer join on a
    unique key, the optimizer eliminates it when none of the aggregates are used.
    """
    daily_totals = (df if of is None else of).groupBy("pdate").agg(*agg_exprs)
    return df.join(F.broadcast(daily_totals), "pdate", "left")


def fits_broadcast(row_count: int) -> bool:
    """Return whether a table with short keys and this many rows is small enough to broadcast."""
    return row_count <= _MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is within the limit; otherwise return `df` unchanged."""
    return F.broadcast(df) if fits_broadcast(row_count) else df


def split_hot_groups(
    df: DataFrame, groups: DataFrame, group_keys: Sequence[str], size_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows of regular groups and rows of hot groups (None if no group is hot).

    `groups` has one row per group, with an upper bound on its row count in `size_col`. The hot
    rows also get the columns of `groups`.
    """
    hot_groups = groups.filter(
        F.col(size_col) > get_hot_group_threshold(df.sparkSession)
    )
    hot_group_count = hot_groups.count()
    if not hot_group_count:
        return df, None
    hot_groups = broadcast_if_small(hot_groups, hot_group_count)
    return df.join(hot_groups, list(group_keys), "left_anti"), df.join(
        hot_groups, list(group_keys)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Run a salted many-to-many join that distributes hot keys across tasks.

    Each key's left rows are assigned to tiles (salt buckets) by hashing the `spread_by` column.
    Each right row is replicated to every tile of its key.
    """
    tile_counts = store(
        left.groupBy(*keys).agg(tile_count(F.count("*")).alias("_tiles"))
    )
    salt = F.pmod(F.xxhash64(spread_by), "_tiles")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1))
    salted_left = (
        left.join(tile_counts, list(keys)).withColumn("_tile", salt).drop("_tiles")
    )
    replicated_right = (
        right.join(tile_counts, list(keys))
        .withColumn("_tile", all_salts)
        .drop("_tiles")
    )
    return salted_left.join(replicated_right, [*keys, "_tile"]).drop("_tile")


def tile_count(group_size: Column) -> Column:
    """Return the number of tiles to split a group into for a many-to-many join."""
    return F.ceil(group_size / _TILE_ROWS)


def shard_count(spark: SparkSession, group_size: Column) -> Column:
    """Return the number of salted shards needed to keep each within the hot group threshold."""
    return F.ceil(group_size / get_hot_group_threshold(spark))
