"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namepoll.operators.skew import broadcast_if_small
from namepoll.sources.scratch import store


def deduplicate_by_key(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """Return one row per `key`, for operators that need a unique row identifier.

    Rows with a null key are dropped. Among duplicates, the row with the greatest `order_col` is
    kept. Only the key column is shuffled unless duplicates exist.
    """
    keyed = rows.filter(F.col(key).isNotNull())
    if keyed.groupBy(key).count().filter("count > 1").isEmpty():
        return keyed
    rank_col = unique_column_name(rows, "place")
    order = [F.col(order_col).desc(), F.to_json(F.struct("*"))]
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def counted(rows: DataFrame) -> DataFrame:
    """Materialise a narrow DataFrame and add a broadcast hint if its row count is small."""
    stored = store(rows)
    return broadcast_if_small(stored, stored.count())


def exclude_ids(rows: DataFrame, excluded: DataFrame, key: str) -> DataFrame:
    """Anti-join `rows` with `excluded` on `key`, preserving column order."""
    excluded_key = unique_column_name(rows, "unwanted")
    keys = counted(excluded.select(F.col(key).alias(excluded_key)))
    return rows.join(keys, F.col(key) == F.col(excluded_key), "left_anti")


def in_fold(key: str, fold_count: int, fold: int) -> Column:
    """Test fold membership by the CRC-32 of the key cast to string. Null keys match no fold."""
    return (F.crc32(F.col(key).cast("string")) % fold_count).eqNullSafe(fold)


def dealt_into_grid(
    rows: DataFrame, key: str, sizes: Sequence[str], tile_rows: Sequence[int], axis: int
) -> DataFrame:
    """Partition one side of a many-to-many join into a `tile_0` by `tile_1` grid.

    The `sizes` columns hold each side's row count for the row's group. Each row is hashed to one
    tile on its own `axis` and replicated along the other, so every pair shares exactly one tile.
    Each tile holds at most roughly `tile_rows` rows per side, regardless of group size.
    """
    tile_counts = [F.ceil(F.col(size) / limit) for size, limit in zip(sizes, tile_rows)]
    hashed_tile = F.pmod(F.xxhash64(key), tile_counts[axis])
    all_tiles = F.explode(F.sequence(F.lit(0), tile_counts[1 - axis] - 1))
    return (
        rows.withColumn(f"tile_{axis}", hashed_tile)
        .withColumn(f"tile_{1 - axis}", all_tiles)
        .drop(*sizes)
    )
