"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu et al., 2012).

Data vectors are augmented with a coordinate that equalises their norms, and queries with a zero.
A larger inner product then means a smaller distance, so the triangle inequality applies.
Queries and data are partitioned by nearest pivot. Per-cell statistics bound the distance from any
query in a cell to its k-th neighbour, which determines the data each group of cells must search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.llm.batches import (
    Columns,
    batch_to_columns,
    expand_runs,
    map_batches,
    map_groups,
)
from namepoll.llm.rows import counted, dealt_into_grid, deduplicate_by_key
from namepoll.operators.ordering import top_n_per_group
from namepoll.operators.skew import broadcast_if_small
from namepoll.sources.scratch import store

# Bounds are widened by this fraction of the largest norm, which far exceeds their rounding errors.
_DISTANCE_TOLERANCE = 1e-6
_QUERY_BATCH_SIZE = 256
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


@dataclass(frozen=True)
class SearchLayout:
    """Partitioning settings for the search. These do not affect the result."""

    pivots: int = 256
    tile_queries: int = 2048
    tile_vectors: int = 8192


def quantise_embedding(embedding: Column, scale: int) -> Column:
    """Return floor(scale * x) per component; null if the vector or any x is null or non-finite."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    is_valid = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_valid, F.transform(scaled, lambda x: F.floor(x)))


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, layout: SearchLayout = SearchLayout()
) -> DataFrame:
    """Return each query's top `k` inner products with `data`, as `query_id, rank, vec_id, score`.

    Both inputs have `vec_id` and an integer `vector`. A query never matches the row with its own
    id, ties go to the smaller id, and all candidates are returned if there are fewer than `k`.
    Vectors that are null or contain a null are dropped, and shorter vectors are zero-padded. Rows
    are deduplicated with `deduplicate_by_key`. Raises OverflowError if scores could exceed 64 bits.
    """
    spark, queries, data = (
        data.sparkSession,
        _clean_vectors(queries),
        _clean_vectors(data),
    )
    (query_width, query_norm), (width, data_norm) = _max_dimension_and_norm(
        queries
    ), _max_dimension_and_norm(data)
    if query_norm is None or data_norm is None:
        return spark.createDataFrame([], _RESULT_SCHEMA)
    if query_norm * data_norm >= 2**62:
        raise OverflowError("the vectors are too long for 64-bit inner products")
    width = max(width, query_width, 1)

    sample = data.orderBy(F.xxhash64("vec_id")).limit(layout.pivots).toArrow()
    pivots = np.unique(
        _augment_vectors(_to_matrix(sample["vector"], width), data_norm), axis=0
    )
    data, queries = _assign_cells(data, pivots, data_norm), _assign_cells(
        queries, pivots, 0
    )
    cell_groups, cell_bounds = _plan_search(
        queries, data, pivots, k, layout, _DISTANCE_TOLERANCE * (data_norm + query_norm)
    )
    queries = queries.join(cell_groups, "cell")
    data = data.join(cell_bounds, "cell").filter("distance >= least_distance")

    group_sizes = counted(
        queries.groupBy("group")
        .agg(F.count("*").alias("asking"))
        .join(data.groupBy("group").agg(F.count("*").alias("offered")), "group")
    )
    tiled_sides = [
        dealt_into_grid(
            side.select("group", "vec_id", "vector").join(group_sizes, "group"),
            "vec_id",
            ["asking", "offered"],
            [layout.tile_queries, layout.tile_vectors],
            axis,
        ).withColumn("is_query", F.lit(axis == 0))
        for axis, side in enumerate([queries, data])
    ]
    search = partial(
        _search_tile,
        k,
        width,
        np.float64 if query_norm * data_norm < 2**52 else np.int64,
    )
    candidates = map_groups(
        tiled_sides[0].unionByName(tiled_sides[1]),
        ["group", "tile_0", "tile_1"],
        search,
        "query_id long, vec_id long, score long",
    )
    top_k = top_n_per_group(
        candidates, ["query_id"], [F.col("score").desc(), "vec_id"], k, "rank"
    )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(rows: DataFrame) -> DataFrame:
    typed_rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_rows = typed_rows.filter(F.forall("vector", lambda x: x.isNotNull()))
    return deduplicate_by_key(store(valid_rows), "vec_id", "vector")


def _max_dimension_and_norm(rows: DataFrame) -> tuple[int | None, float | None]:
    """Return the maximum dimension and maximum L2 norm across all vectors."""
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.agg(F.max(F.size("vector")), F.sqrt(F.max(squared_norm))).first()


def _assign_cells(rows: DataFrame, pivots: np.ndarray, norm: float) -> DataFrame:
    """Materialise the rows with their nearest pivot as `cell` and their `distance` to it."""

    def assign_nearest_pivot(batch: pa.RecordBatch) -> Columns:
        points = _augment_vectors(
            _to_matrix(batch["vector"], pivots.shape[1] - 1), norm
        )
        distances = _pairwise_distances(points, pivots)
        return batch_to_columns(batch) | {
            "cell": distances.argmin(1),
            "distance": distances.min(1),
        }

    schema = "vec_id long, vector array<long>, cell int, distance double"
    return store(map_batches(rows, "vector", assign_nearest_pivot, schema))


def _plan_search(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    k: int,
    layout: SearchLayout,
    tolerance: float,
) -> tuple[DataFrame, DataFrame]:
    """Return each query cell's `group` and the minimum pivot distance per group and data cell.

    A group can skip data closer to its pivot than that minimum. The collected statistics have one
    row per query cell and k + 1 per data cell, where the extra row allows for a self-match.
    """
    pivot_distances = _pairwise_distances(pivots, pivots)
    cell_stats = sorted(
        queries.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    )
    nearest = top_n_per_group(
        data.drop("vector"), ["cell"], ["distance", "vec_id"], k + 1, "place"
    )
    nearest_cells, nearest_distances = map(
        list, zip(*nearest.select("cell", "distance").collect())
    )

    groups = _group_cells(
        {cell: size for cell, size, _ in cell_stats},
        pivot_distances,
        layout.tile_queries,
    )
    lower_bounds = np.full((max(groups.values()) + 1, len(pivots)), np.inf)
    for cell, _, radius in cell_stats:
        upper_bounds = np.sort(
            radius + pivot_distances[cell, nearest_cells] + nearest_distances
        )
        knn_bound = upper_bounds[k] if len(upper_bounds) > k else np.inf
        group = groups[cell]
        lower_bounds[group] = np.minimum(
            lower_bounds[group], pivot_distances[cell] - radius - knn_bound - tolerance
        )

    spark = data.sparkSession
    bound_rows = [
        (group, cell, float(bound))
        for (group, cell), bound in np.ndenumerate(lower_bounds)
    ]
    cell_bounds = spark.createDataFrame(
        bound_rows, "group int, cell int, least_distance double"
    )
    cell_groups = spark.createDataFrame(list(groups.items()), "cell int, group int")
    return broadcast_if_small(cell_groups, len(groups)), broadcast_if_small(
        cell_bounds, len(bound_rows)
    )


def _group_cells(
    sizes: dict[int, int], pivot_distances: np.ndarray, group_size: int
) -> dict[int, int]:
    """Greedily group nearby cells up to `group_size`, since they search mostly the same data."""
    groups, unassigned, group = {}, list(sizes), 0
    while unassigned:
        unassigned.sort(key=pivot_distances[unassigned[0]].__getitem__)
        current_size = 0
        while unassigned and (
            not current_size or current_size + sizes[unassigned[0]] <= group_size
        ):
            current_size += sizes[unassigned[0]]
            groups[unassigned.pop(0)] = group
        group += 1
    return groups


def _search_tile(
    k: int, width: int, exact: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield each query's top-k candidates within one tile."""
    tile = pa.Table.from_batches(batches).sort_by("vec_id")
    is_query = tile["is_query"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    vectors = _to_matrix(tile["vector"], width).astype(exact)
    data_ids = ids[~is_query]
    data = vectors[~is_query]
    query_rows = np.flatnonzero(is_query)
    if not len(data_ids):
        return
    # Take one extra candidate in case the query matches its own row.
    num_candidates = min(k + 1, len(data_ids))
    for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
        rows = query_rows[start : start + _QUERY_BATCH_SIZE]
        scores = vectors[rows] @ data.T
        thresholds = np.partition(scores, -num_candidates, axis=1)[:, [-num_candidates]]
        row, column = np.nonzero(scores >= thresholds)
        sort_order = np.lexsort((-scores[row, column], row))
        top_idx = sort_order[expand_runs(np.bincount(row))[1] < num_candidates]
        row, column = row[top_idx], column[top_idx]
        non_self_mask = ids[rows[row]] != data_ids[column]
        row = row[non_self_mask]
        column = column[non_self_mask]
        score = scores[row, column].astype(np.int64)
        yield {"query_id": ids[rows[row]], "vec_id": data_ids[column], "score": score}


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[expand_runs(pc.list_value_length(vectors).to_numpy())] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _augment_vectors(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Append a coordinate that raises each vector's L2 norm to `norm`, or zero if already reached."""
    points = vectors.astype(np.float64)
    return np.column_stack(
        [points, np.sqrt(np.maximum(norm**2 - (points**2).sum(axis=1), 0))]
    )


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))
