"""Iterative algorithms on the client-domain graph. Each materializes its intermediate state."""

from collections.abc import Sequence
from functools import partial, reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.operators.skew import broadcast_if_small, skew_safe_join
from namepoll.session import run_concurrently
from namepoll.sources.scratch import iterate_until_converged, store

_NODE_KEY = ["is_name", "node"]

# Minimum fraction of edges an iteration must remove to justify rewriting the rest.
_BULK_REMOVAL_FRACTION = 1 / 16

# Target number of edges per partition of the index that incremental iterations read.
_PART_LINKS = 10_000_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` of the edges `a, b` to its component's smallest node, `root`; omit roots.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which flatten chains
    in a logarithmic number of iterations and never collect a node's adjacency list.
    """
    endpoints = [F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")]
    return iterate_until_converged(
        input_edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct(),
        lambda edges: (
            None if _is_star_forest(edges) else _small_star(store(_large_star(edges)))
        ),
    )


def find_dense_cores(
    access: DataFrame, min_clients: int, min_domain_counts: Sequence[int]
) -> DataFrame:
    """Return the domains in the bipartite core for each threshold in `min_domain_counts`.

    Domains with fewer than `min_clients` clients and clients with fewer domains than the threshold
    are pruned until convergence.
    """
    pairs = store(access.select("domain", "ip").distinct())

    def compute_core(min_domains: int) -> DataFrame:
        is_weak = F.col("degree") < F.when(F.col("is_name"), min_clients).otherwise(
            min_domains
        )
        grouped = iterate_until_converged(
            pairs, partial(_without_weak, is_weak)
        ).groupBy("domain")
        return grouped.agg(
            F.lit(min_domains).alias("min_names"), F.count("*").alias("core_clients")
        )

    cores = run_concurrently(
        access.sparkSession,
        *(partial(compute_core, min_domains) for min_domains in set(min_domain_counts)),
    )
    client_counts = pairs.groupBy("domain").agg(F.count("*").alias("all_clients"))
    core_domains = reduce(DataFrame.union, cores).join(client_counts, "domain")
    return core_domains.select("min_names", "domain", "core_clients", "all_clients")


def _without_weak(is_weak: Column, pairs: DataFrame) -> DataFrame | None:
    """Drop pairs that contain a weak (low-degree) node, or return None if no node is weak.

    Rewriting all pairs is only worthwhile if many are dropped, so small removals are first
    propagated through the graph.
    """
    edges = pairs.selectExpr(
        "stack(2, true, domain, ip, false, ip, domain) as (is_name, node, to)"
    )
    degrees = store(edges.groupBy(*_NODE_KEY).agg(F.count("*").alias("degree")))
    weak_edge_count, total_edge_count = degrees.agg(
        F.sum(F.when(is_weak, F.col("degree"))), F.sum("degree")
    ).first()
    if not weak_edge_count:
        return None
    if weak_edge_count < total_edge_count * _BULK_REMOVAL_FRACTION:
        degrees = _propagate_removals(edges, degrees, is_weak, total_edge_count)
    weak_nodes = degrees.filter(is_weak)
    for node_filter, key_col in (
        (F.col("is_name"), "domain"),
        (~F.col("is_name"), "ip"),
    ):
        pairs = pairs.join(
            weak_nodes.filter(node_filter).selectExpr(f"node as {key_col}"),
            key_col,
            "left_anti",
        )
    return pairs


def _propagate_removals(
    edges: DataFrame, degrees: DataFrame, is_weak: Column, row_budget: int
) -> DataFrame:
    """Iteratively remove weak nodes and return the remaining degrees of the affected nodes.

    Each iteration reads only the edge partitions containing newly weak nodes and rewrites only the
    nodes affected so far. Stops early once the total number of rewritten rows exceeds `row_budget`.
    """
    partition_id = F.pmod(
        F.xxhash64("node"), F.lit(ceil(row_budget / _PART_LINKS))
    ).alias("part")
    neighbour_degrees = degrees.selectExpr(
        "not is_name as is_name", "node as to", "degree as start"
    )
    edge_index = edges.join(neighbour_degrees, ["is_name", "to"]).select(
        "*", partition_id
    )
    edge_index = store(edge_index.hint("rebalance", "part"), "part")

    def propagate_once(affected_nodes: DataFrame) -> DataFrame | None:
        nonlocal row_budget
        is_newly_weak = is_weak & ~F.col("removed")
        agg_exprs = (
            F.count("*"),
            F.count_if(is_newly_weak),
            F.collect_set(F.when(is_newly_weak, partition_id)),
        )
        affected_count, newly_weak_count, partition_ids = affected_nodes.agg(
            *agg_exprs
        ).first()
        row_budget -= affected_count
        if not newly_weak_count or row_budget < 0:
            return None
        newly_weak_nodes = broadcast_if_small(
            affected_nodes.filter(is_newly_weak), newly_weak_count
        )
        removed_edges = edge_index.filter(F.col("part").isin(partition_ids)).join(
            newly_weak_nodes, _NODE_KEY, "left_semi"
        )
        deltas = affected_nodes.select(
            *_NODE_KEY, "start", F.expr("start - degree as loss"), is_weak
        )
        deltas = deltas.union(
            removed_edges.selectExpr("not is_name", "to", "start", "1L", "false")
        )
        grouped = deltas.toDF(*_NODE_KEY, "start", "loss", "removed").groupBy(
            *_NODE_KEY, "start"
        )
        return grouped.agg(
            F.expr("start - sum(loss) as degree"), F.expr("any(removed) as removed")
        )

    initial_state = degrees.selectExpr(
        *_NODE_KEY, "degree as start", "degree", "false as removed"
    )
    return iterate_until_converged(initial_state.filter(is_weak), propagate_once)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's minimum neighbour, if it is smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = skew_safe_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other roots to its minimum root."""
    joined = skew_safe_join(edges, _get_min_neighbours(edges), ["node"])
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        source_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and is not itself a root."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) as (id, is_node)")
    violates_star_shape = F.bool_or("is_node") & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(violates_star_shape.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
