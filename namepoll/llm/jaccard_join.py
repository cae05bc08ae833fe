"""Exact Jaccard similarity self-join on document word shingles, using count-vector R-trees.

A single tree over the whole corpus would prune poorly, because its bounding boxes overlap in high
dimensions. The points are therefore grouped into candidate blocks, such that every similar pair
shares a block, and each block is indexed separately:

1. Prefix filtering: with shingles ordered rarest first, two similar sets share a prefix shingle.
2. Blocking: a shingle's hub is the most typical set that has it in its prefix. The sets of all
   shingles with the same hub form one block.
3. Search and verification: R-trees over a block's count vectors return the pairs whose overlap
   bound meets the threshold, and these candidates are verified against the actual sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.llm.batches import (
    Columns,
    to_list_array,
    expand_runs,
    map_groups,
    sizes_to_offsets,
)
from namepoll.llm.count_tree import CountTree, Points
from namepoll.llm.frequency_filter import FrequencyFilter
from namepoll.llm.rows import counted, dealt_into_grid, deduplicate_by_key, exclude_ids
from namepoll.llm.sharded_counts import (
    CountLookup,
    count_keys,
    map_with_counts,
    text_bytes,
)
from namepoll.llm.words import Words, shingle_hashes, split_words
from namepoll.operators.graphs import connected_components
from namepoll.operators.skew import skew_safe_join, tiled_join
from namepoll.sources.scratch import store, store_and_clean_up

_SET_SCHEMA = (
    "doc_id long, size long, shared_size long, digest binary, typicality double,"
    " point array<int>, leading array<long>, shared array<long>"
)

# If more than _CROWD sets share a prefix shingle, sample about _SCOUTS as first-pass probes.
_CROWD, _SCOUTS = 64, 4


@dataclass(frozen=True)
class JoinRules:
    """Documents match when their sets of `shingle_words`-grams are at least `percent` similar.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    `groups` (count-vector dimensions) and `tree_sets` (sets per tree) affect only performance.
    """

    shingle_words: int = 5
    percent: int = 80
    groups: int = 128
    tree_sets: int = 1024

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")


def cluster_near_duplicates(
    docs: DataFrame, rules: JoinRules = JoinRules()
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the smallest `doc_id` in its cluster.

    The first pass probes the trees with only a few sets, which connects most of a duplicate group
    in linear time. The second pass probes with all sets outside their block's largest component,
    skipping nodes in their own component, so no edge that could merge two components is missed.

    A text shorter than the shingle width forms one shingle. A text that is null or has no words
    has no shingles and never matches. Rows are deduplicated with `deduplicate_by_key`.
    """

    def assign_components() -> DataFrame:
        members, sets = _deduplicate_sets(docs, rules)
        blocks = _build_candidate_blocks(sets, rules.percent)
        singletons = blocks.withColumn("label", F.col("doc_id"))
        initial_components = connected_components(
            _find_verified_edges(singletons, F.col("scouts"), sets, rules)
        )
        labelled = _with_root(blocks, initial_components, "doc_id", "label")
        counts_by_hub = labelled.groupBy("hub", "label").count().groupBy("hub")
        labelled = skew_safe_join(
            labelled,
            counts_by_hub.agg(F.max_by("label", "count").alias("home")),
            ["hub"],
        )
        remaining_edges = _find_verified_edges(
            labelled, F.col("label") != F.col("home"), sets, rules
        )
        initial_edges = initial_components.selectExpr("node as a", "root as b")
        roots = connected_components(
            initial_edges.unionByName(remaining_edges.select("a", "b"))
        )
        clustered = _with_root(members, roots, "set_id", "component_id")
        return clustered.select("doc_id", "n_shingles", "component_id")

    return store_and_clean_up(docs.sparkSession, assign_components)


def find_similar_pairs(
    docs: DataFrame, rules: JoinRules = JoinRules()
) -> tuple[DataFrame, DataFrame]:
    """Run the similarity join on distinct shingle sets and return (members, edges).

    Members has each document's `n_shingles` and `set_id`, the smallest `doc_id` with the same set.
    Edges has all pairs `a < b` of set ids that meet the threshold, with their `similarity`.
    """
    members, sets = _deduplicate_sets(docs, rules)
    blocks = _build_candidate_blocks(sets, rules.percent).withColumn(
        "label", F.col("doc_id")
    )
    return members, _find_verified_edges(blocks, F.lit(True), sets, rules)


def drop_near_duplicates(docs: DataFrame, rules: JoinRules = JoinRules()) -> DataFrame:
    """Keep the document with the smallest `doc_id` in each cluster, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    duplicates = cluster_near_duplicates(docs, rules).filter("doc_id != component_id")
    return exclude_ids(docs, duplicates, "doc_id")


def _deduplicate_sets(docs: DataFrame, rules: JoinRules) -> tuple[DataFrame, DataFrame]:
    """Return all documents with their `set_id`, and the distinct sets that could match another."""
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    extract_keys = partial(_shingle_keys, rules.shingle_words)
    doc_frequencies = count_keys(
        texts, text_bytes(texts), extract_keys, FrequencyFilter(implied_levels=1)
    )
    features = store(
        map_with_counts(
            texts, [doc_frequencies], partial(_compute_set_features, rules), _SET_SCHEMA
        )
    )
    candidate_sets = features.filter(F.col("digest").isNotNull())
    set_ids = store(
        candidate_sets.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
    )
    singletons = features.filter(F.col("digest").isNull()).withColumn(
        "set_id", F.col("doc_id")
    )
    members = candidate_sets.join(set_ids, "digest").unionByName(singletons)
    canonical_ids = counted(set_ids.select(F.col("set_id").alias("doc_id")))
    return (
        members.select("doc_id", F.col("size").alias("n_shingles"), "set_id"),
        candidate_sets.join(canonical_ids, "doc_id", "left_semi"),
    )


def _build_candidate_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Return distinct `hub, doc_id` block assignments. Any two similar sets share a hub.

    A set is pruned if it has too many unique shingles to match even the smallest set with the same
    prefix shingle. `scouts` flags the first-pass probes: the hub, plus a small sample from each
    large posting list in case the hub is not representative.
    """
    prefix_shingle = F.explode("leading").alias("shingle")
    postings = sets.select(
        "doc_id", "size", "shared_size", "typicality", prefix_shingle
    )
    hubs = postings.groupBy("shingle").agg(
        F.max_by("doc_id", "typicality").alias("hub"),
        F.min("size").alias("least_size"),
        F.count("*").alias("sets"),
    )
    candidates = skew_safe_join(postings, hubs.filter("sets > 1"), ["shingle"]).filter(
        f"100 * shared_size >= {percent} * (size + greatest(least_size - shared_size, 0))"
    )
    is_sampled = (
        f"sets > {_CROWD} and (hash(doc_id) / {2**32} + 0.5) * sets < {_SCOUTS}"
    )
    is_initial_probe = F.expr(f"any(doc_id = hub or {is_sampled}) as scouts")
    return store(candidates.groupBy("hub", "doc_id").agg(is_initial_probe))


def _find_verified_edges(
    places: DataFrame, is_probe: Column, sets: DataFrame, rules: JoinRules
) -> DataFrame:
    """Return verified edges from probe sets to sets in the same block with a different `label`."""
    places = store(places.select("hub", "doc_id", "label", is_probe.alias("probes")))
    block_sizes = places.groupBy("hub").agg(
        F.count_if("probes").alias("probing"), F.count("*").alias("indexed")
    )
    active_blocks = skew_safe_join(places, block_sizes.filter("probing > 0"), ["hub"])
    points = store(active_blocks.join(sets.select("doc_id", "size", "point"), "doc_id"))
    assign_tiles = partial(
        dealt_into_grid,
        key="doc_id",
        sizes=["probing", "indexed"],
        tile_rows=[rules.tree_sets] * 2,
    )
    tiles = assign_tiles(points.filter("probes"), axis=0).withColumn(
        "in_tree", F.lit(False)
    )
    tiles = tiles.unionByName(
        assign_tiles(points, axis=1).withColumn("in_tree", F.lit(True))
    )
    search = partial(_search_tile, rules)
    pairs = map_groups(tiles, ["hub", "tile_0", "tile_1"], search, "a long, b long")
    return _verified(store(pairs.distinct()), sets, rules.percent)


def _search_tile(
    rules: JoinRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    tile = pa.concat_batches(batches)
    ids, sizes, labels, is_probe, in_tree = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("doc_id", "size", "label", "probes", "in_tree")
    )
    counts = pc.list_flatten(tile["point"]).to_numpy().reshape(-1, rules.groups)
    counts = counts.astype(np.min_scalar_type(counts.max()))
    indexed_rows = np.flatnonzero(in_tree)
    probe_rows = np.flatnonzero(~in_tree)
    tree = CountTree(
        Points(counts[indexed_rows], sizes[indexed_rows], labels[indexed_rows])
    )
    probe_points = Points(counts[probe_rows], sizes[probe_rows], labels[probe_rows])
    for probe_idx, match_idx in tree.search(probe_points, rules.percent):
        probe_ids = ids[probe_rows[probe_idx]]
        match_ids = ids[indexed_rows[match_idx]]
        dedup_mask = ~is_probe[indexed_rows[match_idx]] | (probe_ids < match_ids)
        yield {
            "a": np.minimum(probe_ids, match_ids)[dedup_mask],
            "b": np.maximum(probe_ids, match_ids)[dedup_mask],
        }


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    candidate_ids = pairs.select(
        F.explode(F.array("a", "b")).alias("doc_id")
    ).distinct()
    candidate_sets = sets.join(counted(candidate_ids), "doc_id", "left_semi")
    a_sets, b_sets = (
        candidate_sets.selectExpr(
            f"doc_id as {side}", f"size as {side}_size", f"shared as {side}_set"
        )
        for side in "ab"
    )
    # Use a tiled join: a hub's pairs are too small to trigger skew handling until sets are attached.
    pairs = tiled_join(pairs, a_sets, ["a"], "b").join(b_sets, "b")
    overlap = F.size(F.array_intersect("a_set", "b_set")).cast("long")
    # Materialise first, or the filter would evaluate the overlap several times inside the join.
    overlaps = store(
        pairs.select("a", "b", "a_size", "b_size", overlap.alias("overlap"))
    )
    union_size = F.col("a_size") + F.col("b_size") - F.col("overlap")
    similar_pairs = overlaps.filter(100 * F.col("overlap") >= percent * union_size)
    return similar_pairs.select(
        "a", "b", (F.col("overlap") / union_size).alias("similarity")
    )


def _with_root(
    rows: DataFrame, roots: DataFrame, node_col: str, name: str
) -> DataFrame:
    joined = rows.join(
        roots.selectExpr(f"node as {node_col}", f"root as {name}"), node_col, "left"
    )
    return joined.withColumn(name, F.coalesce(name, node_col))


def _build_shingle_sets(width: int, texts: pa.Array) -> Words:
    """Return each text's distinct shingles, sorted by hash."""
    shingles = shingle_hashes(split_words(texts), width)
    hashes = shingles.hashes
    offsets = sizes_to_offsets(shingles.counts)
    for start, end in zip(offsets[:-1], offsets[1:]):
        hashes[start:end].sort()
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return Words(hashes[is_new[:-1]], np.diff(sizes_to_offsets(is_new)[offsets]))


def _shingle_keys(width: int, texts: pa.Array) -> np.ndarray:
    return _build_shingle_sets(width, texts).hashes


def _compute_set_features(
    rules: JoinRules, bite: pa.RecordBatch, levels_of: CountLookup
) -> Columns:
    """Compute each set's size, plus its join features if it has enough shared shingles to match.

    Shingles unique to one document count towards its size but cannot contribute to an overlap,
    so they are excluded from `point`, `leading` and `shared`.
    """
    sets = _build_shingle_sets(rules.shingle_words, bite["text"])
    sizes, num_rows = sets.counts, len(bite)
    doc_idx = np.repeat(np.arange(num_rows), sizes)
    levels = levels_of(sets.hashes)
    shared_counts = np.bincount(doc_idx[levels > 1], minlength=num_rows)
    min_overlap = np.maximum(-(-sizes * rules.percent // 100), 1)
    prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0)
    is_candidate = prefix_lengths > 0

    shared_mask = (levels > 1) & is_candidate[doc_idx]
    doc_idx = doc_idx[shared_mask]
    levels = levels[shared_mask]
    shared = sets.hashes[shared_mask].view(np.int64)
    rarest_first = np.lexsort((levels, doc_idx))
    _, positions = expand_runs(shared_counts * is_candidate)
    bucket_idx = doc_idx * rules.groups + shared % rules.groups
    count_vectors = np.bincount(bucket_idx, minlength=num_rows * rules.groups)

    digests = [None] * num_rows
    offsets = sizes_to_offsets(sizes)
    for row in np.flatnonzero(is_candidate):
        digests[row] = xxhash.xxh3_128_digest(
            sets.hashes[offsets[row] : offsets[row + 1]]
        )
    # Break ties by digest, so that the same sets get the same hub for all their shingles.
    jitter = [int.from_bytes(digest or b"") / 2**148 for digest in digests]
    return {
        "doc_id": bite["doc_id"],
        "size": sizes,
        "shared_size": shared_counts,
        "digest": digests,
        "typicality": np.bincount(doc_idx, levels, num_rows) / np.maximum(sizes, 1)
        + jitter,
        "point": to_list_array(
            count_vectors.reshape(num_rows, -1)[is_candidate].ravel(),
            rules.groups * is_candidate,
        ),
        "leading": to_list_array(
            shared[rarest_first][positions < prefix_lengths[doc_idx]], prefix_lengths
        ),
        "shared": to_list_array(shared, shared_counts * is_candidate),
    }
