"""Set similarity joins using Jaccard similarity (intersection size over union size).

Sets are represented as `set_id, item` rows and never collected into arrays, so they can be of any
size. Candidate pairs are generated only from shared signatures and then verified exactly.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namepoll.operators.graphs import connected_components
from namepoll.operators.ordering import number_rows_by_group
from namepoll.operators.skew import skew_safe_join, shard_count, tile_count, tiled_join
from namepoll.sources.scratch import store, store_with_ids

# MinHash LSH: two sets share a band with probability 98.4% at similarity 0.5 and 99.99% at 0.6.
_NUM_BANDS = 64
_HASHES_PER_BAND = 4
_MIN_SAFE_SIMILARITY = Fraction(1, 2)

# Skip verification if a candidate's estimated similarity is more than this far below the threshold.
# The estimate's standard error is 0.033, so this misses 0.5% of pairs exactly at the threshold.
_ESTIMATE_MARGIN = 0.085
_BITS_PER_MINHASH = 4

# A token is hot if it appears in the prefix of more than this many sets.
_HOT_TOKEN_THRESHOLD = 200

# Allowed part counts for splitting a set. Sets of similar size round up to the same count.
_PART_COUNTS = sorted({ceil(1.25**exponent) for exponent in range(96)})


class _DistinctSets:
    """The owners' deduplicated item sets, limited to those with at least `min_size` items.

    Duplicates are identified by set size and a 128-bit digest of the items. Each item sets one of
    the 64 bits in its set's `bitmap`.

    Attributes:
        sets: `set_id, size, bitmap, copies` and the minimum owner of each set.
        items: `set_id, size, item`.
        owners: Mapping from each owner to its `set_id`.
    """

    def __init__(
        self,
        rows: DataFrame,
        group_cols: Sequence[str],
        owner: str,
        item: str,
        min_size: int,
    ):
        members = store(
            rows.select(*group_cols, owner, F.col(item).alias("item")).distinct()
        )
        digest = [
            F.expr(f"bit_xor(xxhash64({seed}, item)) as digest_{seed}")
            for seed in (0, 1)
        ]
        bitmap = F.expr("bit_or(shiftleft(1L, hash(item) & 63)) as bitmap")
        dedup_key = ["digest_0", "digest_1", "size", "bitmap", *group_cols]
        owners = members.groupBy(*group_cols, owner).agg(
            F.count("*").alias("size"), bitmap, *digest
        )
        owners = store(owners.filter(F.col("size") >= min_size))
        sets = owners.groupBy(*dedup_key).agg(
            F.min(owner).alias(owner), F.count("*").alias("copies")
        )
        self.sets = store_with_ids(sets, "set_id")
        items = members.join(self.sets, [owner, *group_cols])
        self.items = store(items.select("set_id", "size", *group_cols, "item"))
        self.owners = owners.join(self.sets.drop(owner), dedup_key).select(
            "set_id", *group_cols, owner
        )


def find_similar_pairs(
    rows: DataFrame, owner: str, item: str, min_size: int, threshold: Fraction
) -> DataFrame:
    """Find owner pairs `a < b` with similar item sets, with rare misses and no false positives.

    Each pair includes its exact intersection size `shared` and its `jaccard` similarity.
    """
    if threshold < _MIN_SAFE_SIMILARITY:
        raise ValueError(f"too many pairs below {_MIN_SAFE_SIMILARITY} would be missed")
    distinct = _DistinctSets(rows, [], owner, item, min_size)
    similar = _verified(
        _find_lsh_candidates(distinct.items, threshold), distinct.items, threshold
    )
    # Pair a set with itself if it has multiple owners, since those owners match each other.
    self_pairs = distinct.sets.filter(F.col("copies") > 1).selectExpr(
        "set_id as a",
        "set_id as b",
        "size as size_a",
        "size as size_b",
        "size as shared",
    )
    with_owner_a = store(
        similar.unionByName(self_pairs).join(distinct.owners.toDF("a", "owner_a"), "a")
    )
    pairs = tiled_join(
        with_owner_a, distinct.owners.toDF("b", "owner_b"), ["b"], "owner_a"
    )
    return pairs.filter("a != b or owner_a < owner_b").select(
        F.least("owner_a", "owner_b").alias("a"),
        F.greatest("owner_a", "owner_b").alias("b"),
        "shared",
        F.expr("shared / (size_a + size_b - shared) as jaccard"),
    )


def find_similar_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    owner: str,
    item: str,
    min_size: int,
    threshold: Fraction,
) -> DataFrame:
    """Group owners into the exact connected components of the set similarity graph.

    Returns every owner that has at least `min_size` items, with its group's `first_owner` and
    `group_size`.
    """
    distinct = _DistinctSets(rows, group_cols, owner, item, min_size)
    token_key = ["item", *group_cols]
    prefix_items = _get_prefix_items(
        distinct.items, distinct.sets, token_key, threshold
    )
    signatures = _build_signatures(prefix_items, distinct.items, token_key, threshold)
    edges = _find_verified_edges(signatures, distinct.items, token_key, threshold)
    sets = _with_roots(distinct.sets, connected_components(edges))
    groups = sets.groupBy("root").agg(
        F.min(owner).alias("first_owner"), F.sum("copies").alias("group_size")
    )
    grouped = skew_safe_join(sets.select("set_id", "root"), groups, ["root"])
    return distinct.owners.join(grouped, "set_id").select(
        *group_cols, owner, "first_owner", "group_size"
    )


def _find_lsh_candidates(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs that share a MinHash band and pass the size and estimated similarity filters."""
    bands = store(_compute_band_hashes(items))
    shared_bands = bands.groupBy("band").count().filter(F.col("count") > 1)
    colliding = skew_safe_join(
        bands.select("set_id", "size", "band"), shared_bands, ["band"], "left_semi"
    )
    colliding = store(colliding.join(_build_minhash_sketches(bands), "set_id"))
    pairs = tiled_join(
        _rename_for_join_side(colliding, "a"),
        _rename_for_join_side(colliding, "b"),
        ["band"],
        "a",
    )
    is_likely_similar = _estimated_similarity() >= float(threshold) - _ESTIMATE_MARGIN
    return pairs.filter(
        _is_smaller() & _meets_threshold(F.col("size_a"), threshold) & is_likely_similar
    )


def _compute_band_hashes(items: DataFrame) -> DataFrame:
    """Return one row per set and band: its index `number`, MinHash `minima` and their hash `band`.

    Items are first repartitioned by set, with large sets sharded, so the many hashes per item
    are reduced map-side before the next shuffle.
    """
    hashed = items.select("set_id", "size", F.xxhash64("item").alias("code"))
    shard = F.pmod("code", shard_count(items.sparkSession, F.col("size")))
    partitioned = hashed.repartition("set_id", shard).sortWithinPartitions("set_id")
    exploded = partitioned.withColumn(
        "number", F.explode(F.lit(list(range(_NUM_BANDS))))
    )
    minhashes = (
        F.min(F.xxhash64("code", "number", F.lit(row)))
        for row in range(_HASHES_PER_BAND)
    )
    bands = exploded.groupBy("set_id", "size", "number").agg(
        F.array(*minhashes).alias("minima")
    )
    return bands.withColumn("band", F.xxhash64("minima"))


def _build_minhash_sketches(bands: DataFrame) -> DataFrame:
    """Build b-bit MinHash sketches (Li and König, 2010) as bit planes with one bit per band."""
    bit_planes = (
        f"bit_or(shiftleft(shiftright(minima[{row}], {bit}) & 1, number))"
        for row in range(_HASHES_PER_BAND)
        for bit in range(_BITS_PER_MINHASH)
    )
    return bands.groupBy("set_id").agg(
        F.expr(f"array({', '.join(bit_planes)}) as sketch")
    )


def _estimated_similarity() -> Column:
    """Return the fraction of matching MinHashes in two sketches, corrected for chance collisions."""
    plane_indices = range(_HASHES_PER_BAND * _BITS_PER_MINHASH)
    mismatch_masks = (
        " | ".join(
            f"sketch_a[{i}] ^ sketch_b[{i}]"
            for i in plane_indices[start:][:_BITS_PER_MINHASH]
        )
        for start in plane_indices[::_BITS_PER_MINHASH]
    )
    expected_if_disjoint = _NUM_BANDS * _HASHES_PER_BAND * (1 - 0.5**_BITS_PER_MINHASH)
    return (
        1
        - sum(F.bit_count(F.expr(mask)) for mask in mismatch_masks)
        / expected_if_disjoint
    )


def _get_prefix_items(
    items: DataFrame, sets: DataFrame, token_key: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Select each set's least frequent items using the prefix filter of Xiao et al. (2008).

    The prefix always contains the rarest item shared with any similar set. `rest` counts the item
    and all more frequent items in the set, giving an upper bound on an overlap starting there.
    """
    frequencies = items.groupBy(*token_key).agg(F.count("*").alias("holders"))
    shared_items = skew_safe_join(
        items.select("set_id", *token_key),
        frequencies.filter(F.col("holders") > 1),
        token_key,
    )
    order = [F.col("holders").desc(), "item"]
    sizes = sets.select("set_id", "size", "bitmap", "copies")
    ranked = number_rows_by_group(
        shared_items, sizes, ["set_id"], "size", order, "rest"
    )
    in_prefix = (
        F.col("rest") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    return store(ranked.filter(in_prefix).drop("holders"))


def _build_signatures(
    leading: DataFrame, items: DataFrame, token_key: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Hash the prefix items in `leading`, replacing hot tokens using `_build_part_signatures`.

    Sets containing only frequent items would otherwise match many dissimilar sets on their prefix.
    """
    hot_tokens = (
        leading.groupBy(*token_key)
        .count()
        .filter(F.col("count") > _HOT_TOKEN_THRESHOLD)
    )
    flagged = skew_safe_join(leading, hot_tokens, token_key, "left")
    rare = flagged.filter(F.col("count").isNull()).drop("count")
    rare = rare.withColumns({"item": F.xxhash64("item"), "whole": F.lit(True)})
    set_cols = [column for column in leading.columns if column not in ("item", "rest")]
    hot_sets = (
        flagged.dropna(subset=["count"])
        .groupBy(*set_cols)
        .agg(F.max("rest").alias("rest"))
    )
    if hot_sets.isEmpty():
        return rare
    return store(
        rare.unionByName(_build_part_signatures(store(hot_sets), items, threshold))
    )


def _build_part_signatures(
    sets: DataFrame, items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Hash each set part (`whole`) and its single-deletion variants; similar sets share a hash.

    Items are hash-partitioned into more parts than half the maximum symmetric difference of similar
    sets, so some part differs by at most one item (Deng et al., 2015). This rarely happens by chance,
    even for sets of frequent items. Each set produces roughly one signature per item.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator

    def get_part_count(size_expr: str) -> Column:
        min_parts = F.expr(
            f"({size_expr}) * {denominator - numerator} div {denominator + numerator} + 1"
        )
        return F.array_min(
            F.filter(F.lit(_PART_COUNTS), lambda count: count >= min_parts)
        )

    bounds = {
        "own": get_part_count("size"),
        "most": get_part_count(f"size * {denominator} div {numerator}"),
    }
    part_counts = F.filter(
        F.lit(_PART_COUNTS), lambda count: count.between(F.col("own"), F.col("most"))
    )
    splits = sets.withColumns(bounds).select(
        "set_id", F.explode(part_counts).alias("parts")
    )

    part_key = ["set_id", "parts", "part"]
    hashed = items.select("set_id", F.xxhash64("item").alias("code")).join(
        splits, "set_id"
    )
    deletions = hashed.selectExpr(
        *part_key[:2], "pmod(code, parts) as part", "code", "false as whole"
    )
    whole_parts = splits.selectExpr(
        *part_key[:2], "explode(sequence(0, parts - 1)) as part", "0L", "true"
    )
    deletions = deletions.union(whole_parts)
    part_digests = deletions.groupBy(*part_key).agg(F.bit_xor("code").alias("content"))
    signatures = deletions.join(part_digests, part_key).selectExpr(
        "set_id", "xxhash64(parts, part, content ^ code) as item", "whole"
    )
    return signatures.join(sets, "set_id")


def _find_verified_edges(
    leading: DataFrame, items: DataFrame, token_key: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Find enough verified edges to preserve the similarity graph's connected components.

    Near-duplicates create many redundant pairs on hot tokens, so sets are first compared with two
    anchors per hot token. Pairs within a token's largest component (`settled`) are then skipped.
    """
    whole_signatures = leading.filter("whole")
    hot_tokens = whole_signatures.groupBy(*token_key).agg(
        F.count("*").alias("crowd"), _anchor_aggregate().alias("anchors")
    )
    hot_tokens = hot_tokens.filter(F.col("crowd") > _HOT_TOKEN_THRESHOLD)
    if hot_tokens.isEmpty():
        singletons = leading.withColumns(
            {"root": F.col("set_id"), "settled": F.lit(False)}
        )
        return _verified(
            _find_candidate_pairs(singletons, token_key, threshold), items, threshold
        )

    anchor_pairs = skew_safe_join(
        _rename_for_join_side(whole_signatures, "a"), hot_tokens, token_key
    ).select("*", F.inline("anchors"))
    anchor_pairs = anchor_pairs.filter(
        (F.col("a") != F.col("b")) & _meets_threshold(F.col("rest_a"), threshold)
    )
    anchor_components = connected_components(_verified(anchor_pairs, items, threshold))
    labeled = _with_roots(leading, anchor_components)
    component_sizes = labeled.groupBy(*token_key, "root").count()
    main_roots = component_sizes.groupBy(*token_key).agg(
        F.max_by("root", "count").alias("main_root")
    )
    labeled = skew_safe_join(labeled, main_roots, token_key).withColumn(
        "settled", F.expr("root = main_root")
    )
    remaining_edges = _verified(
        _find_candidate_pairs(store(labeled), token_key, threshold), items, threshold
    )
    return remaining_edges.select("a", "b").union(anchor_components)


def _anchor_aggregate() -> Column:
    """Pick two anchor sets: one by hash, and one by fewest rarer items, then most duplicates."""
    anchor = F.struct(F.col("set_id").alias("b"), F.col("size").alias("size_b"))
    sort_key = F.struct(F.col("size") - F.col("rest"), -F.col("copies"), "set_id")
    return F.array(
        F.min_by(anchor, F.xxhash64("set_id", "item")), F.min_by(anchor, sort_key)
    )


def _find_candidate_pairs(
    leading: DataFrame, token_key: Sequence[str], threshold: Fraction
) -> DataFrame:
    """Find pairs that share a signature and pass the positional filter, unless both are `settled`.

    The signature must be flagged `whole` on at least one side.
    """
    leading = leading.select(
        *token_key, "set_id", "size", "bitmap", "rest", "root", "settled", "whole"
    )
    can_match_same_size = _meets_threshold(F.col("rest"), threshold, 2 * F.col("size"))
    smaller = _rename_for_join_side(leading.filter(can_match_same_size), "a")
    larger = _rename_for_join_side(leading, "b")
    for flag, excluded_value in (("settled", True), ("whole", False)):
        join_values = F.expr(
            f"if({flag} = {excluded_value}, array(not {flag}), array(false, true))"
        )
        larger = larger.withColumn(flag, F.explode(join_values))
    return tiled_join(smaller, larger, [*token_key, "settled", "whole"], "a").filter(
        _is_smaller()
        & (F.col("root_a") != F.col("root_b"))
        & _meets_threshold(
            F.least("rest_a", "rest_b", _overlap_upper_bound()), threshold
        )
    )


def _verified(
    candidates: DataFrame, items: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidates that meet the threshold, with their exact intersection size `shared`.

    Large sets are probed in tiles so that no single task expands a full set for all its candidates.
    """
    pair_cols = ["a", "b", "size_a", "size_b"]
    members = items.select("set_id", "item")
    candidates = store(candidates.select(*pair_cols).distinct())
    item_tile = F.pmod(F.xxhash64("item"), tile_count(F.col("size"))).alias("tile")
    all_tiles = F.explode(F.sequence(F.lit(0), tile_count(F.col("size_a")) - 1))
    tiles = items.select(F.col("set_id").alias("a"), "item", item_tile)
    probes = candidates.withColumn("tile", all_tiles).join(tiles, ["a", "tile"])
    matches = probes.join(members.toDF("b", "item"), ["b", "item"])
    overlaps = matches.groupBy(*pair_cols).agg(F.count("*").alias("shared"))
    return overlaps.filter(_meets_threshold(F.col("shared"), threshold))


def _with_roots(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    return joined.withColumn("root", F.coalesce("root", "set_id"))


def _rename_for_join_side(rows: DataFrame, side: str) -> DataFrame:
    renames = {
        name: f"{name}_{side}" for name in ("size", "bitmap", "sketch", "rest", "root")
    }
    return rows.withColumnsRenamed({"set_id": side, **renames})


def _is_smaller() -> Column:
    return F.expr("size_a < size_b or (size_a = size_b and a < b)")


def _overlap_upper_bound() -> Column:
    """Return an upper bound on the overlap: each differing bitmap bit implies an unshared item.

    This prunes most false positives during the join, before they are shuffled for verification.
    """
    return F.expr("(size_a + size_b - bit_count(bitmap_a ^ bitmap_b)) div 2")


def _meets_threshold(
    overlap: Column, threshold: Fraction, sizes: Column | None = None
) -> Column:
    """Check whether `overlap` meets the Jaccard threshold for two sets of combined size `sizes`."""
    sizes = F.col("size_a") + F.col("size_b") if sizes is None else sizes
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= sizes * threshold.numerator
    )
