"""Corpus-wide removal of exact and near-duplicate lines, using only DataFrame operations.

1. Normalise lines to lowercase words and deduplicate exact matches by digest.
2. Split each distinct line into four-word segments. An edit changes at most one segment, so with k
   allowed edits, a similar line of equal or shorter length contains at least one of any k + 1
   segments as a phrase. Each line probes with its rarest segments. No similar pair is missed.
3. For a rare segment, pair the line with every line that contains it. For a frequent segment, pair
   lines with one representative, and otherwise only with lines that share one of their rarest words.
4. Add an edge for each candidate pair whose word-level edit similarity meets the threshold.
5. In each connected component, keep only the first occurrence by document and line number.

Texts are read once and stored as one integer code per word. Phrases are generated from these codes
in multiple passes, and only shared phrases are retained after each pass.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namepoll.llm.rows import (
    counted,
    dealt_into_grid,
    deduplicate_by_key,
    unique_column_name,
)
from namepoll.operators.graphs import connected_components
from namepoll.operators.skew import broadcast_if_small, skew_safe_join
from namepoll.session import tasks_sized_for, temporary_setting
from namepoll.sources.scratch import store, store_and_clean_up, store_with_ids

# A word's code is a hash whose upper bits select the bucket used for frequency counting.
_CODE_BITS = 31
_WORD_BUCKETS, _BUCKET_SHIFT = 2**15, 16

# Phrases may extend past either end of a line; missing words are padded with _MARGIN.
_PHRASE_WORDS, _MARGIN = 4, -1

# Workloads above this word count are split into passes, so only one uses disk space at a time.
_TURN_WORDS = 16_000_000
_MAX_PASSES = 16

# Each phrase pass rescans all words. A quarter of the phrases takes only a few bytes per word.
_MAX_PHRASE_PASSES = 4

# Phrases in up to this many lines use all-pairs comparison; the rest are treated as frequent.
_FEW_LINES = 16

# Lines with frequent phrases are compared on a tiled grid. At _MAX_TILES per axis, tiles grow instead.
_TILE_LINES = 2048
_MAX_TILES = 16

# Long columns that form a bitmap in which each word occurrence in a line sets one bit.
_BITMAP_COLUMNS = [f"bitmap_{part}" for part in range(8)]

_PAIR_KEY = ["id", "other_id"]
_LINE_KEY = ["doc_id", "line_no"]
_DIGEST_COLUMNS = ["digest", "check"]


@dataclass(frozen=True)
class LineRules:
    """Lines match if their word edit distance is at most (100 - `percent`)% of the longer line."""

    percent: int = 80

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be from 1 to 100")


def find_duplicate_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return each duplicate's `doc_id, line_no` and the retained line's `kept_doc_id, kept_line_no`.

    Lines are split on line feeds and numbered from 0. Lines without letters or digits are treated
    as formatting and are never duplicates. Null texts have no lines. Input rows are deduplicated
    on `doc_id` with `deduplicate_by_key`.
    """
    spark = docs.sparkSession

    def find_duplicates() -> DataFrame:
        texts = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
        lines = store_and_clean_up(
            spark, partial(_mark_exact_duplicates, texts, rules.percent)
        )
        distinct = lines.filter("id is not null")
        roots = connected_components(
            store_and_clean_up(
                spark, partial(_find_similarity_edges, distinct, rules.percent)
            )
        )
        exact_duplicates = lines.filter("line != first").select("line", "first")
        exact_with_roots = exact_duplicates.join(
            roots.withColumnRenamed("node", "first"), "first", "left"
        )
        duplicates = roots.union(
            exact_with_roots.select("line", F.coalesce("root", "first"))
        )
        return duplicates.selectExpr(
            "node.*", "root.doc_id as kept_doc_id", "root.line_no as kept_line_no"
        )

    with temporary_setting(spark, "spark.sql.parquet.compression.codec", "zstd"):
        return store_and_clean_up(spark, find_duplicates)


def drop_duplicate_lines(
    docs: DataFrame, rules: LineRules = LineRules(), count_column: str | None = None
) -> DataFrame:
    """Remove the lines found by `find_duplicate_lines` from `text`, preserving all other columns.

    A text becomes empty if all its lines are removed; null texts stay null. If `count_column` is
    given, that column holds the number of lines removed from each document.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    key_col = unique_column_name(docs, "owner")
    removed_col = unique_column_name(docs, "gone")
    removals = find_duplicate_lines(docs, rules).groupBy(F.col("doc_id").alias(key_col))
    removals = removals.agg(F.collect_list("line_no").alias(removed_col))
    joined = docs.join(
        removals.hint("shuffle_hash"), F.col("doc_id") == F.col(key_col), "left"
    )
    deduplicated = _evaluate_once(
        F.split("text", "\n"), lambda lines: _remove_lines(lines, F.col(removed_col))
    )
    updates = {
        "text": F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
            deduplicated
        )
    }
    if count_column:
        updates[count_column] = F.coalesce(F.array_size(removed_col), F.lit(0)).cast(
            "long"
        )
    return joined.withColumns(updates).drop(key_col, removed_col)


def _tokenize_line(line: Column) -> Column:
    """Split a line into lowercase alphanumeric tokens. The regex has a fast path for a-z and spaces."""
    # Java lookbehind counts UTF-16 code units, and a letter may take two.
    punctuation = r"[^ a-z](?<![\p{L}\p{M}\p{N}]{1,2})[^\p{L}\p{M}\p{N}]*+"
    return F.array_remove(
        F.split(F.regexp_replace(F.lower(line), punctuation, " "), " "), ""
    )


def _encode_lines(texts: DataFrame) -> DataFrame:
    """Encode each `line` that has words as a 96-bit digest, a word count (`words`) and `codes`."""

    def hash_word(word: Column) -> Column:
        return F.xxhash64(word).bitwiseAND(2**_CODE_BITS - 1).cast("int")

    lines = texts.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "raw")
    )
    # Filter on the raw text: a filter on the tokens would be pushed down and tokenize each line twice.
    lines = lines.filter(F.col("raw").rlike(r"[\p{L}\p{M}\p{N}]"))
    return lines.select(*_LINE_KEY, _tokenize_line(F.col("raw")).alias("split")).select(
        F.struct(*_LINE_KEY).alias("line"),
        F.xxhash64("split").alias("digest"),
        F.hash("split").alias("check"),
        F.size("split").alias("words"),
        F.transform("split", hash_word).alias("codes"),
    )


def _mark_exact_duplicates(texts: DataFrame, percent: int) -> DataFrame:
    """Return each `line` with its word count and, if it has exact duplicates, the `first` occurrence.

    `id` and `codes` are set only for distinct lines that are eligible for near-duplicate matching.
    """
    lines = store_with_ids(_encode_lines(texts), "id")
    digest_stats = lines.groupBy(_DIGEST_COLUMNS).agg(
        F.min("line").alias("first"), F.count("*").alias("copies")
    )
    marked = lines.join(
        counted(digest_stats.filter("copies > 1").drop("copies")),
        _DIGEST_COLUMNS,
        "left",
    )
    allows_an_edit = f"(words + 1L) * {100 - percent} >= 100"
    is_eligible = F.expr(f"(first is null or line = first) and {allows_an_edit}")
    search_cols = (
        F.when(is_eligible, F.col(name)).alias(name) for name in ("id", "codes")
    )
    return marked.select("line", "first", "words", *search_cols)


def _phrase_width(percent: int) -> int:
    """Return the words per phrase: four, or fewer if the allowed edits could change every segment."""
    return min(_PHRASE_WORDS, 100 // max(100 - percent, 1))


def _count_passes(word_count: int | None) -> int:
    return min(ceil((word_count or 1) / _TURN_WORDS), _MAX_PASSES)


def _find_similarity_edges(lines: DataFrame, percent: int) -> DataFrame:
    """Return enough verified edges `a, b` to connect all similar lines."""
    spark = lines.sparkSession
    width = _phrase_width(percent)
    word_count = lines.agg(F.sum("words")).first()[0] or 0
    num_passes = min(_count_passes(word_count), _MAX_PHRASE_PASSES)
    with tasks_sized_for(spark, word_count // (width * num_passes)):
        parts = [
            store(_shared_postings(lines, width, num_passes, pass_idx))
            for pass_idx in range(num_passes)
        ]
    postings = reduce(DataFrame.union, parts)
    probes = store(_select_rarest_segments(postings, percent))

    is_frequent = F.col("holders") > _FEW_LINES
    pairs = _candidates(
        postings.filter(~is_frequent), probes.filter(~is_frequent), percent
    )
    edges = _similar(store(pairs), lines, percent).select("a", "b")
    if probes.filter(is_frequent).isEmpty():
        return edges
    frequent_inputs = postings.filter(is_frequent), probes.filter(is_frequent)
    return edges.union(_find_frequent_phrase_edges(*frequent_inputs, lines, percent))


def _shared_postings(
    lines: DataFrame, width: int, num_passes: int, pass_idx: int
) -> DataFrame:
    """Return this pass's postings for each `phrase` that is a segment and occurs in multiple lines.

    `holders` counts the lines containing the phrase, and `segments` counts the line's own segments
    that equal it. A line with multiple `occurrences` of the phrase gets one row, with a null `start`.
    """
    codes = [
        F.expr(f"coalesce(get(codes, start + {offset - 1}), {_MARGIN})")
        for offset in range(width)
    ]

    def build_postings(step: int) -> DataFrame:
        starts = lines.withColumn(
            "start", F.expr(f"explode(sequence(0, words, {step}))")
        )
        pass_starts = starts.filter(
            F.pmod(F.hash(*codes[:2]), F.lit(num_passes)) == pass_idx
        )
        return pass_starts.select(
            "id", "words", "start", F.xxhash64(*codes).alias("phrase")
        )

    posting_cols = ["id", "words", "start"]
    segments = build_postings(width).repartition("phrase").groupBy("phrase")
    segments = segments.agg(
        F.count("*").alias("cuts"),
        *(F.min(name).alias(f"own_{name}") for name in posting_cols),
    )
    matches = (
        build_postings(1)
        .join(segments.hint("shuffle_hash"), "phrase")
        .filter("cuts > 1 or id != own_id")
    )
    # A segment generated only once is kept if another line contains it; also emit its source line.
    match_posting = F.struct(
        *posting_cols, F.expr(f"start % {width} = 0 as is_segment")
    )
    source_posting = F.struct(
        *(F.col(f"own_{name}").alias(name) for name in posting_cols),
        F.expr("true as is_segment"),
    )
    entries = F.when(F.col("cuts") > 1, F.array(match_posting)).otherwise(
        F.array(match_posting, source_posting)
    )
    postings = matches.select("phrase", "cuts", F.inline(entries)).groupBy(
        "phrase", "id", "words"
    )
    postings = postings.agg(
        F.expr("if(min(start) = max(start), min(start), null) as start"),
        F.expr("least(count_if(is_segment), min(cuts)) as segments"),
        F.expr("if(min(cuts) = 1 and any(is_segment), 1, count(*)) as occurrences"),
    )
    line_count = F.count("*").over(Window.partitionBy("phrase"))
    return postings.withColumn("holders", line_count).filter("holders > 1")


def _select_rarest_segments(shared: DataFrame, percent: int) -> DataFrame:
    """Select each line's shared segments to probe with, skipping as many frequent ones as possible.

    A line's `merit` increases with the frequency of its segments; a hash tiebreaker makes ties rare.
    """
    num_segments = F.expr(f"words div {_phrase_width(percent)} + 1")
    num_skippable = num_segments - _allowed_edits(F.col("words"), percent) - 1
    window = Window.partitionBy("id").orderBy(F.desc("holders"), "phrase")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segments = shared.filter("segments > 0").select(
        "*",
        F.sum("segments").over(running_window).alias("passed"),
        F.sum(F.col("segments") * F.log2("holders")).over(full_window).alias("reach"),
    )
    score = F.shiftleft(F.floor(1024 * F.col("reach") / num_segments), 32) + F.hash(
        "id"
    )
    probes = segments.filter(F.col("passed") > num_skippable)
    return probes.select(
        "phrase", "holders", "id", "words", "start", score.alias("merit")
    )


def _candidates(postings: DataFrame, probes: DataFrame, percent: int) -> DataFrame:
    """Pair each line with shorter or equal-length lines that contain one of its probe segments.

    Applies a position filter: the allowed edits must cover the word count differences both before
    and after the phrase.
    """
    other_postings = _with_other_prefix(postings).withColumnRenamed(
        "other_phrase", "phrase"
    )
    start_diff = F.expr("start - other_start")
    length_diff = F.expr("words - other_words")
    min_edits = F.coalesce(
        F.abs(start_diff) + F.abs(length_diff - start_diff), length_diff
    )
    candidates = probes.join(other_postings, "phrase").filter(
        min_edits <= _allowed_edits(F.col("words"), percent)
    )
    candidates = candidates.filter(
        "words > other_words or words = other_words and id < other_id"
    )
    return candidates.select(*_PAIR_KEY, "words").distinct()


def _find_frequent_phrase_edges(
    postings: DataFrame, probes: DataFrame, lines: DataFrame, percent: int
) -> DataFrame:
    """Find similarity edges between lines that share frequent phrases.

    Each phrase's lines are first compared with its representative, the probing line with the highest
    `merit`, which resolves a large near-duplicate cluster in linear time. Lines that match the same
    representative form a `group`. Lines in different groups are joined only on their rarest words,
    so a shared passage alone does not make them candidates.
    """
    representatives = probes.groupBy("phrase").agg(
        F.max_by("id", "merit").alias("other_id"),
        F.max("merit").alias("merit"),
        F.min(F.col("words") - _allowed_edits(F.col("words"), percent)).alias(
            "shortest"
        ),
        F.max("words").alias("longest"),
    )
    rep_pairs = skew_safe_join(postings, representatives, ["phrase"]).filter(
        "words between shortest and longest"
    )
    rep_pairs = rep_pairs.join(
        _filter_frequent_members(postings, percent), "id", "left_semi"
    )
    rep_pairs = store(rep_pairs.select(*_PAIR_KEY, "merit").distinct())
    candidate_lines = lines.join(
        counted(rep_pairs.select("id").distinct()), "id", "left_semi"
    )
    candidate_lines = store(candidate_lines.select("id", "line", "words", "codes"))
    ranked = store(
        candidate_lines.select(
            "id",
            "words",
            _sort_codes_by_frequency(_compute_log_frequencies(candidate_lines)).alias(
                "ranked"
            ),
        )
    )
    sketches = store(_build_sketches(ranked))

    rep_candidates = (
        rep_pairs.filter("id != other_id")
        .join(sketches, "id")
        .join(_with_other_prefix(sketches), "other_id")
    )
    rep_edges = _similar(
        store(_filter_candidate_pairs(rep_candidates, percent, "merit")),
        candidate_lines,
        percent,
    )
    assignments = rep_pairs.filter("id = other_id").union(
        rep_edges.select(rep_pairs.columns)
    )
    groups = assignments.groupBy("id").agg(F.max_by("other_id", "merit").alias("group"))

    cross_pairs = _find_cross_group_pairs(
        store(_build_prefix_index(ranked, groups, percent)), sketches
    )
    cross_edges = _similar(
        store(_filter_candidate_pairs(cross_pairs, percent).distinct()),
        candidate_lines,
        percent,
    )
    return rep_edges.select("a", "b").union(cross_edges.select("a", "b"))


def _filter_frequent_members(postings: DataFrame, percent: int) -> DataFrame:
    """Return the IDs of lines with enough frequent phrases to match another line on those alone.

    More than (words / width - allowed edits) segments remain unedited. If any of them is rare, it
    already generates the pair, so an incidental frequent phrase is no reason to include a line.
    """
    width = _phrase_width(percent)
    counts = postings.groupBy("id", "words").agg(F.sum("occurrences").alias("held"))
    meets_threshold = f"held * {100 * width} > words * {100 - width * (100 - percent)}L"
    return counts.filter(meets_threshold).select("id")


def _compute_log_frequencies(lines: DataFrame) -> list[int]:
    """Return the log-scaled frequency of each word bucket across all lines."""
    codes = lines.select(F.explode("codes").alias("code"))
    counts = dict(codes.groupBy(F.shiftright("code", _BUCKET_SHIFT)).count().collect())
    return [
        round(2 * log2(1 + counts.get(bucket, 0))) for bucket in range(_WORD_BUCKETS)
    ]


def _sort_codes_by_frequency(log_frequencies: list[int]) -> Column:
    """Sort a line's `codes` rarest first, with each code's log frequency packed into its high bits."""
    shifted = (level << _CODE_BITS for level in log_frequencies)
    # As a single string, the list reaches Spark in one call and is then constant-folded.
    levels = F.split(F.lit(",".join(map(str, shifted))), ",").cast("array<long>")

    def to_sort_key(code: Column) -> Column:
        # Spark sorts arrays of non-nullable elements without boxing.
        return F.coalesce(levels[F.shiftright(code, _BUCKET_SHIFT)] + code, F.lit(0))

    return F.sort_array(F.transform("codes", to_sort_key))


def _build_sketches(ranked: DataFrame) -> DataFrame:
    """Build a bitmap per line. Repeated words set separate bits to distinguish repetitive lines."""
    words = ranked.select("*", F.posexplode("ranked").alias("place", "word"))
    occurrence_idx = (
        "if(get(ranked, place - 1) = word, place + 1 - array_position(ranked, word), 0)"
    )
    bits = words.withColumn(
        "bit",
        F.expr(f"pmod(hash(word, {occurrence_idx}), {64 * len(_BITMAP_COLUMNS)})"),
    )
    bitmap_aggs = (
        F.expr(
            f"bit_or(if(shiftright(bit, 6) = {part}, shiftleft(1L, bit), 0)) as {name}"
        )
        for part, name in enumerate(_BITMAP_COLUMNS)
    )
    return bits.groupBy("id", "words").agg(*bitmap_aggs)


def _build_prefix_index(
    ranked: DataFrame, groups: DataFrame, percent: int
) -> DataFrame:
    """Index lines by each `word` in their rarest-first prefix, with the `previous` word and `group`.

    The prefix has one more word than a similar line, shorter or longer, can be missing. All lines
    use the same word ordering, so two similar lines are both indexed by their rarest shared word.
    """
    prefix = F.array_distinct(
        F.slice("ranked", 1, _allowed_edits(F.col("words"), percent) + 1)
    )
    prefixes = ranked.select("id", prefix.alias("rarest")).join(groups, "id", "left")
    return prefixes.select(
        "*", F.posexplode("rarest").alias("place", "word")
    ).selectExpr(
        "id",
        "coalesce(group, id) as group",
        "word",
        "get(rarest, place - 1) as previous",
    )


def _find_cross_group_pairs(prefix_index: DataFrame, sketches: DataFrame) -> DataFrame:
    """Self-join the prefix index on `word` to pair lines from different groups.

    Only lines outside the word's largest group form the probe side, and each line is replicated to
    only a few tiles. Pairs with the same `previous` word are skipped, as that word covers them.
    """
    grid_capacity = _MAX_TILES * _TILE_LINES
    sizes = (
        prefix_index.groupBy("word", "group")
        .agg(F.count("*").alias("size"))
        .groupBy("word")
    )
    sizes = sizes.agg(
        F.max_by("group", "size").alias("largest"),
        F.expr(f"least(sum(size) - max(size), {grid_capacity}) as strays"),
        F.expr(f"least(sum(size), {grid_capacity}) as lines"),
    )
    postings = skew_safe_join(prefix_index, sizes.filter("strays > 0"), ["word"])
    postings = postings.withColumn("is_stray", F.expr("group != largest")).drop(
        "largest"
    )
    postings = store(postings.join(sketches, "id"))
    probes, other_postings = (
        dealt_into_grid(side, "id", ["strays", "lines"], [_TILE_LINES] * 2, axis)
        for axis, side in enumerate([postings.filter("is_stray"), postings])
    )
    join_keys = ["word", "tile_0", "tile_1"]
    other_postings = _with_other_prefix(other_postings).withColumnsRenamed(
        {f"other_{name}": name for name in join_keys}
    )
    candidates = probes.join(other_postings.hint("merge"), join_keys)
    candidates = candidates.filter("not other_is_stray or group < other_group")
    return candidates.filter("(previous = other_previous) is not true")


def _filter_candidate_pairs(
    candidates: DataFrame, percent: int, *extra_cols: str
) -> DataFrame:
    """Return pairs that pass the bitmap filter, with the longer line's `words` and `extra_cols`."""
    max_words = F.greatest("words", "other_words").alias("words")
    return candidates.filter(_may_be_similar(percent)).select(
        *_PAIR_KEY, max_words, *extra_cols
    )


def _similar(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Return the materialised `pairs` that meet the similarity threshold, with line keys `a, b`."""
    pair_count, word_count = pairs.agg(F.count("*"), F.sum("words")).first()
    ids = pairs.select(F.explode(F.array(*_PAIR_KEY)).alias("id")).distinct()
    candidate_lines = lines.join(
        broadcast_if_small(ids, 2 * pair_count), "id", "left_semi"
    )
    encoded = store(
        candidate_lines.select(
            "id", "line", _codes_to_string(F.col("codes")).alias("signs")
        )
    )
    is_similar = (
        f"levenshtein(signs, other_signs, int(words * {100 - percent}L div 100)) >= 0"
    )
    num_passes = _count_passes(word_count)

    def verify_pairs(pass_idx: int) -> DataFrame:
        pass_pairs = pairs.filter(
            F.pmod(F.xxhash64(*_PAIR_KEY), F.lit(num_passes)) == pass_idx
        )
        pass_pairs = pass_pairs.repartition(
            pairs.sparkSession.sparkContext.defaultParallelism, *_PAIR_KEY
        )
        pass_pairs = (
            pass_pairs.join(encoded, "id")
            .join(_with_other_prefix(encoded), "other_id")
            .filter(is_similar)
        )
        return store(
            pass_pairs.selectExpr(*pairs.columns, "line as a", "other_line as b")
        )

    return reduce(DataFrame.union, map(verify_pairs, range(num_passes)))


def _with_other_prefix(lines: DataFrame) -> DataFrame:
    return lines.toDF(*(f"other_{name}" for name in lines.columns))


def _allowed_edits(word_count: Column, percent: int) -> Column:
    return F.call_function(
        "div", word_count.cast("long") * (100 - percent), F.lit(100)
    ).cast("int")


def _may_be_similar(percent: int) -> Column:
    """Check whether a lower bound on a pair's edit distance is within the allowed edits.

    A bit set in only one line's bitmap represents a word that must be substituted or deleted. If
    that line is the shorter one, the length difference also requires insertions.
    """
    max_edits = _allowed_edits(F.greatest("words", "other_words"), percent)

    def compute_min_edits(prefix: str, other_prefix: str) -> Column:
        missing = " + ".join(
            f"bit_count({prefix}{name} & ~{other_prefix}{name})"
            for name in _BITMAP_COLUMNS
        )
        return F.expr(f"{missing} + greatest({other_prefix}words - {prefix}words, 0)")

    return (compute_min_edits("", "other_") <= max_edits) & (
        compute_min_edits("other_", "") <= max_edits
    )


def _codes_to_string(codes: Column) -> Column:
    """Map each word to one of about a million characters, so `levenshtein` counts word edits."""

    def to_surrogate_pair(code: Column) -> Column:
        return F.hex(code.cast("long").bitwiseAND(0x03FF_03FF).bitwiseOR(0xD800_DC00))

    return F.decode(
        F.unhex(F.array_join(F.transform(codes, to_surrogate_pair), "")), "UTF-16BE"
    )


def _remove_lines(lines: Column, removed_line_nos: Column) -> Column:
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_line_nos
    )
    return F.array_join(
        F.transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if `func` references it in a loop."""
    return F.transform(F.array(value), func)[0]
