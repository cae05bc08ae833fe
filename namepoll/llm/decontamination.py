"""Detect benchmark contamination in a corpus, including paraphrased items.

Corpus and benchmark passages are projected into a shared latent space, where a cosine similarity
search generates candidates. Each candidate is then aligned with the full item by longest common
subsequence. High overlap counts as a leak; lower overlap counts only if the answer also appears.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepoll.llm.batches import Columns, to_list_array, map_batches
from namepoll.llm.latent_space import (
    Passages,
    SparseMatrix,
    fit_latent_basis,
    pack_terms,
    compute_passage_frequencies,
)
from namepoll.llm.rows import deduplicate_by_key, exclude_ids
from namepoll.llm.subsequences import SequencePattern
from namepoll.llm.words import Vocabulary, split_normalized_words
from namepoll.sources.scratch import store, store_and_clean_up

_LEAK_SCHEMA = (
    "doc_id long, item_id long, cosine double, overlap double, has_answer boolean"
)
_COSINE_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and search settings for leak detection.

    A document leaks an item if a span 1.5 times the item's length contains enough of its words in
    order: a fraction `min_overlap`, a fraction `min_overlap_with_answer` plus the answer, or any
    `min_run` consecutive words. A match needs at least `min_words` words, unless it covers the
    whole item and has at least `min_item_words`. If an item has no answer, its last
    `closing_words` words are used instead.

    Items are split into passages of `passage_words` words and documents into windows twice as long,
    so a leaked passage always fits within some window. A window is a candidate if its latent cosine
    similarity to a passage is at least `min_cosine` and its projection onto the passage vector is
    at least `min_presence` of that vector's norm. Terms that occur in more than `stop_share` of all
    windows and in more than `stop_windows` windows are stop words for candidate search only.
    The benchmark is processed in blocks of about `block_bytes` bytes.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.45
    min_run: int = 13
    min_words: int = 8
    min_item_words: int = 4
    closing_words: int = 4
    passage_words: int = 32
    rank: int = 160
    svd_passes: int = 2
    min_cosine: float = 0.3
    min_presence: float = 0.15
    stop_share: float = 0.05
    stop_windows: int = 100
    block_bytes: int = 200_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document and leaked item, with `cosine`, `overlap` and `has_answer`.

    `benchmark` has `item_id`, `text` and optionally `answer`. Case and punctuation are ignored.
    Texts and items that are null or have no words never match. Items with identical text are
    reported separately. Documents are deduplicated with `deduplicate_by_key`.
    """
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_bytes / rules.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    searches = (
        partial(_search_item_block, texts, items.filter(block_id == n), rules)
        for n in range(num_blocks)
    )
    leaks = reduce(
        DataFrame.union,
        (store_and_clean_up(docs.sparkSession, search) for search in searches),
    )
    max_metrics = [
        F.max(name).alias(name) for name in ("cosine", "overlap", "has_answer")
    ]
    return leaks.groupBy("doc_id", "item_id").agg(*max_metrics)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    return exclude_ids(docs, find_leaks(docs, benchmark, rules), "doc_id")


def _search_item_block(
    texts: DataFrame, block: DataFrame, rules: LeakRules
) -> DataFrame:
    """Search all texts for one block of benchmark items.

    The vocabulary is limited to the items' words, since no others can increase similarity to them.
    """
    spark = texts.sparkSession
    items = block.toArrow().sort_by("text")
    questions, answers = (
        split_normalized_words(items[name].combine_chunks())
        for name in ("text", "answer")
    )
    if not len(questions.hashes):
        return spark.createDataFrame([], _LEAK_SCHEMA)
    vocabulary = Vocabulary(np.concatenate([questions.hashes, answers.hashes]))

    def encode_terms(batch: pa.RecordBatch) -> Columns:
        words = split_normalized_words(batch["text"])
        terms = pack_terms(vocabulary.numbers(words.hashes), words.counts)
        return {"doc_id": batch["doc_id"], "terms": terms}

    docs = store(map_batches(texts, "text", encode_terms, "doc_id long, terms binary"))
    question_terms, answer_terms = (
        to_list_array(vocabulary.numbers(words.hashes), words.counts)
        for words in (questions, answers)
    )
    packed_questions = pack_terms(
        vocabulary.numbers(questions.hashes), questions.counts
    )
    index = spark.sparkContext.broadcast(
        _build_index(docs, packed_questions, len(vocabulary), rules)
    )
    benchmark_items = [
        _BenchmarkItem(
            item_id,
            SequencePattern(words),
            SequencePattern(answer or words[-rules.closing_words :]),
        )
        for item_id, words, answer in zip(
            items["item_id"].to_pylist(),
            question_terms.to_pylist(),
            answer_terms.to_pylist(),
        )
    ]
    return map_batches(
        docs,
        "terms",
        lambda batch: _find_batch_leaks(batch, index.value, benchmark_items, rules),
        _LEAK_SCHEMA,
    )


@dataclass(frozen=True)
class _PassageIndex:
    """Item passages as latent unit vectors, with norms (`lengths`) and item indices (`owners`)."""

    idf: np.ndarray
    basis: np.ndarray
    directions: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class _BenchmarkItem:
    item_id: int | None
    words: SequencePattern
    answer: SequencePattern


def _build_index(
    docs: DataFrame, items: pa.Array, term_count: int, rules: LeakRules
) -> _PassageIndex:
    window_params = (2 * rules.passage_words, rules.passage_words)
    passages = Passages.windows(items, rules.passage_words, rules.passage_words)
    frequencies, window_counts = compute_passage_frequencies(
        docs, term_count, *window_params
    )
    is_stop_word = (frequencies > rules.stop_share) & (
        window_counts > rules.stop_windows
    )
    # A widely leaked item has only frequent terms, so always keep the rarer half of each passage.
    for start, end in zip(passages.starts, passages.ends):
        terms = np.unique(passages.terms[start:end])
        is_stop_word[
            terms[np.argsort(frequencies[terms], kind="stable")[: -(-len(terms) // 2)]]
        ] = False
    is_stop_word[0] = True
    idf = np.where(is_stop_word, 0, 1 - np.log(frequencies)).astype(np.float32)

    weights = passages.weighted(idf)
    balanced_weights = _balance_passage_weights(weights, passages)
    basis = fit_latent_basis(
        docs, balanced_weights, idf, window_params, rules.rank, rules.svd_passes
    )
    vectors = weights.times(basis)
    norms = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    return _PassageIndex(idf, basis, vectors / norms[:, None], norms, passages.owners)


def _balance_passage_weights(weights: SparseMatrix, passages: Passages) -> SparseMatrix:
    """Normalise passages to equal weight so that the basis also represents short items.

    Overlapping passages are down-weighted in proportion to their overlap.
    """
    squared_norms = np.bincount(weights.rows, weights.values**2)[weights.rows]
    item_idx = passages.owners[weights.rows]
    total_lengths = np.bincount(passages.owners, passages.ends - passages.starts)
    scale = np.sqrt(
        np.diff(passages.bounds)[item_idx] / total_lengths[item_idx] / squared_norms
    )
    return replace(weights, values=(weights.values * scale).astype(np.float32))


def _candidates(
    windows: Passages, index: _PassageIndex, rules: LeakRules
) -> Iterator[tuple[int, int, float]]:
    """Yield (window index, item index, cosine) for pairs that are similar in the latent space."""
    vectors = windows.weighted(index.idf).times(index.basis)
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    batch_size = max(1, _COSINE_BATCH_SIZE // len(index.owners))
    for start in range(0, len(vectors), batch_size):
        projections = vectors[start : start + batch_size] @ index.directions.T
        pair_idx = np.flatnonzero(projections >= rules.min_presence * index.lengths)
        window_idx, passage_idx = np.divmod(pair_idx, len(index.owners))
        cosines = projections[window_idx, passage_idx] / norms[start + window_idx]
        is_similar = cosines >= rules.min_cosine
        candidates = (
            start + window_idx[is_similar],
            index.owners[passage_idx[is_similar]],
            cosines[is_similar],
        )
        yield from zip(*(column.tolist() for column in candidates))


def _find_batch_leaks(
    batch: pa.RecordBatch,
    index: _PassageIndex,
    items: list[_BenchmarkItem],
    rules: LeakRules,
) -> Columns:
    windows = Passages.windows(
        batch["terms"], 2 * rules.passage_words, rules.passage_words
    )
    leaks = []
    for window_idx, item_idx, cosine in _candidates(windows, index, rules):
        row = windows.owners[window_idx]
        item = items[item_idx]
        margin = item.words.size * 3 // 2
        start = max(windows.starts[window_idx] - margin, windows.bounds[row])
        end = min(
            windows.ends[window_idx] + margin + item.answer.size,
            windows.bounds[row + 1],
        )
        if match := _verify_leak(item, windows.terms[start:end].tolist(), rules):
            leaks.append(
                (batch["doc_id"][row].as_py(), item.item_id, min(cosine, 1), *match)
            )
    column_names = ["doc_id", "item_id", "cosine", "overlap", "has_answer"]
    return {name: [leak[i] for leak in leaks] for i, name in enumerate(column_names)}


def _verify_leak(
    item: _BenchmarkItem, region: list[int], rules: LeakRules
) -> tuple[float, bool] | None:
    """Return `(overlap, has_answer)` if the region leaks the item, otherwise None."""
    pattern, size = item.words, item.words.size
    min_match_words = max(min(rules.min_words, size), rules.min_item_words)
    region_lcs = pattern.common_subsequence(region)
    has_exact_run = region_lcs >= rules.min_run and pattern.shares_run(
        region, rules.min_run
    )
    if not has_exact_run and region_lcs < max(
        min_match_words, rules.min_overlap_with_answer * size
    ):
        return None
    starts = range(0, max(len(region) - size, 1), max(size // 8, 1))
    span_lcs = max(
        pattern.common_subsequence(region[start : start + size * 3 // 2 + 1])
        for start in starts
    )
    has_answer = item.answer.shares_run(region, item.answer.size)
    threshold = rules.min_overlap_with_answer if has_answer else rules.min_overlap
    return (
        (span_lcs / size, has_answer)
        if has_exact_run or span_lcs >= max(min_match_words, threshold * size)
        else None
    )
