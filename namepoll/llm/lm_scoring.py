"""Text scoring with an n-gram language model whose counts are stored in a Bloom filter."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepoll.llm.batches import Columns, sizes_to_offsets
from namepoll.llm.frequency_filter import FrequencyFilter, expected_count
from namepoll.llm.sharded_counts import (
    CountTable,
    ExactCounts,
    CountLookup,
    count_keys,
    map_with_counts,
    text_bytes,
)
from namepoll.llm.words import Words, extend_hashes, split_words

# End-of-text token, also used to pad the context before a text's first word.
_END_TOKEN = np.uint64(1)


@dataclass(frozen=True)
class LanguageModel:
    """Quantised counts of all n-grams up to `order`, and exact unigram counts."""

    order: int
    ngrams: CountTable
    tokens: CountTable
    token_total: int
    vocabulary_size: int


def fit_language_model(
    docs: DataFrame, order: int = 2, bits_per_entry: int = 10
) -> LanguageModel:
    """Count all n-grams in `text`. There is no pruning, so the filter grows with the corpus.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Null texts
    are treated as empty and have only the end token. Duplicate rows are counted each time.
    """
    texts = docs.select("text")
    size_bytes = text_bytes(texts)
    ngrams = count_keys(
        texts, size_bytes, partial(_ngram_keys, order), FrequencyFilter(bits_per_entry)
    )
    tokens = count_keys(texts, size_bytes, partial(_ngram_keys, 1), ExactCounts())
    token_total, vocabulary_size = tokens.shards.agg(
        F.sum("total"), F.sum("distinct_keys")
    ).first()
    return LanguageModel(order, ngrams, tokens, token_total or 0, vocabulary_size or 0)


def score_texts(
    docs: DataFrame, model: LanguageModel, context_weight: float = 0.4
) -> DataFrame:
    """Compute the log10 probability of each full `text`, returning one row per input row.

    `score` uses only the Bloom filter. A token's add-one smoothed probability is interpolated with
    its probability given each longer context found in the filter, weighted by `context_weight`. An
    n-gram's count is capped by its prefix and suffix counts, which corrects most false positives.

    `base_score` is the exact add-one unigram score, as a baseline. `n_known` counts how many of the
    `n_tokens` were seen in training. Null texts are scored as empty, and `doc_id` is passed through,
    even if null. A model fitted on an empty corpus scores every text as 0.
    """
    order = model.order
    denominator = model.token_total + model.vocabulary_size + 1

    def score_batch(
        batch: pa.RecordBatch, lookup_levels: CountLookup, lookup_counts: CountLookup
    ) -> Columns:
        tokens = _tokenize(batch["text"])
        starts = sizes_to_offsets(tokens.counts)[:-1]
        exact_counts = lookup_counts(tokens.hashes)
        estimated_counts = [
            expected_count(lookup_levels(keys)) for keys in _hash_ngrams(tokens, order)
        ]
        probabilities = _interpolate(
            estimated_counts, tokens.counts, denominator, context_weight
        )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": tokens.counts,
            "n_known": np.add.reduceat(exact_counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((exact_counts + 1) / denominator), starts
            ),
            "score": np.add.reduceat(np.log10(probabilities), starts),
        }

    return map_with_counts(
        docs.select(F.col("doc_id").cast("long"), "text"),
        [model.ngrams, model.tokens],
        score_batch,
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )


def _interpolate(
    estimated_counts: list[np.ndarray],
    lengths: np.ndarray,
    denominator: int,
    weight: float,
) -> np.ndarray:
    """Interpolate each token's probability from the counts of all n-grams that end with it."""
    offsets = sizes_to_offsets(lengths)
    capped_counts = estimated_counts[0]
    text_count = capped_counts[offsets[1:] - 1]
    probabilities = np.minimum((capped_counts + 1) / denominator, 1)
    for counts in estimated_counts[1:]:
        context_counts = np.roll(capped_counts, 1)
        context_counts[offsets[:-1]] = text_count
        capped_counts = np.minimum(counts, np.minimum(context_counts, capped_counts))
        interpolated = (
            weight * capped_counts / np.maximum(context_counts, 1)
            + (1 - weight) * probabilities
        )
        probabilities = np.where(context_counts > 0, interpolated, probabilities)
    return probabilities


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(texts)
    return Words(
        np.insert(words.hashes, np.cumsum(words.counts), _END_TOKEN), words.counts + 1
    )


def _hash_ngrams(tokens: Words, order: int) -> list[np.ndarray]:
    """Hash the n-gram ending at each token, returning one array for each n up to `order`."""
    starts = sizes_to_offsets(tokens.counts)[:-1]
    ngrams = [tokens.hashes]
    start_context = np.array([_END_TOKEN])
    while len(ngrams) < order:
        context = np.roll(ngrams[-1], 1)
        context[starts] = start_context
        ngrams.append(extend_hashes(context, tokens.hashes))
        start_context = extend_hashes(start_context, _END_TOKEN + np.uint64(1))
    return ngrams


def _ngram_keys(order: int, texts: pa.Array) -> np.ndarray:
    return np.concatenate(_hash_ngrams(_tokenize(texts), order))
