"""Language identification that models each document as a mixture of languages.

Each text is split into short spans, each assumed to be monolingual. Expectation-maximisation (EM)
estimates the language proportions that maximise the spans' n-gram likelihood. Languages are then
added in descending order of proportion while the likelihood gain exceeds a penalty.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepoll.llm.batches import (
    Columns,
    to_list_array,
    expand_runs,
    map_batches,
    sizes_to_offsets,
    sum_arrays,
)
from namepoll.llm.words import build_translation_table, utf8_bytes

UNDETERMINED = "und"

_BUCKET_BITS = 17
_SMOOTHING = 0.05
_SPAN_BYTES = 48
_EM_STEPS = 50
_EM_TOLERANCE = 1e-3

# Each byte appears in four 4-grams, so summing their log likelihoods counts the evidence four times.
_GRAM_BYTES = 4
_BLANK_GRAM = np.uint32(0x20202020)
_LETTERS_ONLY = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalpha())
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Log probabilities of hashed byte 4-grams, with one row per language in `languages`."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_profiles(
    labelled: DataFrame, max_languages: int = 200
) -> LanguageProfiles:
    """Fit a 4-gram profile per language from the rows with non-null `text` and `lang`.

    Each profile uses 0.5 MB. Raises ValueError if there are more than `max_languages` labels.
    """
    training_df = labelled.select("text", "lang").dropna()
    if (num_languages := training_df.select("lang").distinct().count()) > max_languages:
        raise ValueError(
            f"{num_languages} languages are more than max_languages = {max_languages}"
        )

    def count_ngrams(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        counts = {}
        for language in batch["lang"].unique():
            buckets, _ = _hash_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts[language.as_py()] = np.bincount(buckets, minlength=1 << _BUCKET_BITS)
        return counts

    totals = sum_arrays(training_df, "text", count_ngrams)
    languages = sorted(
        language for language, counts in totals.items() if counts[1:].any()
    )
    log_probabilities = np.zeros((len(languages), 1 << _BUCKET_BITS), np.float32)
    for row, language in zip(log_probabilities, languages):
        smoothed = totals[language][1:] + _SMOOTHING
        row[1:] = np.log(smoothed / smoothed.sum())
    return LanguageProfiles(languages, log_probabilities)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, penalty: float = 4.0
) -> DataFrame:
    """Identify the languages in each full `text`, returning one row per input row.

    `languages` lists the selected languages and their shares, by descending share and then name.
    Each additional language must raise the log likelihood by `penalty` plus half the log of the
    span count. `lang_pred` is the top language, and `score` is the expected fraction of the text
    in that language, which is low for both mixed texts and texts too short to classify.

    Null texts and texts without letters get `und` with score 0, as do all texts if `profiles` has
    no languages. `doc_id` is passed through, even if null.
    """
    labels = np.array([*profiles.languages, UNDETERMINED], object)
    profiles_broadcast = docs.sparkSession.sparkContext.broadcast(
        profiles.log_probabilities
    )

    def classify_batch(batch: pa.RecordBatch) -> Columns:
        has_letter = pc.match_substring_regex(batch["text"], r"\p{L}").fill_null(False)
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & (len(labels) > 1)
        shares = np.zeros((len(batch), len(labels)))
        scores = np.zeros(len(batch))
        if is_classifiable.any():
            spans = _Spans.of(
                batch["text"].filter(is_classifiable), profiles_broadcast.value
            )
            shares[is_classifiable, :-1] = _select_languages(spans, penalty)
            scores[is_classifiable] = _confidence(spans, shares[is_classifiable, :-1])
        ranking = np.argsort(-shares, axis=1, kind="stable")
        sizes = (shares > 0).sum(axis=1)
        text_idx, rank = expand_runs(sizes)
        language_idx = ranking[text_idx, rank]
        fields = [
            pa.array(labels[language_idx], pa.string()),
            shares[text_idx, language_idx],
        ]
        return {
            "doc_id": batch["doc_id"],
            "lang_pred": labels[np.where(is_classifiable, ranking[:, 0], -1)],
            "score": scores,
            "languages": to_list_array(
                pa.StructArray.from_arrays(fields, ["lang", "share"]), sizes
            ),
        }

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        "text",
        classify_batch,
        "doc_id long, lang_pred string, score double,"
        " languages array<struct<lang: string, share: double>>",
    )


@dataclass(frozen=True)
class _Spans:
    """Relative likelihoods of shape (languages, spans), and the span count of each text."""

    likelihoods: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, log_probabilities: np.ndarray) -> "_Spans":
        """Split texts containing letters into equal-length spans, dropping spans with no letters."""
        buckets, offsets = _hash_ngrams(texts)
        lengths = np.diff(offsets)
        counts = -(-lengths // _SPAN_BYTES)
        text_idx, span_idx = expand_runs(counts)
        starts = offsets[text_idx] + span_idx * lengths[text_idx] // counts[text_idx]
        has_letter = np.maximum.reduceat(buckets, starts) > 0
        log_lik = np.array(
            [np.add.reduceat(row.take(buckets), starts) for row in log_probabilities]
        )
        log_lik = log_lik.compress(has_letter, axis=1).astype(np.float64) / _GRAM_BYTES
        return cls(
            np.exp(log_lik - log_lik.max(axis=0)), np.bincount(text_idx[has_letter])
        )

    def only(self, text_mask: np.ndarray) -> "_Spans":
        span_mask = np.repeat(text_mask, self.counts)
        return _Spans(
            self.likelihoods.compress(span_mask, axis=1), self.counts[text_mask]
        )

    def expect(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean posterior and log likelihood given `shares` (the E-step)."""
        joint = self.likelihoods * np.repeat(shares.T, self.counts, axis=1)
        evidence = np.maximum(joint.sum(axis=0), np.finfo(np.float64).tiny)
        starts = sizes_to_offsets(self.counts)[:-1]
        posterior = np.add.reduceat(joint / evidence, starts, axis=1) / self.counts
        return posterior.T, np.add.reduceat(np.log(evidence), starts)


def _run_em(spans: _Spans, language_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run EM with per-text convergence, so results do not depend on other texts in the batch."""
    shares = language_mask / language_mask.sum(axis=1, keepdims=True)
    log_lik = np.zeros(len(shares))
    active_idx = np.arange(len(shares))
    for _ in range(_EM_STEPS):
        updated, log_lik[active_idx] = spans.expect(shares[active_idx])
        unconverged = np.abs(updated - shares[active_idx]).max(axis=1) > _EM_TOLERANCE
        shares[active_idx] = updated
        if not unconverged.any():
            break
        spans = spans.only(unconverged)
        active_idx = active_idx[unconverged]
    return shares, log_lik


def _select_languages(spans: _Spans, penalty: float) -> np.ndarray:
    """Return each text's shares for the language set with the highest penalised likelihood."""
    num_languages = len(spans.likelihoods)
    unrestricted_shares, upper_bound = _run_em(
        spans, np.ones((len(spans.counts), num_languages))
    )
    ranks = np.argsort(np.argsort(-unrestricted_shares, axis=1, kind="stable"), axis=1)
    language_penalty = penalty + np.log(spans.counts) / 2
    best_shares, best_scores = _run_em(spans, ranks < 1)
    for num_extra in range(1, num_languages):
        can_improve = upper_bound - num_extra * language_penalty > best_scores
        if not can_improve.any():
            break
        shares, scores = _run_em(
            spans.only(can_improve), ranks[can_improve] <= num_extra
        )
        scores -= num_extra * language_penalty[can_improve]
        is_better = scores > best_scores[can_improve]
        improved_idx = np.flatnonzero(can_improve)[is_better]
        best_shares[improved_idx], best_scores[improved_idx] = (
            shares[is_better],
            scores[is_better],
        )
    return best_shares


def _confidence(spans: _Spans, shares: np.ndarray) -> np.ndarray:
    """Return the top language's mean posterior, with a pseudocount of one span per language."""
    posterior, _ = spans.expect(shares * (spans.counts[:, None] - 1) + 1)
    return posterior[np.arange(len(shares)), shares.argmax(axis=1)].clip(0, 1)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the 4-gram at each byte position, and the text offsets.

    Texts are padded with spaces, so no 4-gram spans two texts. Bucket 0 is the all-space 4-gram.
    """
    padded = pc.binary_join_element_wise(
        "   ", pc.utf8_lower(texts.cast(pa.string())), ""
    )
    content, offsets = utf8_bytes(padded)
    ngrams = np.ndarray(
        len(content), "<u4", content.translate(_LETTERS_ONLY) + b"   ", strides=(1,)
    )
    ngrams = ngrams - _BLANK_GRAM
    buckets = ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - _BUCKET_BITS)
    return np.maximum(buckets, ngrams != 0).astype(np.intp), offsets
