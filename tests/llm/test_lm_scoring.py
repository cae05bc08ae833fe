"""Test language model scores against a dictionary-based n-gram reference implementation."""

from collections import Counter
from math import log10
from random import Random
from zlib import crc32

import pytest

from namepoll.llm import sharded_counts
from namepoll.llm.definitions import load_corpus_sql
from namepoll.llm.lm_scoring import fit_language_model, score_texts
from namepoll.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_random_words,
    make_documents_df,
    words_of,
)
from tests.support import assert_matches_sql, assert_same_rows, run_sql, create_session


def generate_phrase_texts(count):
    rng = Random(7)
    phrases = [" ".join(make_random_words(rng, 4)) for _ in range(40)]
    return [
        " ".join(rng.choices(phrases, k=rng.randrange(5, 30))) for _ in range(count)
    ]


def extract_ngrams(text, order):
    padded = [" "] * (order - 1) + words_of(text) + [""]
    ends = range(order, len(padded) + 1)
    return [[tuple(padded[end - n : end]) for n in range(1, order + 1)] for end in ends]


def reference_scores(train_texts, texts, order):
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in extract_ngrams(text, order)
        for ngram in ngrams
    )
    smoothed_total = 1 + sum(
        count + 1 for ngram, count in counts.items() if len(ngram) == 1
    )

    def get_quantised_count(ngram):
        count = len(train_texts) if ngram[-1] == " " else counts[ngram]
        return count and (3 * 2 ** (count.bit_length() - 1) - 1) / 2

    def interpolate_probability(ngrams):
        prob = (get_quantised_count(ngrams[0]) + 1) / smoothed_total
        for ngram in ngrams[1:]:
            if context_count := get_quantised_count(ngram[:-1]):
                prob = 0.4 * get_quantised_count(ngram) / context_count + 0.6 * prob
        return prob

    for doc_id, text in enumerate(texts):
        token_ngrams = extract_ngrams(text, order)
        unigram_counts = [counts[ngrams[0]] for ngrams in token_ngrams]
        base_score = sum(
            log10((count + 1) / smoothed_total) for count in unigram_counts
        )
        yield doc_id, len(unigram_counts), sum(
            map(bool, unigram_counts)
        ), base_score, sum(map(log10, map(interpolate_probability, token_ngrams)))


@pytest.mark.parametrize(("order", "broadcast_bytes"), [(2, 2**30), (3, 0)])
def test_scores_match_quantised_count_reference(
    spark, monkeypatch, order, broadcast_bytes
):
    monkeypatch.setattr(sharded_counts, "_TEXT_BYTES_PER_SHARD", 5_000)
    monkeypatch.setattr(sharded_counts, "_CHUNKS_PER_SHARD_COPY", 3)
    session = create_session(
        spark, {sharded_counts.BROADCAST_BYTES_SETTING: str(broadcast_bytes)}
    )
    texts = generate_phrase_texts(120) + EDGE_CASE_TEXTS * 2
    # Oversize the filter so it produces no false positives on this small set of n-grams.
    model = fit_language_model(
        make_documents_df(session, texts[::3]), order, bits_per_entry=4000
    )
    assert model.ngrams.shard_count > 2
    scores_df = score_texts(make_documents_df(session, texts), model)
    assert_same_rows(scores_df.collect(), reference_scores(texts[::3], texts, order))


def test_held_out_text_scores_higher_than_reordered_text(spark):
    texts = generate_phrase_texts(220)
    reordered_texts = [" ".join(sorted(text.split())) for text in texts[200:]]
    model = fit_language_model(make_documents_df(spark, texts[:200]))
    rows = sorted(
        score_texts(
            make_documents_df(spark, texts[200:] + reordered_texts), model
        ).collect()
    )
    for original, reordered in zip(rows[:20], rows[20:]):
        assert original.base_score == pytest.approx(reordered.base_score)
        assert max(reordered.score, original.base_score) < 1.5 * original.score < 0


def test_model_trained_on_empty_corpus_scores_zero(spark):
    scores_df = score_texts(
        make_documents_df(spark, ["a b"]),
        fit_language_model(make_documents_df(spark, [])),
    )
    assert_same_rows(scores_df.collect(), [(0, 3, 0, 0.0, 0.0)])


def test_unigram_baseline_matches_reference_sql(spark, supplied_dir):
    id_rows = run_sql(supplied_dir, "SELECT doc_id FROM documents")
    held_out_ids = [doc_id for (doc_id,) in id_rows if crc32(b"%d" % doc_id) % 7 == 2]
    folds_sql = f"SELECT doc_id, doc_id IN {held_out_ids} AS held_out FROM documents"
    sql = f"WITH folds AS ({folds_sql}) SELECT * FROM ({load_corpus_sql('unigram_scores')})"
    assert_matches_sql(
        language_model_scores(spark, supplied_dir).drop("score"), supplied_dir, sql
    )
