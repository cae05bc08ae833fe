"""Test decontamination on synthetic documents containing exact and perturbed benchmark items."""

from difflib import SequenceMatcher
from functools import cache
from random import Random

import numpy as np
import pytest

from namepoll.llm.decontamination import LeakRules, find_leaks
from namepoll.llm.latent_space import Passages, fit_latent_basis, pack_terms
from namepoll.llm.queries import contaminated_documents
from namepoll.llm.subsequences import SequencePattern
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_random_words,
    make_documents_df,
)
from tests.support import create_dataframe, run_sql

VOCABULARY = make_random_words(Random(0), 20_000)
ZIPF_CUM_WEIGHTS = np.cumsum(1 / np.arange(1, len(VOCABULARY) + 1)).tolist()
ITEMS_SCHEMA = "item_id long, text string, answer string"


def prose(rng, num_words):
    return rng.choices(VOCABULARY, cum_weights=ZIPF_CUM_WEIGHTS, k=num_words)


def embed_in_random_text(rng, words):
    prefix, suffix = (prose(rng, rng.randrange(300)) for _ in range(2))
    return " ".join(prefix + words + suffix)


def find_contaminated_pairs(spark, texts, items, rules=LeakRules()):
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        create_dataframe(spark, items, ITEMS_SCHEMA),
        rules,
    )
    return {(row.doc_id, row.item_id) for row in leaks_df.collect()}


@pytest.mark.parametrize("block_bytes", [200_000, 50_000])
def test_detects_injected_items_without_false_positives(spark, block_bytes):
    rng = Random(1)
    items = [prose(rng, rng.randrange(14, 90)) for _ in range(240)]
    perturbations = [
        lambda words: words,
        lambda words: [f"“{word.upper()}”,\n" for word in words],
        lambda words: replace_random_words(rng, words, len(words) // 5),
        lambda words: [word for i, word in enumerate(words) if i % 6],
        lambda words: [
            x for word in words for x in [word, *prose(rng, rng.random() < 0.3)]
        ],
        lambda words: words[-max(len(words) * 2 // 3, 13) :],
    ]
    texts = [
        embed_in_random_text(rng, perturbations[i % 6](words))
        for i, words in enumerate(items)
    ]
    texts += [embed_in_random_text(rng, sorted(words)) for words in items[:60]]
    texts += [
        embed_in_random_text(rng, words[3:9]) for words in items
    ] + EDGE_CASE_TEXTS
    texts.append(" ".join(prose(rng, 200_000) + items[0]))
    item_rows = [
        (item_id, " ".join(words), None) for item_id, words in enumerate(items)
    ]
    item_rows += [
        item_rows[0],
        (900, None, None),
        (901, "?!", "x"),
        (902, VOCABULARY[500], None),
    ]
    expected = {(i, i) for i in range(len(items))} | {(len(texts) - 1, 0)}
    assert (
        find_contaminated_pairs(
            spark, texts, item_rows, LeakRules(block_bytes=block_bytes)
        )
        == expected
    )


def test_detects_short_items_in_low_rank_latent_space(spark):
    rng = Random(6)
    items = [prose(rng, 14 if item_id < 40 else 60) for item_id in range(400)]
    texts = [embed_in_random_text(rng, items[doc_id % 40]) for doc_id in range(400)]
    item_rows = [
        (item_id, " ".join(words), None) for item_id, words in enumerate(items)
    ]
    assert find_contaminated_pairs(spark, texts, item_rows) == {
        (doc_id, doc_id % 40) for doc_id in range(400)
    }


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    rng = Random(2)
    question = make_random_words(rng, 30)
    paraphrase = [word if i % 5 < 3 else "other" for i, word in enumerate(question)]
    texts = [
        embed_in_random_text(rng, paraphrase + answer)
        for answer in (["Forty-two."], ["Forty-one."])
    ]
    texts.append(embed_in_random_text(rng, ["forty", "two"]))
    assert find_contaminated_pairs(
        spark, texts, [(7, " ".join(question), "forty two")]
    ) == {(0, 7)}


def test_detects_item_present_in_every_document(spark):
    rng = Random(3)
    item = prose(rng, 20)
    texts = [" ".join(item + prose(rng, 10)) for _ in range(400)]
    assert (
        len(find_contaminated_pairs(spark, texts, [(1, " ".join(item), None)])) == 400
    )


def test_basis_spans_leading_singular_vectors(spark):
    rng = np.random.default_rng(4)
    terms = [rng.integers(1 + i % 4 * 15, 16 + i % 4 * 15, 50) for i in range(80)]
    docs = pack_terms(np.concatenate(terms), np.full(80, 50))
    idf = np.append(0, rng.uniform(1, 2, 60)).astype(np.float32)
    matrix = Passages.windows(docs, 16, 8).weighted(idf)
    terms_df = create_dataframe(
        spark, zip(docs.to_pylist()), "terms binary"
    ).repartition(3)
    basis = fit_latent_basis(terms_df, matrix, idf, (16, 8), rank=4, passes=2)
    singular_vectors = np.linalg.svd(matrix.times(np.eye(61)))[2][:4]
    assert np.linalg.norm(singular_vectors @ basis, axis=1) == pytest.approx(
        1, abs=0.01
    )


def test_sequence_alignments_match_reference():
    @cache
    def lcs_length(a, b):
        if not a or not b:
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    rng = Random(5)
    for _ in range(200):
        a, b = (tuple(rng.choices(range(4), k=rng.randrange(30))) for _ in range(2))
        assert SequencePattern(a).common_subsequence(b) == lcs_length(a, b)
        longest_match = SequenceMatcher(None, a, b).find_longest_match().size
        assert SequencePattern(a).shares_run(b, 4) == (longest_match >= 4)


def test_flags_supplied_documents_containing_exact_matches(spark, supplied_dir):
    sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    exact_matches = set(run_sql(supplied_dir, sql))
    rows = contaminated_documents(spark, supplied_dir).collect()
    flagged = {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
    assert (
        exact_matches
        and exact_matches <= flagged
        and len(flagged) <= 1.2 * len(exact_matches)
    )
    assert all(row.contaminated == bool(row.item_ids) for row in rows)
