"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest

from namepoll.llm import jaccard_join
from namepoll.llm.jaccard_join import (
    JoinRules,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    make_random_words,
    find_component_roots,
    make_documents_df,
    words_of,
)
from tests.support import assert_same_rows


def shingles_of(text):
    words = words_of(text)
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def brute_force_jaccard_pairs(shingle_sets):
    for a, b in combinations(shingle_sets, 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a] | shingle_sets[b])
        if intersection_size and 100 * intersection_size >= 80 * union_size:
            yield a, b, intersection_size / union_size


@pytest.fixture(scope="module")
def texts():
    rng = Random(3)
    base_words, footer, chain_words = (
        make_random_words(rng, count) for count in (120, 40, 200)
    )
    docs = [replace_random_words(rng, base_words, rng.randrange(5)) for _ in range(150)]
    docs += [make_random_words(rng, rng.randrange(30)) + footer for _ in range(80)]
    docs += [chain_words[start : start + 60] for start in range(0, 140, 5)]
    docs += [chain_words[:length] for length in (8, 9, 12, 14, 15)] + [
        ["again"] * 9,
        ["AGAIN"] * 500,
    ]
    long_doc = make_random_words(rng, 30_000)
    docs += [long_doc, replace_random_words(rng, long_doc, 300), long_doc[:20_000]]
    texts = [
        rng.choice([" ", "\n\t"]).join(words) for words in docs
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def test_clusters_match_brute_force_connected_components(strained_spark, texts):
    shingle_sets = dict(enumerate(map(shingles_of, texts)))
    roots = find_component_roots(
        shingle_sets, [pair[:2] for pair in brute_force_jaccard_pairs(shingle_sets)]
    )
    clusters_df = cluster_near_duplicates(
        make_documents_df(strained_spark, texts), JoinRules(tree_sets=40)
    )
    assert_same_rows(
        clusters_df.collect(),
        [(doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets],
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts):
    shingle_sets = dict(enumerate(map(shingles_of, texts)))
    first_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    members_df, pairs_df = find_similar_pairs(make_documents_df(spark, texts))
    expected = [
        (doc_id, len(shingle_sets[doc_id]), first_ids.get(shingle_sets[doc_id], doc_id))
        for doc_id in shingle_sets
    ]
    assert_same_rows(members_df.collect(), expected)
    expected = list(
        brute_force_jaccard_pairs(
            {doc_id: shingle_sets[doc_id] for doc_id in sorted(first_ids.values())}
        )
    )
    assert_same_rows(pairs_df.collect(), expected)
    assert any(similarity == 0.8 for _, _, similarity in expected)


def test_large_cluster_needs_few_verifications_per_document(spark, monkeypatch):
    rng = Random(4)
    pair_counts = []
    original_verify = jaccard_join._verified
    base_words = make_random_words(rng, 200)
    corpus = [" ".join(replace_random_words(rng, base_words, 1)) for _ in range(1500)]
    # Excerpts have no rare shingles, so they become hubs even though they match no other document.
    corpus += [" ".join(base_words[start : start + 44]) for start in range(0, 200, 20)]

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    clusters_df = cluster_near_duplicates(make_documents_df(spark, corpus))
    assert (
        clusters_df.filter("component_id = 0").count() == 1500
        and sum(pair_counts) < 12 * 1500
    )
