"""Test word hashing, the frequency filter and the count tree against plain Python references."""

from itertools import chain

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from namepoll.llm.count_tree import CountTree, Points
from namepoll.llm.frequency_filter import (
    FrequencyFilter,
    expected_count,
    quantise_counts,
)
from namepoll.llm.words import (
    Vocabulary,
    split_normalized_words,
    shingle_hashes,
    split_words,
)
from tests.llm.support import words_of

TEXTS = st.lists(
    st.none() | st.text("aAbé\0 \n\x0b\x1c", max_size=60), min_size=1, max_size=8
)
quick_settings = settings(deadline=None, database=None, derandomize=True)


def assert_hashes_one_to_one(actual, expected):
    assert actual.counts.tolist() == list(map(len, expected))
    values = list(chain.from_iterable(expected))
    assert (
        len(set(zip(actual.hashes, values)))
        == len(set(actual.hashes))
        == len(set(values))
    )


@quick_settings
@given(TEXTS)
def test_word_hashes_are_one_to_one(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert_hashes_one_to_one(split_words(sliced), list(map(words_of, texts)))


@quick_settings
@given(TEXTS, st.integers(1, 5))
def test_shingles_do_not_cross_document_boundaries(texts, width):
    expected = [
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in map(words_of, texts)
    ]
    assert_hashes_one_to_one(
        shingle_hashes(split_words(pa.array(texts, pa.string())), width), expected
    )


def test_long_word_hash_depends_on_every_byte_and_byte_order():
    word = "abcdefgh" + "ijklmnop" + "qrstuvwx" + "y"
    variants = [word[:i] + "_" + word[i + 1 :] for i in range(len(word))]
    variants += [word, word[:8] + word[16:24] + word[8:16] + "y"]
    assert len(set(split_words(pa.array(variants)).hashes)) == len(variants)


def test_normalized_words_ignore_case_and_punctuation():
    words = split_normalized_words(
        pa.array(["“Éa,” it’s 42!", "éa it's\N{NO-BREAK SPACE}42"])
    )
    assert (
        words.counts.tolist() == [4, 4] and (words.hashes[:4] == words.hashes[4:]).all()
    )


def test_vocabulary_assigns_ids_only_to_known_words():
    hashes = np.random.default_rng(0).integers(1, 2**64, 40_000, np.uint64)
    word_ids = Vocabulary(hashes[:20_000]).numbers(hashes)
    assert (
        sorted(word_ids[:20_000]) == list(range(1, 20_001))
        and not word_ids[20_000:].any()
    )


def test_frequency_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(1)
    keys = np.sort(rng.integers(0, 2**64, 60_000, np.uint64))
    counts = np.minimum(rng.zipf(1.3, len(keys)), 2**50) * (np.arange(len(keys)) % 2)
    bloom = FrequencyFilter()
    errors = bloom.read(bloom.pack(keys[1::2], counts[1::2]), keys) - quantise_counts(
        counts
    )
    assert (
        errors.min() == 0
        and np.mean(errors > 0) < 0.015
        and np.mean(errors > 1) < 0.001
    )


def test_expected_count_is_midpoint_of_quantisation_bin():
    assert expected_count(quantise_counts(np.arange(9))).tolist() == [
        0,
        1,
        2.5,
        2.5,
        *[5.5] * 4,
        11.5,
    ]


def test_count_tree_search_matches_brute_force():
    rng = np.random.default_rng(2)
    counts = rng.poisson(3, (30, 16)).repeat(20, axis=0) + rng.poisson(0.3, (600, 16))
    points = Points(
        counts, counts.sum(axis=1) + rng.integers(0, 3, 600), np.arange(600) // 7
    )
    overlap = np.minimum(counts[:, None], counts).sum(axis=2)
    union = points.sizes[:, None] + points.sizes - overlap
    is_candidate = (100 * overlap >= 80 * union) & (
        points.labels[:, None] != points.labels
    )
    actual_pairs = [
        pair for batch in CountTree(points).search(points, 80) for pair in zip(*batch)
    ]
    assert sorted(actual_pairs) == list(zip(*np.nonzero(is_candidate))) != []
