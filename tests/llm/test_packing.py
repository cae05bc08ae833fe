"""Test sequence packing against a naive best-two-fit reference, and token IDs against the tokenizer."""

import os
import struct
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from math import ceil
from pathlib import Path
from random import Random
from zlib import crc32

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from namepoll.llm import tokenizing
from namepoll.llm.packing import (
    assemble_sequences,
    pack_best_two_fit,
    split_documents,
    pack_pieces,
)
from namepoll.llm.queries import packed_documents
from tests.llm.support import EDGE_CASE_TEXTS, make_random_words, make_documents_df
from tests.support import assert_same_rows, run_sql


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_bins(lengths, capacity):
    remaining = sorted(lengths, reverse=True)
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(current_bin) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            unpacked = Counter([*remaining, current_bin.pop()]) - Counter(pair)
            remaining = sorted(unpacked.elements(), reverse=True)
            current_bin += pair
        yield Counter(current_bin)


def reference_pieces(docs, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for piece_index, (start, end) in enumerate(
            pairwise([0, *range(len(ids), 0, -capacity)[::-1]])
        ):
            checksum = crc32(struct.pack(f"<{end - start}I", *ids[start:end]))
            yield doc_id, piece_index, start, end - start, checksum


def filled_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    return sequence_lengths


def test_swaps_shortest_piece_for_better_fitting_pair():
    bins = list(pack_best_two_fit({10: 1, 8: 1, 5: 2, 12: 0}, 20))
    assert bins == [({10: 1, 5: 2}, 1), ({8: 1}, 1)]


@pytest.mark.parametrize("seed", range(5))
def test_histogram_packing_matches_reference(seed):
    rng = Random(seed)
    for _ in range(60):
        lengths = rng.choices(rng.sample(range(1, 41), rng.randrange(1, 12)), k=60)
        planned_bins = [
            pattern
            for pattern, n in pack_best_two_fit(Counter(lengths), 40)
            for _ in range(n)
        ]
        assert planned_bins == list(reference_bins(lengths, 40))


def test_plan_size_does_not_grow_with_corpus_size():
    rng = Random(1)
    histogram = {length: rng.randrange(10**12) for length in range(1, 1025)}
    bins = list(pack_best_two_fit(histogram, 1024))
    packed_counts = Counter()
    for pattern, repeats in bins:
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(bins) < 4 * 1024


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 2000)
    rng = Random(2)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = tokenizing.Encoder(Path(tokenizer_file(name)).read_text("utf-8"))
    fragments = [
        *"    \n\t\x1c\x85\xa0　aé字😀\0.7'",
        "'s",
        "the",
        "<|endoftext|>",
        "<|end",
    ]
    for _ in range(40):
        texts = [None] + [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(80)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        for text, (start, end) in zip(texts, pairwise(offsets), strict=True):
            expected = tokenizer.encode(text or "", add_special_tokens=False)
            assert list(ids[start:end]) == expected.ids


def test_word_cache_uses_little_memory_per_entry():
    encoder = tokenizing.Encoder(Path(tokenizer_file()).read_text("utf-8"))
    texts = pa.array([" ".join(make_random_words(Random(4), 50_000))])
    encoder.encode(pa.array(["first use"]))
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 80 * 50_000


def test_sequences_contain_every_token_exactly_once(strained_spark):
    rng = Random(3)
    texts = [" ".join(make_random_words(rng, rng.randrange(40))) for _ in range(150)]
    texts += EDGE_CASE_TEXTS * 2 + [" a" * 63, " a" * 64, " a" * 127]
    pieces_df = split_documents(
        make_documents_df(strained_spark, texts), tokenizer_file(), 64, 2
    )
    packed_df = pack_pieces(pieces_df, 64)
    rows = packed_df.collect()
    assert_same_rows([row[:5] for row in rows], reference_pieces(enumerate(texts), 64))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: len(ids) for sequence_id, ids in sequences.items()
    } == filled_sequences(rows, 64)
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in rows
    )


def test_packing_of_supplied_documents_is_near_optimal(spark, supplied_dir):
    rows = packed_documents(spark, supplied_dir).collect()
    docs = run_sql(supplied_dir, "SELECT doc_id, text FROM documents")
    assert_same_rows([row[:5] for row in rows], reference_pieces(docs, 1024))
    sequence_lengths = filled_sequences(rows, 1024)
    assert len(sequence_lengths) <= 1.02 * ceil(sum(sequence_lengths.values()) / 1024)
