"""Packing documents into training sequences by best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so the packing plan for the whole corpus is computed
from a length histogram whose size is the sequence capacity. Each piece is then assigned a slot by
its rank among pieces of the same length. Partition boundaries never leave a sequence underfilled.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepoll.llm.batches import (
    Columns,
    to_list_array,
    expand_runs,
    map_batches,
    sizes_to_offsets,
)
from namepoll.llm.rows import deduplicate_by_key
from namepoll.llm.tokenizing import encoder_for
from namepoll.operators.ordering import number_rows
from namepoll.operators.skew import broadcast_if_small
from namepoll.sources.scratch import store

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, base long"


def split_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split only documents longer than `capacity`.

    The first piece holds the remainder, so the end of a document has a full context. Returns one
    row per piece: `doc_id`, `piece`, `start`, `length`, `ids_crc32` and, if `keep_ids`, `ids`. A
    null or empty text yields one piece containing only `end_id`. Input rows are deduplicated on
    `doc_id` with `deduplicate_by_key`.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder_for(tokenizer_broadcast.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        doc_idx, piece_idx = expand_runs(-(-sizes // capacity))
        ends = (sizes[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
        lengths = np.minimum(ends, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx,
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": list(
                map(zlib.crc32, np.split(ids, sizes_to_offsets(lengths)[1:-1]))
            ),
            "ids": to_list_array(ids.view(np.int32), lengths),
        }

    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", "text"
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return map_batches(
        texts, "text", split_batch, f"{schema}, ids array<int>" if keep_ids else schema
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, leaving no gaps.

    Pieces of equal length are assigned in order of `doc_id` and `piece`.
    """
    pieces = store(pieces)
    slots = list(
        _generate_slots(
            pack_best_two_fit(
                dict(pieces.groupBy("length").count().collect()), capacity
            )
        )
    )
    plan = broadcast_if_small(
        pieces.sparkSession.createDataFrame(slots, _SLOT_SCHEMA), len(slots)
    )
    key_cols = ["doc_id", "piece"]
    ranked = number_rows(
        pieces.select(*key_cols, "length"), ["length"], key_cols, "rank"
    )
    matched = ranked.join(plan, "length").filter(
        "rank >= first_rank and rank < end_rank"
    )
    assignments = matched.selectExpr(
        *key_cols,
        "first_sequence + (rank - first_rank) div copies as sequence_id",
        "base + (rank - first_rank) % copies * length as offset",
    )
    return pieces.join(assignments.hint("shuffle_hash"), key_cols)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, with the pieces' `doc_ids` and `offsets` for masking."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) as ids",
            "parts.doc_id as doc_ids",
            "parts.offset as offsets",
        )
    )


def pack_best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield bins in order, as (piece counts by length, number of consecutive identical bins).

    Each bin is filled greedily with the longest pieces that fit. Its shortest piece is then replaced
    by the best-fitting pair of unpacked pieces, if that leaves less free space.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        greedy, free_space = _fill_greedily(remaining, capacity)
        shortest, content = min(greedy), greedy
        unpacked = remaining.copy()
        unpacked[list(greedy)] -= list(greedy.values())
        pair = (
            _find_best_pair(unpacked, free_space + shortest)
            if free_space and greedy.total() > 1
            else ()
        )
        if sum(pair) > shortest:
            content = greedy - Counter([shortest]) + Counter(pair)
        # The same bin repeats as long as every piece considered for it is still available.
        considered = greedy + Counter(pair) if content is not greedy else greedy
        repeats = (
            int(min((remaining[n] - considered[n]) // content[n] for n in content)) + 1
        )
        remaining[list(content)] -= repeats * np.array(list(content.values()))
        yield content, repeats


def _fill_greedily(remaining: np.ndarray, free_space: int) -> tuple[Counter, int]:
    content, max_length = Counter(), free_space
    while len(candidate_lengths := np.flatnonzero(remaining[: max_length + 1])):
        length = int(candidate_lengths[-1])
        content[length] = int(min(remaining[length], free_space // length))
        free_space -= length * content[length]
        max_length = min(free_space, length - 1)
    return content, free_space


def _find_best_pair(unpacked: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths with the largest sum within `free_space`; ties go to the closest pair."""
    lengths = np.flatnonzero(unpacked[:free_space])
    shorter = lengths[lengths <= free_space // 2][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    sums = np.where((longer > shorter) | (unpacked[shorter] > 1), shorter + longer, 0)
    return (
        (int(shorter[sums.argmax()]), int(longer[sums.argmax()])) if sums.any() else ()
    )


def _generate_slots(bins: Iterator[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and target position for each length in each run of identical bins."""
    assigned_counts, sequence_id = Counter(), 0
    for content, repeats in bins:
        base_offset = 0
        for length, copies in sorted(content.items(), reverse=True):
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += copies * repeats
            yield length, first_rank, assigned_counts[
                length
            ] + 1, copies, sequence_id, base_offset
            base_offset += copies * length
        sequence_id += repeats
