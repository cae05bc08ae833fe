"""Compute corpus-wide counts of hashed keys, such as n-grams, and look them up per text.

The key space is range-partitioned into shards, whose number scales with the corpus size. Each
shard's counts are packed into one binary value. Tables with a small measured size are broadcast.
Larger tables stay distributed: each chunk of texts requests the counts of its distinct keys from
the shards. Both strategies give the same results. A hot key is shuffled once per chunk rather than
once per text.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namepoll.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    to_record_batch,
    split_batches,
    map_batches,
    map_groups,
    prepare_workers,
    run_starts,
)
from namepoll.sources.scratch import store_and_clean_up, store_with_ids

BROADCAST_BYTES_SETTING = "spark.namepoll.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 160 << 20

_TEXT_BYTES_PER_SHARD = 12 << 20
_BATCHES_PER_CHUNK = 4
_BUFFERED_KEYS = 1 << 20
_CHUNKS_PER_SHARD_COPY = 1 << 16

KeyExtractor = Callable[[pa.Array], np.ndarray]
CountLookup = Callable[[np.ndarray], np.ndarray]


class ShardCodec(Protocol):
    """A binary codec for one shard's counts. Input keys are always sorted and distinct."""

    def pack(self, keys: np.ndarray, counts: np.ndarray) -> bytes: ...

    def read(self, packed: bytes, keys: np.ndarray) -> np.ndarray: ...


class ExactCounts:
    """A codec that stores sorted keys followed by their counts. Missing keys have a count of 0."""

    def pack(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        width = np.min_scalar_type(counts.max()).itemsize
        return keys.tobytes() + counts.astype(f"u{width}").tobytes() + bytes([width])

    def read(self, packed: bytes, keys: np.ndarray) -> np.ndarray:
        width = packed[-1]
        size = len(packed) // (8 + width)
        stored_keys = np.frombuffer(packed, np.uint64, size)
        counts = np.frombuffer(packed, f"u{width}", size, 8 * size)
        indices = np.minimum(np.searchsorted(stored_keys, keys), size - 1)
        return np.where(stored_keys[indices] == keys, counts[indices], 0)


@dataclass(frozen=True)
class CountTable:
    """Materialised `shard, packed` rows and the metadata needed to read them."""

    shards: DataFrame
    shard_count: int
    size_bytes: int
    keys_of: KeyExtractor
    packing: ShardCodec


def text_bytes(texts: DataFrame) -> int:
    """Return the size of the `text` column in bytes, including a small per-row overhead."""
    return (
        texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0]
        or 0
    )


def count_keys(
    texts: DataFrame, size: int, extract_keys: KeyExtractor, packing: ShardCodec
) -> CountTable:
    """Count keys across all texts. `size` is the result of `text_bytes(texts)`.

    In addition to `packed`, each shard row records its `distinct_keys` and their `total` count.
    """
    prepare_workers(texts.sparkSession)
    shard_count = max(1, math.ceil(size / _TEXT_BYTES_PER_SHARD))
    partial_schema = "shard int, keys binary, counts binary"
    arrow_schema = ddl_to_arrow_schema(partial_schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in _buffer_keys(
            extract_keys(batch["text"]) for batch in split_batches(batches, "text")
        ):
            distinct, counts = _count_by_key(keys)
            shards, slices = _split_by_shard(distinct, shard_count)
            columns = {
                "shard": shards,
                "keys": [_encode(distinct[key_slice]) for key_slice in slices],
                "counts": [_encode(counts[key_slice]) for key_slice in slices],
            }
            yield to_record_batch(columns, arrow_schema)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        keys = np.empty(0, np.uint64)
        counts = np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, *map(_decode, batch["keys"].to_pylist())])
            counts = np.concatenate(
                [counts, *map(_decode, batch["counts"].to_pylist())]
            )
            order = np.argsort(keys, kind="stable")
            starts = run_starts(keys[order])
            keys = keys[order[starts]]
            counts = np.add.reduceat(counts[order], starts)
        yield {
            "shard": batch["shard"][:1],
            "packed": [packed := packing.pack(keys, counts)],
            "size_bytes": [len(packed)],
            "distinct_keys": [len(keys)],
            "total": [int(counts.sum())],
        }

    partial_counts = texts.select("text").mapInArrow(count_partition, partial_schema)
    schema = "shard int, packed binary, size_bytes long, distinct_keys long, total long"
    build_shards = partial(map_groups, partial_counts, ["shard"], merge_counts, schema)
    shards = store_and_clean_up(texts.sparkSession, build_shards)
    size_bytes = shards.agg(F.sum("size_bytes")).first()[0] or 0
    return CountTable(shards, shard_count, size_bytes, extract_keys, packing)


def map_with_counts(
    texts: DataFrame,
    tables: Sequence[CountTable],
    compute: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Apply `compute(batch, *lookups)` to each batch, with one lookup function per table.

    Each lookup accepts any key that its table's `keys_of` extracts from the batch's `text`.
    """
    limit = texts.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    can_broadcast = sum(table.size_bytes for table in tables) <= int(limit)
    return (_map_by_broadcast if can_broadcast else _map_by_shuffle)(
        texts, tables, compute, schema
    )


def _map_by_broadcast(
    texts: DataFrame,
    tables: Sequence[CountTable],
    compute: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    readers = [
        partial(_read_shards, table.packing, table.shard_count) for table in tables
    ]
    broadcast_shards = texts.sparkSession.sparkContext.broadcast(
        [
            dict(table.shards.select("shard", "packed").toLocalIterator())
            for table in tables
        ]
    )

    def process_batch(batch: pa.RecordBatch) -> Columns:
        return compute(batch, *map(partial, readers, broadcast_shards.value))

    return map_batches(texts, "text", process_batch, schema)


def _map_by_shuffle(
    texts: DataFrame,
    tables: Sequence[CountTable],
    compute: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    chunks = _build_chunks(texts)
    responses = [
        store_and_clean_up(
            texts.sparkSession, partial(_fetch_shard_counts, chunks, table, table_index)
        )
        for table_index, table in enumerate(tables)
    ]
    arrow_schema = ddl_to_arrow_schema(schema)
    key_extractors = [table.keys_of for table in tables]

    def process_chunk(chunk: pa.Table, chunk_responses: pa.Table) -> pa.Table:
        batches = _deserialize_batches(chunk["rows"][0])
        lookups = []
        for table_index, extract_keys in enumerate(key_extractors):
            encoded = chunk_responses.filter(pc.field("table") == table_index).sort_by(
                "shard"
            )["counts"]
            counts = np.concatenate(
                [np.empty(0, np.uint64), *map(_decode, encoded.to_pylist())]
            )
            lookups.append(
                partial(
                    _lookup_fetched_counts, _chunk_keys(batches, extract_keys), counts
                )
            )
        return pa.Table.from_batches(
            [
                to_record_batch(compute(batch, *lookups), arrow_schema)
                for batch in batches
            ]
        )

    cogrouped = chunks.groupBy("chunk").cogroup(
        reduce(DataFrame.union, responses).groupBy("chunk")
    )
    return cogrouped.applyInArrow(process_chunk, schema)


def _build_chunks(texts: DataFrame) -> DataFrame:
    """Serialise consecutive batches into one binary value per chunk.

    The result is materialised so that chunks stay identical between request and response.
    """
    arrow_schema = ddl_to_arrow_schema("rows binary")

    def serialize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_iter = split_batches(batches, "text")
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        while chunk_batches := list(islice(batch_iter, _BATCHES_PER_CHUNK)):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(
                sink, chunk_batches[0].schema, options=options
            ) as stream:
                stream.write_table(pa.Table.from_batches(chunk_batches))
            yield to_record_batch(
                {"rows": [sink.getvalue().to_pybytes()]}, arrow_schema
            )

    return store_with_ids(texts.mapInArrow(serialize_chunks, "rows binary"), "chunk")


def _deserialize_batches(rows: pa.BinaryScalar) -> list[pa.RecordBatch]:
    return list(pa.ipc.open_stream(rows.as_py()))


def _fetch_shard_counts(chunks: DataFrame, table: CountTable, number: int) -> DataFrame:
    """Fetch the `counts` of each chunk's sorted keys, returning one row per chunk and shard."""
    extract_keys = table.keys_of
    codec = table.packing
    shard_count = table.shard_count
    request_ddl = "chunk long, shard int, keys binary"
    response_ddl = "chunk long, shard int, counts binary"
    request_schema = ddl_to_arrow_schema(request_ddl)
    response_schema = ddl_to_arrow_schema(response_ddl)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in zip(batch["chunk"].to_pylist(), batch["rows"]):
                keys = _chunk_keys(_deserialize_batches(rows), extract_keys)
                shards, slices = _split_by_shard(keys, shard_count)
                requests = {
                    "shard": shards,
                    "keys": [_encode(keys[key_slice]) for key_slice in slices],
                }
                yield to_record_batch(
                    requests | {"chunk": [chunk] * len(slices)}, request_schema
                )

    def lookup_counts(requests: pa.Table, shard: pa.Table) -> pa.Table:
        packed = shard["packed"][0].as_py() if len(shard) else None
        counts = [
            _encode(_read_shard(codec, packed, _decode(keys)))
            for keys in requests["keys"].to_pylist()
        ]
        return pa.table(
            [requests["chunk"], requests["shard"], counts], schema=response_schema
        )

    # Every chunk requests the hot keys, so salt requests and replicate shards as chunk count grows.
    replica_count = chunks.count() // _CHUNKS_PER_SHARD_COPY + 1
    salt = F.pmod(F.hash("chunk"), F.lit(replica_count))
    all_salts = F.explode(F.sequence(F.lit(0), F.lit(replica_count - 1)))
    requests = chunks.mapInArrow(build_requests, request_ddl).withColumn("copy", salt)
    shards = table.shards.select("shard", "packed").withColumn("copy", all_salts)
    cogrouped = requests.groupBy("shard", "copy").cogroup(
        shards.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(lookup_counts, response_ddl).withColumn(
        "table", F.lit(number)
    )


def _chunk_keys(
    batches: Sequence[pa.RecordBatch], extract_keys: KeyExtractor
) -> np.ndarray:
    return _count_by_key(
        np.concatenate([extract_keys(batch["text"]) for batch in batches])
    )[0]


def _lookup_fetched_counts(
    asked: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    distinct, inverse = np.unique(keys, return_inverse=True)
    return counts[np.searchsorted(asked, distinct)].astype(np.int64)[inverse]


def _read_shards(
    packing: ShardCodec, shard_count: int, packed: dict[int, bytes], keys: np.ndarray
) -> np.ndarray:
    distinct, inverse = np.unique(keys, return_inverse=True)
    counts = np.zeros(len(distinct), np.int64)
    for shard, key_slice in zip(*_split_by_shard(distinct, shard_count)):
        counts[key_slice] = _read_shard(packing, packed.get(shard), distinct[key_slice])
    return counts[inverse]


def _read_shard(
    packing: ShardCodec, packed: bytes | None, keys: np.ndarray
) -> np.ndarray:
    return packing.read(packed, keys) if packed else np.zeros(len(keys), np.int64)


def _split_by_shard(
    keys: np.ndarray, shard_count: int
) -> tuple[list[int], list[slice]]:
    """Partition sorted keys into equal-width ranges and return the shard ids and their slices."""
    shards = (keys >> np.uint64(32)) * np.uint64(shard_count) >> np.uint64(32)
    starts = run_starts(shards).tolist()
    return shards[starts].tolist(), list(map(slice, starts, [*starts[1:], len(keys)]))


def _buffer_keys(key_arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer = []
    for keys in key_arrays:
        buffer.append(keys)
        if sum(map(len, buffer)) >= _BUFFERED_KEYS:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    starts = run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))


def _encode(numbers: np.ndarray) -> bytes:
    """Encode integers as byte planes so that sorted or small values compress well."""
    width = np.min_scalar_type(numbers.max()).itemsize
    planes = numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return planes.tobytes() + bytes([width])


def _decode(encoded: bytes) -> np.ndarray:
    width = encoded[-1]
    planes = np.frombuffer(encoded, np.uint8, len(encoded) - 1).reshape(width, -1)
    return planes.T.copy().view(f"<u{width}").ravel().astype(np.uint64, copy=False)
