"""Write pages to WARC archives and read them back, reassembling segmented records.

I/O goes through Spark's text writer and reader, so archives can be on any Hadoop file system,
retried tasks leave no partial files, and no file is ever fully loaded into memory.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepoll.llm.batches import (
    MAX_BATCH_BYTES,
    Columns,
    ddl_to_arrow_schema,
    map_batches,
    prepare_workers,
)
from namepoll.llm.rows import counted, deduplicate_by_key
from namepoll.llm.warc_format import (
    BLANK_LINE,
    decode_records,
    decode_response,
    encode_record,
    encode_response,
    parse_int64,
)
from namepoll.operators.skew import skew_safe_join
from namepoll.sources.filesystem import SharedPath
from namepoll.sources.scratch import store

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, page_id long, refers_to string,"
    " segments int, payload binary, error string"
)
_SEGMENT_SCHEMA = (
    "origin string, number long, total long, is_http boolean, block binary"
)


@dataclass(frozen=True)
class ArchiveRules:
    """Settings for encoding pages as WARC records.

    Blocks larger than `segment_bytes` are split into continuation records to limit record size.
    Payloads of at least `min_revisit_bytes` are deduplicated.
    """

    segment_bytes: int = 16_384
    chunk_bytes: int = 4_096
    min_revisit_bytes: int = 100
    compression_level: int = 1
    date: str = field(default_factory=lambda: f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}")


def write_archives(
    pages: DataFrame, path: str, rules: ArchiveRules | None = None
) -> None:
    """Write each page's `html` as UTF-8 to `.warc.gz` files in the new directory `path`.

    Among pages with identical payloads, the one with the smallest `page_id` is written as a
    response record and the rest as revisit records. A null `html` becomes an empty payload, and a
    null `url` omits the target URI. Rows are deduplicated on `page_id` with `deduplicate_by_key`.
    Each record is a separate gzip member, as indexers expect.
    """
    rules = rules or ArchiveRules()
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    bodies = pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) as body")
    bodies = bodies.withColumn("digest", F.sha2("body", 256))
    dedup_candidates = bodies.filter(F.length("body") >= rules.min_revisit_bytes)
    digests = store(dedup_candidates.select("page_id", "digest"))
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("original"))
    revisits = (
        skew_safe_join(digests, originals, ["digest"])
        .filter("page_id != original")
        .drop("digest")
    )
    pages_to_write = bodies.join(counted(revisits), "page_id", "left")

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        records = (
            record for page in batch.to_pylist() for record in _records(rules, **page)
        )
        return {
            "member": [
                _gzip_member(record, rules.compression_level) for record in records
            ]
        }

    members = map_batches(pages_to_write, "body", encode_batch, "member binary")
    members.select(F.col("member").cast("string")).write.text(
        path, "none", lineSep="\0"
    )
    output_dir = SharedPath(pages.sparkSession, path)
    for name in output_dir.entries("part-*.txt"):
        (output_dir / name).move_to(output_dir / f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the `.warc.gz` files under `path`, returning one row per logical record.

    A record's segments may be spread across files in any order. They are grouped by origin, sorted
    by segment number, deduplicated and validated against the declared total length. `payload` is
    the dechunked body for HTTP records, the whole block for other records, and null for revisits,
    whose `refers_to` identifies the original response.

    Corrupt records are kept, with a null payload and one of these values in `error`: `truncated`,
    `missing segment`, `conflicting segments`, `wrong total length`, `broken framing`.
    """
    prepare_workers(spark)
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    chunks = reader.text(path, lineSep=BLANK_LINE.decode()).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary")
    )
    schema = f"{_RECORD_SCHEMA}, {_SEGMENT_SCHEMA}"
    physical_records = store(
        chunks.mapInArrow(partial(_parse_archives, ddl_to_arrow_schema(schema)), schema)
    )
    segments = physical_records.filter(F.col("origin").isNotNull())
    ordered = segments.repartition("origin").sortWithinPartitions("origin", "number")
    reassembled = ordered.mapInArrow(
        partial(_reassemble_records, ddl_to_arrow_schema(_RECORD_SCHEMA)),
        _RECORD_SCHEMA,
    )
    return (
        physical_records.filter(F.col("origin").isNull())
        .select(*reassembled.columns)
        .union(reassembled)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Copy `columns` from each revisit's response, and add its page id as `original_page_id`."""
    responses = records.filter(F.col("record_type") == "response").select(
        F.col("record_id").alias("refers_to"),
        F.struct("page_id", *columns).alias("response"),
    )
    revisits = records.filter(F.col("refers_to").isNotNull()).join(
        responses, "refers_to", "left"
    )
    response_columns = {name: F.col("response")[name] for name in columns}
    resolved = revisits.withColumns(
        response_columns | {"original_page_id": F.col("response.page_id")}
    )
    non_revisits = records.filter(F.col("refers_to").isNull())
    return non_revisits.unionByName(resolved.drop("response"), allowMissingColumns=True)


def _records(
    rules: ArchiveRules,
    page_id: int,
    url: str | None,
    body: bytes,
    digest: str,
    original: int | None,
) -> Iterator[bytes]:
    def make_record_id(record_page_id: int, segment_number: int = 1) -> str:
        id_hash = hashlib.sha1(
            f"{rules.date}/{record_page_id}/{digest}/{segment_number}".encode()
        ).digest()
        return f"<{uuid.UUID(bytes=id_hash[:16], version=5).urn}>"

    common_headers = {
        "WARC-Date": rules.date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url),
    }
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": (origin_id := make_record_id(page_id)),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    if original is not None:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
        }
    block = encode_response(body if original is None else None, rules.chunk_bytes)
    starts = range(0, len(block), rules.segment_bytes)
    for segment_number, start in enumerate(starts, 1):
        if segment_number > 1:
            headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": make_record_id(page_id, segment_number),
                "WARC-Segment-Origin-ID": origin_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(starts) else None
                ),
            }
        headers["WARC-Segment-Number"] = segment_number if len(starts) > 1 else None
        yield encode_record(
            headers | common_headers, block[start : start + rules.segment_bytes]
        )


def _gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which the writer adds as a line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is
    nonzero, an empty member is appended.
    """
    member = zlib.compress(record, level, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _parse_archives(
    layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    files = (
        (row[1] + BLANK_LINE for row in rows)
        for _, rows in groupby(chunks, itemgetter(0))
    )
    rows = (
        _record_to_row(*record) for file in files for record in decode_records(file)
    )
    return _batch_rows(rows, layout)


def _record_to_row(headers: dict[str, str], block: bytes | None) -> dict:
    """Return a final row for an unsegmented record, or a raw row with `origin` for a segment."""
    row = {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "page_id": parse_int64(headers.get("page-id")),
        "refers_to": headers.get("warc-refers-to"),
        "is_http": headers.get("content-type", "").startswith("application/http"),
    }
    origin_id = headers.get("warc-segment-origin-id", row["record_id"])
    if "warc-segment-number" not in headers or origin_id is None:
        return _finalize_row(row, 1, block, "truncated" if block is None else None)
    return row | {
        "origin": origin_id,
        "number": parse_int64(headers["warc-segment-number"]),
        "total": parse_int64(headers.get("warc-segment-total-length")),
        "block": block,
    }


def _reassemble_records(
    layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    segments = (row for batch in batches for row in batch.to_pylist())
    return _batch_rows(
        (_merge_segments(rows) for _, rows in groupby(segments, itemgetter("origin"))),
        layout,
    )


def _merge_segments(sorted_segments: Iterator[dict]) -> dict:
    unique_segments, error = [], None
    for segment in sorted_segments:
        if not unique_segments or segment["number"] != unique_segments[-1]["number"]:
            unique_segments.append(segment)
        elif segment["block"] != unique_segments[-1]["block"]:
            error = "conflicting segments"
    block = b"".join(segment["block"] or b"" for segment in unique_segments)
    numbers = [segment["number"] for segment in unique_segments]
    total_length = unique_segments[-1]["total"]
    if any(segment["block"] is None for segment in unique_segments):
        error = "truncated"
    elif numbers != list(range(1, len(numbers) + 1)) or total_length is None:
        error = "missing segment"
    elif not error and len(block) != total_length:
        error = "wrong total length"
    first_segment = unique_segments[0] | {"record_id": unique_segments[0]["origin"]}
    return _finalize_row(first_segment, len(unique_segments), block, error)


def _finalize_row(
    row: dict, segment_count: int, block: bytes | None, error: str | None
) -> dict:
    payload = None
    if not error and row["record_type"] != "revisit":
        payload = decode_response(block) if row["is_http"] else block
        error = "broken framing" if payload is None else None
    return row | {"segments": segment_count, "payload": payload, "error": error}


def _batch_rows(rows: Iterator[dict], layout: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += 256 + len(row.get("payload") or row.get("block") or b"")
        if buffered_bytes >= MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, layout)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, layout)
