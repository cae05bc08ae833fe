"""Tests for WARC archives: lossless round trips, file layout and corrupt records."""

import gzip
import zlib
from random import Random

from namepoll.llm.warc import (
    ArchiveRules,
    read_archives,
    resolve_revisits,
    write_archives,
)
from namepoll.llm.warc_format import decode_response, encode_record
from tests.llm.support import EDGE_CASE_TEXTS, TABLE_SCHEMAS
from tests.support import assert_same_rows, create_dataframe

HTTP_RECORD_HEADERS = {"Content-Type": "application/http; msgtype=response"}
CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    CHUNKED_HEADERS
    + b"3;note=1\r\n\xff\r\n\r\nA\r\n0123456789\r\n0\r\nTrailer: x\r\n\r\n"
)


def encode_segments(
    record_id, total=len(CHUNKED_RESPONSE), middle=CHUNKED_RESPONSE[30:60]
):
    first = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Segment-Number": 1,
        **HTTP_RECORD_HEADERS,
    }
    continuation = {"WARC-Type": "continuation", "warc-segment-origin-id": record_id}
    last = {"WARC-Segment-Number": 3, "WARC-Segment-Total-Length": total}
    return [
        encode_record(first, CHUNKED_RESPONSE[:30]),
        encode_record(continuation | {"WARC-Segment-Number": 2}, middle),
        encode_record(continuation | last, CHUNKED_RESPONSE[60:]),
    ]


def test_round_trip_preserves_payloads(strained_spark, tmp_path):
    nested_warc = encode_record({"WARC-Type": "response"}, b"inner").decode() * 3
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n" * 200,
        "\r\n\r" * 99,
        nested_warc,
        "é" * 49 + "x",
        "é" * 50,
    ] * 2
    bodies += ["\r\n0\r\n"[: size % 6] * size for size in range(60)]
    pages = [
        (page_id, ["http://a.test/é", None][page_id % 2], body)
        for page_id, body in enumerate(bodies)
    ]
    pages_df = create_dataframe(
        strained_spark, [*pages, pages[3], (None, "u", "x")], TABLE_SCHEMAS["pages"]
    )
    write_archives(
        pages_df, f"{tmp_path}/crawl", ArchiveRules(segment_bytes=64, chunk_bytes=50)
    )

    payloads = [(body or "").encode() for body in bodies]
    expected = []
    for (page_id, url, _), payload in zip(pages, payloads):
        original_id = payloads.index(payload) if len(payload) >= 100 else page_id
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, url, payload, *dedup_fields, None))
    records_df = resolve_revisits(
        read_archives(strained_spark, f"{tmp_path}/crawl"), "payload"
    )
    actual_df = records_df.select(
        "page_id", "url", "payload", "record_type", "original_page_id", "error"
    )
    assert_same_rows(actual_df.collect(), expected)


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    pages = [
        (1, "http://a.test/a b\r\nWARC-Type: forged", "x" * 17_000_000),
        (2, "u", "short"),
    ]
    rules = ArchiveRules(segment_bytes=2**30)
    write_archives(
        create_dataframe(spark, pages, TABLE_SCHEMAS["pages"]),
        f"{tmp_path}/crawl",
        rules,
    )
    remaining = b"".join(
        path.read_bytes() for path in sorted(tmp_path.glob("crawl/p*.warc.gz"))
    )
    members = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    large, small = sorted(filter(None, members), key=len, reverse=True)
    assert b"URI: http://a.test/a%20b%0D%0AWARC-Type:%20forged\r\n" in large
    assert small.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert small.endswith(b"chunked\r\n\r\n5\r\nshort\r\n0\r\n\r\n\r\n\r\n")


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # Synthetic records, some of them deliberately corrupted.
    records = (
        encode_segments("whole")
        + encode_segments("repeated") * 2
        + encode_segments("miscounted", total=5)
    )
    records += (
        encode_segments("gap")[::2]
        + encode_segments("headless")[1:]
        + encode_segments("endless")[:2]
    )
    records += encode_segments("clash") + encode_segments("clash", middle=b"?" * 30)
    records.append(
        encode_record(
            {"WARC-Record-ID": "framing", **HTTP_RECORD_HEADERS},
            CHUNKED_HEADERS + b"9\r\nabc",
        )
    )
    records.append(
        encode_record({"WARC-Record-ID": "plain", "WARC-Type": "resource"}, b"\r\n")
    )
    Random(9).shuffle(records)
    truncated_record = encode_record({"WARC-Record-ID": "cut"}, b"0123456789")[:-8]
    for part in range(3):
        content = b"".join(records[part::3]) + truncated_record * (part == 0)
        (tmp_path / f"{part}.warc.gz").write_bytes(gzip.compress(content))

    actual_df = read_archives(spark, str(tmp_path)).select(
        "record_id", "payload", "error"
    )
    assert {
        record_id: payload or error for record_id, payload, error in actual_df.collect()
    } == {
        "whole": b"\xff\r\n0123456789",
        "repeated": b"\xff\r\n0123456789",
        "plain": b"\r\n",
        "miscounted": "wrong total length",
        "gap": "missing segment",
        "headless": "missing segment",
        "endless": "missing segment",
        "clash": "conflicting segments",
        "framing": "broken framing",
        "cut": "truncated",
    }


def test_non_chunked_body_is_returned_unchanged():
    assert decode_response(b"HTTP/1.0 200 OK\r\n\r\n3\r\nabc") == b"3\r\nabc"
