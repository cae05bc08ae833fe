"""Encode and decode WARC 1.1 records (ISO 28500) and the HTTP responses they contain."""

import re
from collections.abc import Iterable, Iterator, Mapping

BLANK_LINE = b"\r\n\r\n"

_RESPONSE_HEAD = (
    b"HTTP/1.1 200 OK\r\n"
    b"Content-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_IS_CHUNKED = re.compile(rb"\r\ntransfer-encoding:[^\r\n]*chunked", re.IGNORECASE)


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    lines = "".join(
        [f"{name}: {value}\r\n" for name, value in headers.items() if value is not None]
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + BLANK_LINE
    )


def decode_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield `(headers, block)` for each record in one file's chunks, with lowercase header names.

    Only `Content-Length` determines where a block ends, so a block can contain anything, including
    other records. The block is None if it does not end at the declared length. Bytes between
    records are skipped.
    """
    buffer = bytearray()
    headers = None
    content_length = 0
    for chunk in chunks:
        buffer += chunk
        while (end := buffer.find(BLANK_LINE, content_length)) >= 0:
            if headers is None:
                headers = _decode_fields(buffer[:end])
                content_length = max(
                    parse_int64(headers and headers.get("content-length")) or 0, 0
                )
            else:
                yield headers, bytes(buffer[:end]) if end == content_length else None
                headers, content_length = None, 0
            del buffer[: end + len(BLANK_LINE)]
    if headers is not None:
        yield headers, None


def encode_response(payload: bytes | None, chunk_bytes: int) -> bytes:
    """Build an HTTP response with chunked transfer encoding, or just headers if `payload` is None."""
    if payload is None:
        return _RESPONSE_HEAD
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return _RESPONSE_HEAD + b"".join(
        b"%x\r\n%b\r\n" % (len(x), x) for x in [*chunks, b""]
    )


def decode_response(block: bytes) -> bytes | None:
    """Return the dechunked payload of an HTTP message, or None if its framing is malformed."""
    header_bytes, separator, body = block.partition(BLANK_LINE)
    if not _IS_CHUNKED.search(header_bytes):
        return body if separator else None
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        position = end + 2
    return None


def parse_int64(value: str | None) -> int | None:
    """Parse a header value as an int64, returning None if it is missing, invalid or out of range."""
    try:
        return parsed if value and -(2**63) <= (parsed := int(value)) < 2**63 else None
    except ValueError:
        return None


def _decode_fields(header_bytes: bytes) -> dict[str, str] | None:
    version, *lines = (
        header_bytes.lstrip(b"\r\n").decode(errors="replace").split("\r\n")
    )
    if not version.startswith("WARC/"):
        return None
    split_lines = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in split_lines}
