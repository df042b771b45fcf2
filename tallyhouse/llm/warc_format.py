"""Streaming reader and writer for WARC 1.1 records. Both hold at most one payload chunk in memory."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import count
from typing import BinaryIO, NamedTuple

_VERSION_LINE = b"WARC/1.1\r\n"
_LINE_END = b"\r\n"
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 20
_GZIP_LEVEL = 3
_GZIP_WINDOW = 16 + zlib.MAX_WBITS


class WarcError(ValueError):
    """Raised when an archive or the chunks being written violate the WARC format."""


class Chunk(NamedTuple):
    """Part of a record's payload. The last three fields cover the payload up to and including this chunk."""

    record_id: str
    chunk_no: int
    warc_headers: str
    http_headers: bytes
    data: bytes
    is_last: bool
    payload_bytes: int
    payload_sha1: str
    digest_matches: bool | None


def write_record(
    sink: BinaryIO, warc_headers: str, http_headers: bytes, payload: Iterator[bytes]
) -> None:
    """Write one record as a separate gzip member so that readers can seek to any record."""
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=_GZIP_WINDOW)
    bytes_written = len(http_headers)
    sink.write(
        compressor.compress(
            _VERSION_LINE + warc_headers.encode() + _LINE_END + http_headers
        )
    )
    for data in payload:
        sink.write(compressor.compress(data))
        bytes_written += len(data)
    if bytes_written != _parse_content_length(warc_headers):
        raise WarcError(
            f"the chunks of record {_get_header_field(warc_headers, 'WARC-Record-ID')} do not add up to its length"
        )
    sink.write(compressor.compress(_RECORD_END) + compressor.flush())


def read_records(source: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    """Yield the chunks of every record in an uncompressed stream. An empty payload yields one empty chunk."""
    while line := source.readline(_MAX_HEADER_BYTES):
        if line.startswith(b"WARC/"):
            yield from _read_record(source, chunk_bytes)
        elif line.strip():
            raise WarcError(f"expected the start of a record, found {line[:40]!r}")


def _read_record(source: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    headers = (
        _read_headers(source, _MAX_HEADER_BYTES).decode(errors="replace").rstrip("\r\n")
        + "\r\n"
    )
    record_id = _get_header_field(headers, "WARC-Record-ID")
    content_length = _parse_content_length(headers)
    is_http = (
        _get_header_field(headers, "Content-Type")
        .lower()
        .startswith("application/http")
    )
    http_headers = (
        _read_headers(source, min(content_length, _MAX_HEADER_BYTES))
        if is_http
        else b""
    )
    payload_size = content_length - len(http_headers)
    bytes_read = 0
    hasher = hashlib.sha1()
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_size - bytes_read)
        data = source.read(read_size)
        if len(data) < read_size:
            raise WarcError(f"record {record_id} is cut off")
        hasher.update(data)
        bytes_read += read_size
        matches = (
            _digest_matches(headers, hasher.digest())
            if bytes_read == payload_size
            else None
        )
        yield Chunk(
            record_id,
            chunk_no,
            headers,
            http_headers,
            data,
            bytes_read == payload_size,
            bytes_read,
            hasher.hexdigest(),
            matches,
        )
        if bytes_read == payload_size:
            return


def _read_headers(source: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most ``limit`` bytes."""
    lines = []
    while line := source.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (_LINE_END, b"\n"):
            break
    return b"".join(lines)


def _digest_matches(headers: str, digest: bytes) -> bool | None:
    """Check ``digest`` against the hex or Base32 SHA-1 declared in the headers.

    Return None if no SHA-1 is declared, or for a revisit record, whose digest describes another record's payload.
    """
    algorithm, _, declared_digest = (
        _get_header_field(headers, "WARC-Payload-Digest").lower().partition(":")
    )
    if algorithm != "sha1" or _get_header_field(headers, "WARC-Type") == "revisit":
        return None
    return (
        declared_digest == digest.hex()
        or declared_digest == base64.b32encode(digest).decode().lower()
    )


def _parse_content_length(headers: str) -> int:
    if not (
        declared_length := _get_header_field(headers, "Content-Length")
    ).isdecimal():
        raise WarcError("a record has no valid Content-Length")
    return int(declared_length)


def _get_header_field(headers: str, name: str) -> str:
    match = re.search(f"\n(?i:{name}):(.*)", "\n" + headers)
    return match[1].strip() if match else ""
