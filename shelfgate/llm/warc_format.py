"""Serialize and parse WARC 1.1 records (ISO 28500), reading blocks lazily to allow skipping."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

_DOUBLE_CRLF = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_GZIP_WBITS = 31
_HEADER_GUESS = 1_024
_LONGEST_LINE = 16 * 1024 * 1024


class Record(NamedTuple):
    """A record's headers, keyed by lowercase name, and a lazy reader for its block.

    Call `read_block` before advancing to the next record.
    """

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def serialize_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a record, omitting null headers and percent-encoding header control characters."""
    lines = (f"{name}: {value}" for name, value in headers if value is not None)
    escaped_lines = (
        _CONTROL.sub(lambda match: f"%{ord(match[0]):02X}", line) for line in lines
    )
    head = "\r\n".join(["WARC/1.1", *escaped_lines, f"Content-Length: {len(block)}"])
    return b"".join([head.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def compress_gzip_member(record: bytes, level: int) -> bytes:
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def read_gzip_member(member: bytes) -> Record:
    """Read a record from one gzip member, deferring most block decompression until requested."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    buffer = decompressor.decompress(member, _HEADER_GUESS)
    while _DOUBLE_CRLF not in buffer and (
        chunk := decompressor.decompress(decompressor.unconsumed_tail, len(buffer))
    ):
        buffer += chunk
    head, _, block_prefix = buffer.partition(_DOUBLE_CRLF)
    headers = _parse_headers(head)

    def read_block() -> bytes:
        return _truncate_to_content_length(
            block_prefix + decompressor.decompress(decompressor.unconsumed_tail),
            headers,
        )

    return Record(headers, read_block)


def stream_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records sequentially, seeking past any blocks that the caller does not read."""
    while line := stream.readline(_LONGEST_LINE):
        lines = []
        while line.rstrip(b"\r\n"):
            lines.append(line)
            line = stream.readline(_LONGEST_LINE)
        if lines:
            headers = _parse_headers(b"".join(lines))
            size = int(headers["content-length"])
            block_end = stream.tell() + size
            yield Record(
                headers, lambda: _truncate_to_content_length(stream.read(size), headers)
            )
            stream.seek(block_end)
            if stream.read(1) not in (b"\r", b"\n"):
                raise ValueError("a record does not end where its Content-Length says")


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head and payload, decoding chunked transfer encoding."""
    head, *body = _BLANK_LINE.split(block, maxsplit=1)
    payload = b"".join(body)
    if re.search(rb"(?im)^transfer-encoding:.*chunked", head):
        # Some crawlers store the decoded body but keep the Transfer-Encoding header.
        with suppress(ValueError):
            payload = _decode_chunked_body(io.BytesIO(payload))
    return head.decode("latin-1"), payload


def join_http(head: str | None, payload: bytes | None) -> bytes:
    return (b"" if head is None else head.encode("latin-1") + _DOUBLE_CRLF) + (
        payload or b""
    )


def _parse_headers(head: bytes) -> dict[str, str]:
    """Parse a record's header lines, joining the values of repeated headers with commas."""
    version, *lines = (
        re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).strip().split("\n")
    )
    headers = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t\r")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not (
        version.startswith("WARC/") and headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(f"not the start of a WARC record: {head[:40]!r}")
    return headers


def _truncate_to_content_length(data: bytes, headers: dict[str, str]) -> bytes:
    if len(data) < (size := int(headers["content-length"])):
        raise ValueError("a record is cut short")
    return data[:size]


def _decode_chunked_body(body: BinaryIO) -> bytes:
    chunks = []
    while (size := int(body.readline().partition(b";")[0], 16)) > 0:
        chunks.append(body.read(min(size, 2**31)))
        body.readline()
    return b"".join(chunks)
