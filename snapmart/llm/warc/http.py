"""Parse HTTP messages in WARC records, which crawlers store raw, possibly chunked or compressed."""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

LARGEST_UNPACKED_BYTES = 64 << 20
"""Decompressed size limit. Larger bodies stay compressed so they cannot exhaust a task's memory."""

_HEAD_END = re.compile(rb"\r?\n\r?\n")
_FOLD = re.compile(r"\r?\n[ \t]+")
_STATUS = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})\b")
_CHUNK_HEAD = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n")

# The zlib wbits values to try for each content encoding. Many servers send headerless deflate.
_FORMATS = {
    "gzip": (16 + zlib.MAX_WBITS,),
    "x-gzip": (16 + zlib.MAX_WBITS,),
    "deflate": (zlib.MAX_WBITS, -zlib.MAX_WBITS),
}


class Content(NamedTuple):
    """A payload and its metadata. ``content_encoding`` is set only if it is still encoded."""

    payload: bytes | None
    status: int | None = None
    content_type: str | None = None
    content_encoding: str | None = None


def parse_headers(raw_headers: bytes) -> tuple[str, dict[str, str]]:
    """Return the start line and fields of an HTTP or WARC header, with lowercase field names."""
    start_line, *lines = _FOLD.sub(" ", raw_headers.decode(errors="replace")).split(
        "\n"
    )
    pairs = (line.partition(":") for line in lines)
    return start_line.rstrip(), {
        name.lower(): value.strip(" \t\r") for name, _, value in pairs
    }


def parse_message(message: bytes) -> Content:
    """Parse an HTTP message, decoding chunked transfer encoding and gzip or deflate compression.

    A body that is truncated or does not match its headers is left as is, because some crawlers
    decode bodies but keep the original headers. A message without a blank line has an empty body.
    """
    raw_headers, *rest = _HEAD_END.split(message, maxsplit=1)
    (start_line, headers), body = parse_headers(raw_headers), b"".join(rest)
    if headers.get("transfer-encoding", "").lower() == "chunked":
        body = _decode_chunked_body(body)
    encoding = headers.get("content-encoding", "").lower() or None
    if (decompressed := _decompress_body(body, encoding)) is not None:
        body, encoding = decompressed, None
    status_match = _STATUS.match(start_line)
    return Content(
        body,
        status_match and int(status_match[1]),
        headers.get("content-type"),
        encoding,
    )


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while offset <= len(body) and (chunk_header := _CHUNK_HEAD.match(body, offset)):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        offset = chunk_header.end() + size
        chunks.append(body[chunk_header.end() : offset])
    return body


def _decompress_body(body: bytes, encoding: str | None) -> bytes | None:
    if encoding in (None, "identity"):
        return body
    for wbits in _FORMATS.get(encoding, ()):
        decompressor = zlib.decompressobj(wbits)
        try:
            decompressed = decompressor.decompress(body, LARGEST_UNPACKED_BYTES)
        except zlib.error:
            continue
        if decompressor.eof and not decompressor.unused_data.strip():
            return decompressed
    return None
