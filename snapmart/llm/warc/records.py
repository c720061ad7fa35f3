"""Serialize and parse individual WARC records (ISO 28500)."""

from __future__ import annotations

import zlib
from collections.abc import Mapping

from snapmart.llm.warc.http import Content, parse_headers, parse_message

PAGE_FIELD = "Page-ID"
"""The WARC extension header that holds a record's page ID."""

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"


def serialize_record(
    headers: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    raw_headers = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}"]
    ).encode()
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    return (
        compressor.compress(b"".join((raw_headers, _BLANK_LINE, block, _BLANK_LINE)))
        + compressor.flush()
    )


def parse_record(data: bytes) -> tuple[dict[str, str], Content]:
    """Parse an uncompressed or gzipped record into headers (with lowercase names) and content.

    The payload is the decoded body for an HTTP message, and the entire block otherwise.

    Raises:
        ValueError: If the record is malformed or truncated.
    """
    if data.startswith(b"\x1f\x8b"):
        try:
            data = zlib.decompress(data, _GZIP_WBITS)
        except zlib.error as error:
            raise ValueError(f"Damaged WARC record: {error}") from error
    raw_headers, _, rest = data.partition(_BLANK_LINE)
    version, headers = parse_headers(raw_headers)
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(rest):
        raise ValueError("Damaged WARC record: no header, or a block that is cut off")
    block = rest[:length]
    content_type = headers.get("content-type")
    if (content_type or "").startswith("application/http"):
        return headers, parse_message(block)
    return headers, Content(block, content_type=content_type)
