"""Tests for HTTP parsing. All messages are synthetic, and some are intentionally malformed."""

import gzip
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapmart.llm.warc import http
from snapmart.llm.warc.http import Content, parse_message
from snapmart.llm.warc.records import serialize_record, parse_record

CONTENT_ENCODERS = [
    ("identity", bytes),
    ("GZIP", gzip.compress),
    ("deflate", zlib.compress),
    ("deflate", lambda body: zlib.compress(body)[2:-4]),
]


def build_response(body, *headers):
    return "\r\n".join(["HTTP/1.1 404 Not Found", *headers, "", ""]).encode() + body


def encode_chunked(body, chunk_size):
    chunks = [
        body[offset : offset + chunk_size] for offset in range(0, len(body), chunk_size)
    ]
    return b"".join(
        b"%X;a=b\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


@settings(max_examples=200)
@given(st.binary(), st.integers(1, 40), st.sampled_from(CONTENT_ENCODERS))
def test_compressed_chunked_body_round_trips(body, chunk_size, encoder):
    encoding, encode = encoder
    headers = (
        "Transfer-Encoding: chunked",
        f"content-encoding: {encoding}",
        "Content-Type: a;\r\n b",
    )
    message = build_response(encode_chunked(encode(body), chunk_size), *headers)
    _, content = parse_record(
        serialize_record({"Content-Type": "application/http"}, message, 1)
    )
    assert content == Content(body, 404, "a; b")


@pytest.mark.parametrize(
    "body", [b"", b"<p>plain", b"5\r\ncut", b"f" * 16 + b"\r\nx\r\n0\r\n"]
)
def test_malformed_chunked_body_is_returned_unchanged(body):
    assert (
        parse_message(build_response(body, "Transfer-Encoding: chunked")).payload
        == body
    )


def test_failed_decompression_preserves_body_and_encoding(monkeypatch):
    monkeypatch.setattr(http, "LARGEST_UNPACKED_BYTES", 100)
    small = gzip.compress(b"x" * 50)
    oversized = gzip.compress(b"x" * 101)
    for encoding, body in [
        ("br", b"abc"),
        *(("gzip", b) for b in (b"abc", small[:-3], oversized)),
    ]:
        content = parse_message(build_response(body, f"Content-Encoding: {encoding}"))
        assert content == Content(body, 404, None, encoding)


def test_parses_messages_without_status_or_body():
    assert parse_message(b"") == Content(b"")
    assert parse_message(b"HTTP/2 304") == Content(b"", 304)
    assert parse_message(b"POST / HTTP/1.1\nContent-Type: a\n\nb") == Content(
        b"b", None, "a"
    )
