"""All pages and archives in these tests are synthetic, and some are deliberately corrupted."""

import gzip
import hashlib
import io
import json
import zipfile
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapmart.llm import queries
from snapmart.llm.warc.reader import (
    fetch_records,
    find_archives,
    read_archives,
    read_index,
)
from snapmart.llm.warc.records import parse_record
from snapmart.llm.warc.writer import write_archives
from snapmart.llm.warc.zip_directory import list_members
from tests.llm.corpora import read_sample_rows, with_conflicting_columns
from tests.support import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def build_external_record(n):
    block = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\nbody %d" % n
    header = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI: http://example.org/%d\r\n"
        b"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: %d\r\n\r\n"
    )
    return header % (n, len(block)) + block + b"\r\n\r\n"


def write_external_package(
    path, index_name="index.cdxj", index_method=0, warc_method=0, shift=0
):
    """Write a WACZ package of 40 non-gzipped records without using the library's writer."""
    warc, lines = b"", ["!meta 0 {}"]
    for n in range(40):
        record = build_external_record(n)
        location = {
            "offset": str(len(warc) + shift),
            "length": len(record),
            "filename": "größe.warc",
        }
        entry = json.dumps({"url": f"http://example.org/{n}"} | location)
        lines.append(f"org,example)/{n} 2023 {entry}")
        warc += record
    index = "\n".join(lines).encode()
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        package.writestr("archive/größe.warc", warc, warc_method)
        if index_name:
            gzipped_index = gzip.compress(index[:99]) + gzip.compress(index[99:])
            content = gzipped_index if index_name.endswith(".gz") else index
            package.writestr(f"indexes/{index_name}", content, index_method)


@pytest.mark.parametrize("wide", [False, True], ids=["zip", "zip64"])
def test_central_directory_locates_every_member(monkeypatch, wide):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    contents = {
        "a": b"PK\x05\x06" * 30,
        "größe/b": b"",
        "c": b"tiny",
        "d": bytes(range(256)),
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as package:
        package.comment = b"PK\x05\x06" + b"x" * 40
        for name, content in contents.items():
            package.writestr(name, content)
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == wide
    members = list_members(pa.BufferReader(data))
    assert {m.name: data[m.start : m.start + m.size] for m in members} == contents


def test_reads_records_at_offsets_beyond_four_gigabytes(frame, tmp_path):
    with open(path := tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 << 30)
        write_external_package(file)
    records = read_archives(
        frame("path string", [(str(path),), (str(path),), (None,)])
    ).collect()
    assert len(records) == 40 and min(record.start for record in records) > 5 << 30


def test_plain_deflated_and_gzipped_indexes_list_each_record_once(spark, tmp_path):
    index_formats = [("i.cdxj", 0), ("i.cdx", 8), ("i.cdx.gz", 0), ("i.cdxj.gz", 8)]
    for n, (name, method) in enumerate(index_formats):
        write_external_package(tmp_path / f"crawl {n}.wacz", name, method)
    index = read_index(find_archives(spark, str(tmp_path)), split_bytes=11)
    expected = [(f"http://example.org/{n}", b"body %d" % n) for n in range(40)]
    assert_rows(
        fetch_records(index).select("url", "payload"), expected * len(index_formats)
    )
    filtered = fetch_records(index.filter(F.col("url").endswith("/7")))
    assert_rows(filtered.select("payload"), [(b"body 7",)] * len(index_formats))


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"index_name": ""}, "no readable index"),
        ({"warc_method": 8}, "must be stored"),
        ({"shift": 9}, "points to no record"),
    ],
)
def test_raises_if_package_is_not_fully_readable(spark, tmp_path, fault, message):
    write_external_package(tmp_path / "crawl.zip", **fault)
    with pytest.raises(Exception, match=message):
        read_archives(find_archives(spark, str(tmp_path))).collect()


@pytest.mark.parametrize(
    "data",
    [b"", b"PK\x05\x06", build_external_record(1)[:-9], gzip.compress(b"x" * 99)[:-9]],
    ids=["empty", "bare signature", "cut record", "cut gzip member"],
)
def test_rejects_corrupt_bytes(data):
    with pytest.raises(ValueError):
        parse_record(data)
    with pytest.raises(ValueError):
        list(list_members(pa.BufferReader(data)))


def test_round_trips_edge_case_pages_and_deduplicates_large_payloads(
    frame, tmp_path, as_if_large
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "WARC/1.1\r\n\r\n" * 200_000
    pages = [
        (1, "http://a.example/1", large_html, "revisit", 3),
        (3, "http://a.example/3", large_html, "response", None),
        (None, "http://a.example/{0}", large_html, "revisit", 3),
        (4, "http://a.example/4", small_html, "response", None),
        (5, "http://a.example/5", small_html, "response", None),
        (-6, "http://a.example/6", warc_like_html, "revisit", 7),
        (7, "http://a.example/7", warc_like_html, "response", None),
        (7, "http://a.example/7", warc_like_html, "response", None),
        (8, None, None, "response", None),
        (9, "http://a.example/ü x\r\nWARC-Type: revisit", "", "response", None),
    ]
    pages_df = (
        with_conflicting_columns(frame(PAGE_SCHEMA, pages))
        .withColumn("payload", F.lit(1))
        .repartition(3)
    )
    archives = write_archives(
        pages_df, str(tmp_path / "with space"), records_per_member=2
    )
    sanitized_urls = {
        None: "about:blank",
        pages[-1][1]: "http://a.example/ü%20x%0D%0AWARC-Type:%20revisit",
    }
    assert_rows(
        read_archives(archives).select(
            "page_id", "url", "payload", "record_type", "refers_to"
        ),
        [
            (page_id, sanitized_urls.get(url, url), (html or "").encode(), *rest)
            for page_id, url, html, *rest in pages
        ],
    )
    warc_bytes = b""
    for row in archives.collect():
        with zipfile.ZipFile(urlparse(row.path).path) as package:
            warc_names = [
                name for name in package.namelist() if name.endswith(".warc.gz")
            ]
            warc_bytes += b"".join(
                gzip.decompress(package.read(name)) for name in warc_names
            )
    assert warc_bytes.count(large_html.encode()) == 1


def test_empty_input_produces_no_packages_or_records(frame, tmp_path):
    archives = write_archives(frame(PAGE_SCHEMA, []), str(tmp_path))
    assert archives.isEmpty() and read_archives(archives).isEmpty()


def test_query_returns_every_page_with_its_digest(spark, sample_dir):
    expected = [
        (page_id, len(html.encode()), hashlib.sha1(html.encode()).hexdigest())
        for page_id, html in read_sample_rows(sample_dir, "pages", "page_id", "html")
    ]
    result = queries.archived_pages(spark, sample_dir)
    assert_rows(result.drop("record_type", "refers_to"), expected)
