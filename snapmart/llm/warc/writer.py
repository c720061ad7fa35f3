"""Write pages to ZIP archives of WARC records, deduplicating large payloads."""

from __future__ import annotations

import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.llm.steps import materialize_step
from snapmart.llm.warc.files import create
from snapmart.llm.warc.records import PAGE_FIELD, serialize_record
from snapmart.operators.joins import broadcast_join
from snapmart.sources.folders import Folder
from snapmart.sources.scratch import temporary_folder

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_BATCH_ROWS = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    revisit_from_bytes: int = 1000,
    records_per_member: int = 50_000,
    compression_level: int = 3,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, with one new archive per task.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the largest ID is
    written as a response, and its duplicates as revisit records without a payload.

    Returns a manifest with each archive's ``path`` and number of ``records``, which is also saved
    in the folder. Use the manifest when reading, because a failed task may leave an orphaned
    archive behind.

    Null HTML becomes an empty payload, and long HTML is not truncated. A null or empty URL becomes
    ``about:blank``; spaces and control characters are percent-encoded. A null ID sorts lowest.
    Duplicate rows each get a record, and rows that tie for the largest ID are all responses.
    Other columns are ignored. Empty input writes no archive.
    """
    spark = pages.sparkSession
    output_dir = Folder(spark, folder)
    output_dir.create()
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    normalized_df = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.nullif(F.col("url"), F.lit("")), F.lit("about:blank")).alias(
            "url"
        ),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    warc_date = f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"
    writer = _ArchiveWriter(
        output_dir.path, warc_date, records_per_member, compression_level
    )
    with temporary_folder(spark) as temp_dir:
        duplicates = (
            normalized_df.filter(F.length("payload") >= revisit_from_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
            .filter(F.col("pages") > 1)
        )
        joined_df = broadcast_join(
            normalized_df,
            materialize_step(duplicates.drop("pages"), temp_dir),
            "digest",
            "left",
        )
        is_revisit = F.isnotnull("original") & ~F.col("original").eqNullSafe(
            F.col("page_id")
        )
        records = joined_df.withColumns(
            {
                "record_id": _record_id(F.col("page_id")),
                "original": F.when(is_revisit, _record_id(F.col("original"))),
            }
        )
        return materialize_step(
            records.mapInArrow(writer.write, "path string, records long"), output_dir
        )


def _record_id(page_id: Column) -> Column:
    """Build a deterministic ID so a revisit can reference a record written by another task."""
    md5_hex = F.md5(F.concat_ws(":", page_id.cast("string"), "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


@dataclass(frozen=True)
class _ArchiveWriter:
    folder: str
    date: str
    records_per_member: int
    level: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream a partition's pages to one archive, holding only one member's index in memory."""
        pages = (
            page
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
            for page in batch.slice(start, _BATCH_ROWS).to_pylist()
        )
        first_page = next(pages, None)
        if first_page is None:
            return
        path = f"{self.folder}/pages-{uuid.uuid4().hex}.zip"
        record_count = 0
        with create(path) as file, zipfile.ZipFile(file, "w") as archive:
            for member_idx in count():
                member_pages = chain(
                    [first_page], islice(pages, self.records_per_member - 1)
                )
                record_count += self._write_member(
                    archive, f"data-{member_idx:05d}", member_pages
                )
                if (first_page := next(pages, None)) is None:
                    break
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [record_count]})

    def _write_member(
        self, archive: zipfile.ZipFile, stem: str, pages: Iterator[dict]
    ) -> int:
        name = f"{stem}.warc.gz"
        timestamp = re.sub(r"\D", "", self.date)
        index_lines, offset = [], 0
        with archive.open(f"archive/{name}", "w", force_zip64=True) as member:
            for page in pages:
                url = _UNSAFE_IN_URL.sub(
                    lambda match: f"%{ord(match[0]):02X}", page["url"]
                )
                length = member.write(self._record(page, url))
                entry = {
                    "url": url,
                    "mime": "warc/revisit" if page["original"] else "text/html",
                    "digest": f"sha256:{page['digest']}",
                    "offset": offset,
                    "length": length,
                    "filename": name,
                }
                index_lines.append(
                    f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n"
                )
                offset += length
        archive.writestr(f"indexes/{stem}.cdxj", "".join(sorted(index_lines)))
        return len(index_lines)

    def _record(self, page: dict, url: str) -> bytes:
        original_id = page["original"]
        payload = page["payload"]
        headers = {
            "WARC-Type": "revisit" if original_id else "response",
            "WARC-Record-ID": page["record_id"],
            "WARC-Date": self.date,
            "WARC-Target-URI": url,
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "WARC-Refers-To": original_id,
            "WARC-Profile": original_id and _REVISIT_PROFILE,
            PAGE_FIELD: page["page_id"],
            "Content-Type": "application/http; msgtype=response",
        }
        block = _HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original_id else payload)
        return serialize_record(headers, block, self.level)


def _surt_key(url: str) -> str:
    """The URL with its host reversed, as in ``org,example)/path``, by which indexes are sorted."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
