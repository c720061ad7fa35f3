"""Read WARC records directly from ZIP archives without extracting them.

Three distributed passes read only the byte ranges they need: the central directories, then the
indexes, then the records. Records are range-partitioned by path and offset, so a large archive is
read in parallel. Filtering the index first fetches only the matching records.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from snapmart.llm.steps import materialize_step
from snapmart.llm.warc.files import open_random_access
from snapmart.llm.warc.http import Content
from snapmart.llm.warc.records import PAGE_FIELD, parse_record
from snapmart.llm.warc.zip_directory import DEFLATED, STORED, ZipMember, list_members
from snapmart.operators.joins import broadcast_join
from snapmart.sources.folders import Folder
from snapmart.sources.scratch import temporary_folder

_WARC_SUFFIXES = (".warc", ".warc.gz")
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_INDEX_ENTRY_SCHEMA = "url string, mime string, digest string, offset string, length string, filename string"
_RECORD_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "start": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "status": pa.int32(),
        "content_type": pa.string(),
        "content_encoding": pa.string(),
    }
)
_READ_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


def find_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list the ``path`` of every archive in a folder without reading its content."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select("path")


def read_archives(archives: DataFrame, workspace: Folder | None = None) -> DataFrame:
    """Read all indexed records by calling :func:`read_index`, then :func:`fetch_records`."""
    return fetch_records(read_index(archives, workspace))


def archive_members(archives: DataFrame) -> DataFrame:
    """List the byte ranges of the WARC and index members in the archive at each ``path``."""

    def read_member_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = [
                    {"path": path, **member._asdict()}
                    for member in _list_warc_and_index_members(path)
                ]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows)

    num_partitions = archives.sparkSession.sparkContext.defaultParallelism
    paths = (
        archives.select("path").dropna().repartition(num_partitions, "path").distinct()
    )
    schema = "path string, name string, method long, start long, size long"
    is_index = F.exists(
        F.lit(list(_INDEX_SUFFIXES)), lambda suffix: F.endswith("name", suffix)
    )
    return paths.mapInArrow(read_member_batches, schema).withColumn(
        "is_index", is_index
    )


def read_index(
    archives: DataFrame, workspace: Folder | None = None, split_bytes: int = 16 << 20
) -> DataFrame:
    """Return ``url``, ``mime``, ``digest``, ``path``, ``start`` and ``length`` per indexed record.

    For a revisit, ``original`` holds the first location of its payload across all archives. Entries
    are materialized in ``workspace``, or in the shared folder by default. An uncompressed index is
    read in splits of ``split_bytes``; a compressed one is streamed by a single task.

    Null and duplicate paths are ignored, and empty input returns no rows. The job fails on a
    corrupt archive, deflated or unindexed WARC members, or an entry that points outside its member.
    """
    spark = archives.sparkSession
    with temporary_folder(spark) as temp_dir:
        members = materialize_step(archive_members(archives), temp_dir)
        is_splittable = (F.col("method") == STORED) & ~F.col("name").endswith(".gz")
        split_size = F.when(is_splittable, split_bytes).otherwise(F.col("size"))
        splits = (
            members.where(F.col("is_index") & (F.col("size") > 0))
            .withColumn(
                "skip", F.explode(F.sequence(F.lit(0), F.col("size") - 1, split_size))
            )
            .withColumn("take", F.when(is_splittable, split_bytes))
            .repartition(spark.sparkContext.defaultParallelism)
        )
        parsed_entry = F.from_json(
            F.regexp_extract("line", r"(?s) (\{.*)", 1), _INDEX_ENTRY_SCHEMA
        )
        raw_entries = splits.mapInArrow(_read_index_lines, "path string, line string")
        raw_entries = raw_entries.select("path", F.inline(F.array(parsed_entry)))
        entries = materialize_step(
            _with_absolute_offsets(raw_entries, members.where(~F.col("is_index"))),
            workspace,
        )

    is_revisit = F.col("mime").eqNullSafe("warc/revisit")
    first_location = F.min(F.when(~is_revisit, F.struct("path", "start", "length")))
    originals = (
        entries.groupBy(F.col("digest").alias("revisited"))
        .agg(first_location.alias("original"), F.bool_or(is_revisit).alias("wanted"))
        .where("wanted")
        .drop("wanted")
    )
    keyed_df = entries.withColumn("revisited", F.when(is_revisit, F.col("digest")))
    resolved_df = broadcast_join(
        keyed_df, materialize_step(originals, workspace), "revisited", "left"
    )
    return resolved_df.drop("revisited")


def fetch_records(index: DataFrame, partition_bytes: int = 64 << 20) -> DataFrame:
    """Fetch the records for the given :func:`read_index` rows using range reads.

    Returns ``path``, ``start``, ``record_id``, ``record_type``, ``url``, ``date``, ``page_id`` and
    the fields of :class:`snapmart.llm.warc.http.Content`. A revisit gets its original's content,
    and its original's page ID as ``refers_to``; both are null if no archive contains the original.
    A corrupt record fails the job.
    """
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        index.sparkSession.sparkContext.defaultParallelism,
        total_bytes // partition_bytes,
    )
    locations = index.select("path", "start", "length", "original")
    partitioned_df = locations.repartitionByRange(num_partitions, "path", "start")
    sorted_df = partitioned_df.sortWithinPartitions("path", "start")
    return sorted_df.mapInArrow(
        _read_record_batches, from_arrow_schema(_RECORD_ARROW_SCHEMA)
    )


def _list_warc_and_index_members(path: str) -> list[ZipMember]:
    with open_random_access(path) as file:
        try:
            members = list(list_members(file))
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error
    warcs = [member for member in members if member.name.endswith(_WARC_SUFFIXES)]
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if any(member.method != STORED for member in warcs):
        raise ValueError(
            f"{path}: WARC members must be stored, not compressed, to be range-read"
        )
    if (
        warcs
        and not indexes
        or any(member.method not in (STORED, DEFLATED) for member in indexes)
    ):
        raise ValueError(f"{path}: no readable index of the records")
    return warcs + indexes


def _with_absolute_offsets(entries: DataFrame, warcs: DataFrame) -> DataFrame:
    """Convert member-relative offsets to absolute offsets within the archive."""
    join_key = F.array("path", F.substring_index("name", "/", -1)).alias("member")
    keyed_df = entries.withColumn("name", F.col("filename")).select("*", join_key)
    joined_df = broadcast_join(
        keyed_df, warcs.select(join_key, "start", "size"), "member", "left"
    )
    offset = F.col("offset").try_cast("long")
    length = F.col("length").try_cast("long")
    error_message = F.concat_ws(
        " ", F.lit("An index entry points to no record:"), "path", "url"
    )
    start = F.when(
        (offset >= 0) & (length > 0) & (offset + length <= F.col("size")),
        F.col("start") + offset,
    ).otherwise(F.raise_error(error_message))
    range_cols = start.alias("start"), length.alias("length")
    return joined_df.select("url", "mime", "digest", "path", *range_cols)


def _read_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        with open_random_access(split["path"]) as file:
            for lines in _read_split_lines(file, split):
                decoded_lines = [
                    line.decode(errors="replace")
                    for line in lines
                    if line[0] not in b"!\r\n"
                ]
                if decoded_lines:
                    paths = [split["path"]] * len(decoded_lines)
                    yield pa.RecordBatch.from_pydict(
                        {"path": paths, "line": decoded_lines}
                    )


def _read_split_lines(file: pa.NativeFile, split: dict) -> Iterator[list[bytes]]:
    """Yield a split's lines in batches. A line belongs to the split with its preceding newline."""
    stream = file.get_stream(
        split["start"] + split["skip"], split["size"] - split["skip"]
    )
    if split["method"] == DEFLATED:
        stream = _InflatingReader(stream)
    if split["name"].endswith(".gz"):
        stream = pa.CompressedInputStream(stream, "gzip")
    reader = io.BufferedReader(stream, _READ_BYTES)
    position = len(reader.readline()) if split["skip"] else 0
    batch, batch_end = [], position + _BATCH_BYTES
    while (split["take"] is None or position <= split["take"]) and (
        line := reader.readline()
    ):
        batch.append(line)
        position += len(line)
        if position > batch_end:
            yield batch
            batch, batch_end = [], position + _BATCH_BYTES
    yield batch


class _InflatingReader(io.RawIOBase):
    """A readable stream that decompresses a deflated ZIP member."""

    def __init__(self, compressed_stream: pa.NativeFile) -> None:
        self._packed = compressed_stream
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._packed.read(
                _READ_BYTES
            )
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or decompressed or self._inflater.eof):
                raise ValueError("A deflated index is cut off")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


class _RecordReader:
    """Reads records by byte range, keeping one archive open and caching the last range fetched."""

    def __init__(self, read_ahead: int) -> None:
        self._read_ahead = read_ahead
        self._path = None
        self._file = None
        self._start = 0
        self._data = b""

    def read(
        self, path: str, start: int, length: int
    ) -> tuple[dict[str, str], Content]:
        if path != self._path:
            self.close()
            self._path, self._file, self._start, self._data = (
                path,
                open_random_access(path),
                0,
                b"",
            )
        buffer_end = self._start + len(self._data)
        if start < self._start or start + length > buffer_end:
            # Read-ahead only helps when access is sequential.
            read_ahead = self._read_ahead if self._start <= start <= buffer_end else 0
            self._start, self._data = start, self._file.read_at(
                max(length, read_ahead), start
            )
        offset = start - self._start
        try:
            return parse_record(self._data[offset : offset + length])
        except ValueError as error:
            raise ValueError(f"{path} at byte {start}: {error}") from error

    def close(self) -> None:
        if self._file is not None:
            self._file.close()


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def parse_page_id(headers: dict[str, str]) -> int | None:
        page_id = headers.get(PAGE_FIELD.lower(), "")
        return int(page_id) if page_id.removeprefix("-").isdecimal() else None

    rows, buffered_bytes = [], 0
    with closing(_RecordReader(_READ_BYTES)) as reader, closing(
        _RecordReader(0)
    ) as original_reader:
        for entry in (row for batch in batches for row in batch.to_pylist()):
            original_location = entry.pop("original")
            (headers, content), original_headers = reader.read(**entry), {}
            if headers.get("warc-type") == "revisit":
                original_headers, content = (
                    original_reader.read(**original_location)
                    if original_location
                    else ({}, Content(None))
                )
            rows.append(
                {
                    **entry,
                    "record_id": headers.get("warc-record-id"),
                    "record_type": headers.get("warc-type"),
                    "url": headers.get("warc-target-uri"),
                    "date": headers.get("warc-date"),
                    "page_id": parse_page_id(headers),
                    "refers_to": parse_page_id(original_headers),
                    **content._asdict(),
                }
            )
            buffered_bytes += entry["length"] + len(content.payload or b"")
            if buffered_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)
