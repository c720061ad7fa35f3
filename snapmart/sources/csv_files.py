"""Read and write CSV files with headers, using a dialect that round-trips arbitrary text.

Commas, quotes, backslashes, line breaks and leading or trailing whitespace are all preserved. The
only exception is that empty strings are read back as null.
"""

from __future__ import annotations

import re
from functools import cache, partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from snapmart.sources.folders import Folder

# RFC 4180 quoting.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_READ_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST"}

# Multiline CSV files are not splittable, so keep each file small.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new folder of CSV files."""
    write_options = {
        "lineSep": "\n",
        "quoteAll": True,
        "maxRecordsPerFile": _ROWS_PER_FILE,
    }
    df.write.options(**_CSV_OPTIONS, **write_options).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str, single_line: bool = False
) -> DataFrame:
    """Read CSV files with an explicit schema. Each file may use LF or CRLF line endings.

    The job fails if a header does not match the schema or a record is malformed.

    Args:
        single_line: Whether the producer guarantees that no value contains a line break. This
            lets Spark split a large file across tasks.
    """

    def read(paths: str | list[str], **options: object) -> DataFrame:
        return (
            spark.read.schema(schema)
            .options(**_CSV_OPTIONS, **_STRICT_READ_OPTIONS, **options)
            .csv(paths)
        )

    single_line_df = read(path)
    if single_line:
        return single_line_df
    # Without an explicit lineSep, the parser normalises line breaks inside values.
    max_header_bytes = 2 * len(schema.encode()) + 16
    files_by_line_sep: dict[str, list[str]] = {}
    get_folder = cache(partial(Folder, spark))
    for file in map(unquote, single_line_df.inputFiles()):
        parent, _, name = file.rpartition("/")
        header = (
            get_folder(parent).read_start(name, max_header_bytes).partition(b"\n")[0]
        )
        line_sep = "\r\n" if header.endswith(b"\r") else "\n"
        files_by_line_sep.setdefault(line_sep, []).append(
            re.sub(r"[][{}*?\\]", r"\\\g<0>", file)
        )
    dfs = [
        read(files, multiLine=True, lineSep=line_sep)
        for line_sep, files in files_by_line_sep.items()
    ]
    return reduce(DataFrame.union, dfs or [single_line_df])
