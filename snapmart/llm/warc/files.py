"""Open files on executors using Spark-style paths and URIs."""

from __future__ import annotations

import re
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def create(uri: str) -> pa.NativeFile:
    """Create a file and return a sequential output stream."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_output_stream(path, compression=None)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))
