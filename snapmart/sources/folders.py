"""File operations built on the Hadoop FileSystem API, so they work on any storage backend."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from copy import copy

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet.

    ``path`` is a fully qualified URI, so every Spark component resolves it to the same location.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._hadoop_path(path).getFileSystem(hadoop_conf)
        self.path: str = self._file_system.makeQualified(
            self._hadoop_path(path)
        ).toString()

    def __truediv__(self, name: str) -> Folder:
        child = copy(self)
        child.path = f"{self.path.rstrip('/')}/{name}"
        return child

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path(self.path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as ``a=*/b=*``."""
        statuses = self._file_system.globStatus(
            self._hadoop_path((self / pattern).path)
        )
        if not statuses:
            return []
        # Join the paths in the JVM to avoid three Py4J calls per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in joined.split("\0"))

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file."""
        with closing(
            self._file_system.create(self._hadoop_path((self / name).path))
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        with closing(
            self._file_system.open(self._hadoop_path((self / name).path))
        ) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_start(self, name: str, length: int) -> bytes:
        """Read the first ``length`` bytes of a file, decompressing it based on its extension."""
        path = self._hadoop_path((self / name).path)
        codec_factory = self._java(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._file_system.getConf()).getCodec(path)
        with closing(self._file_system.open(path)) as stream:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    length
                )
            )

    @contextmanager
    def temporary_subfolder(self) -> Iterator[Folder]:
        """Create a uniquely named subfolder and delete only that subfolder on exit."""
        subfolder = self / f"temporary-{uuid.uuid4().hex}"
        subfolder.create()
        try:
            yield subfolder
        finally:
            self._file_system.delete(self._hadoop_path(subfolder.path), True)

    def _java(self, name: str) -> JavaClass:
        return JavaClass(name, self.spark._jvm._gateway_client)
