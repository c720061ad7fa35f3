"""Parquet tables with a declared schema, a primary key and allowed-value constraints.

Spark enforces no constraints on Parquet, so every write follows write-audit-publish: write to a new
load folder, validate the constrained columns in those files, then commit the load. The data is
computed once, and column pruning keeps the audit from reading wide columns.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from snapmart.functions.calendar import Period
from snapmart.operators.checks import ConstraintViolation, require_constraints
from snapmart.sources import catalog, loads
from snapmart.sources.folders import Folder
from snapmart.sources.loads import LOAD, Load

_SCHEMA_FILE = "_schema.json"
_BUCKET_COUNT_FILE = "_buckets"
_METADATA_FILE = "_note"
_PUBLICATIONS = "_published"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and storage layout.

    Attributes:
        name: The table's folder name in the warehouse.
        schema: The schema as a Spark DDL string.
        key: Primary key columns, which must be non-null and jointly unique within a partition.
        partition: An integer or date partition column. Partitions are overwritten independently.
        allowed: The allowed values for each enum column. Null is always allowed.
        bucket_by: The bucketing columns for bucketed writes.
        versioned_by: Upsert key columns. Rows from a later write supersede all earlier rows with
            the same key. Superseded rows and the partition column are hidden from readers.
        compression: The Parquet codec for new files. Defaults to the session's codec.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition: str | None = None
    allowed: Mapping[str, Collection[str]] = field(default_factory=dict)
    bucket_by: Sequence[str] = ()
    versioned_by: Sequence[str] = ()
    compression: str | None = None


def read_table_spec(folder: Folder) -> TableSpec | None:
    """Read the stored schema and layout of a table, or return None if the folder has no table."""
    spec_json = folder.read_text(_SCHEMA_FILE) if folder.glob(_SCHEMA_FILE) else ""
    return TableSpec(folder.name, **json.loads(spec_json)) if spec_json else None


class Table:
    """A stored table, created empty if it does not exist. Concurrent writers are not supported."""

    def __init__(self, folder: Folder, spec: TableSpec) -> None:
        self.folder = folder
        self.spec = spec
        self.schema = StructType.fromDDL(spec.schema)
        self._create_or_verify()
        self._update_publications()

    def partitions(self, tag: str | None = None) -> list[Period]:
        """List committed partitions in order, including empty ones, optionally filtered by tag."""
        return self._periods(
            name for name in self._live() if tag in (None, Load.of(name).tag)
        )

    def partitions_except(self, tag: str) -> list[Period]:
        """List the committed partitions of all writes except the one with this tag."""
        return self._periods(name for name in self._live() if Load.of(name).tag != tag)

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every commit."""
        return max(
            (load.number for load in loads.list_committed_loads(self.folder)), default=0
        )

    def partitions_since(self, version: int) -> list[Period]:
        """List the partitions modified after the given :meth:`version`."""
        return self._periods(
            name for name in self._live() if Load.of(name).number > version
        )

    def note(self, partition: Period) -> str | None:
        """Return the metadata text stored with a partition's latest overwrite, if any."""
        for folder in self._live([partition])[:1]:
            load_folder = self.folder / Load.of(folder).name
            if load_folder.glob(_METADATA_FILE):
                return load_folder.read_text(_METADATA_FILE)
        return None

    def buckets(self, partition: Period | None = None) -> int | None:
        """Return the bucket count of a partition or unpartitioned table, or None if unbucketed."""
        folder = self._bucketed_folder(partition)
        return folder and int(
            (self.folder / Load.of(folder).name).read_text(_BUCKET_COUNT_FILE)
        )

    def read(self, partitions: Iterable[Period] | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, all others are pruned before file listing."""
        return self.current(self.read_with_load(partitions))

    def read_bucketed(self, partition: Period | None = None) -> DataFrame:
        """Read one partition or the whole table, exposing any bucketing to the optimiser."""
        folder = self._bucketed_folder(partition)
        if folder is None:
            return self.read(None if partition is None else [partition])
        return self._scan_buckets(folder, self.buckets(partition))

    def read_each_load(self) -> list[tuple[DataFrame, int | None]]:
        """Return each load's active rows and the bucket count, if any, known to the optimiser."""
        folders_by_load: dict[str, list[str]] = {}
        for folder in self._live():
            folders_by_load.setdefault(Load.of(folder).name, []).append(folder)
        return [
            self._scan_load(self.folder / name, folders)
            for name, folders in folders_by_load.items()
        ]

    def read_with_load(self, partitions: Iterable[Period] | None = None) -> DataFrame:
        """Read all active rows, with a ``load`` column that sorts in write order."""
        return self._scan(self._live(partitions))

    def current(self, df: DataFrame) -> DataFrame:
        """Drop superseded rows and hidden columns from the output of :meth:`read_with_load`."""
        if not self.spec.versioned_by:
            return df.drop(LOAD)
        latest_df = df.withColumn("_age", F.expr(self._age())).filter("_age = 1")
        return latest_df.select(*self._visible_columns())

    def read_since(
        self, version: int, partitions: Iterable[Period] | None = None
    ) -> DataFrame:
        """Read rows written after the given :meth:`version`, optionally filtered by partition."""
        new_folders = [
            name for name in self._live(partitions) if Load.of(name).number > version
        ]
        return self._scan(new_folders).drop(LOAD)

    def read_tagged(self, tag: str) -> DataFrame:
        """Read the rows written with this tag."""
        return self._scan(
            [name for name in self._live() if Load.of(name).tag == tag]
        ).drop(LOAD)

    def read_except(
        self, tag: str, partitions: Iterable[Period] | None = None
    ) -> DataFrame:
        """Read all rows except those written with this tag, optionally filtered by partition."""
        other_folders = [
            name for name in self._live(partitions) if Load.of(name).tag != tag
        ]
        return self._scan(other_folders).drop(LOAD)

    def data_files(self) -> DataFrame:
        """Return the ``path`` and ``size_bytes`` of each active data file without reading it."""
        files_df = self.folder.spark.read.load(
            [(self.folder / name).path for name in self._live()],
            format="binaryFile",
            pathGlobFilter="*.parquet",
            recursiveFileLookup=True,
        )
        return files_df.select("path", F.col("length").alias("size_bytes"))

    def has_written(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(load.tag == tag for load in loads.list_committed_loads(self.folder))

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[Period] | None = None,
        tag: str | None = None,
        buckets: int | None = None,
        note: str | None = None,
    ) -> None:
        """Overwrite partitions, or the whole table if it is unpartitioned.

        Args:
            df: The new data. Columns are matched by name, and extra columns are ignored.
            partitions: The partitions to overwrite; any with no rows in ``df`` become empty.
                Defaults to the partitions present in ``df``.
            tag: Idempotency key. The write is skipped if this tag has already been committed.
            buckets: The bucket count for ``bucket_by``. ``df`` should already be partitioned to match.
            note: Metadata text committed atomically with the data.

        Raises:
            ConstraintViolation: The data violates a table constraint. The table is left unchanged.
        """
        self._write(df, loads.REPLACE, partitions, tag, buckets, note)

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append rows to the table. ``tag`` and validation work as in :meth:`replace`.

        Raises:
            ConstraintViolation: The table has a primary key, which only an overwrite can enforce.
        """
        if self.spec.key:
            raise ConstraintViolation(
                f"{self.spec.name} has a key; replace its rows instead"
            )
        self._write(df, loads.APPEND, None, tag)

    def publish(self, database: str) -> None:
        """Register the table in the catalog as ``<database>.<name>``, refreshed on every write."""
        self.folder.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {catalog.qualified(database)}"
        )
        version = self.version()
        if folder := self._bucketed_folder(None):
            name = catalog.qualified(database, self.folder.name)
            bucket_spec = catalog.BucketSpec(self.spec.bucket_by, self.buckets())
            catalog.publish_bucketed_table(
                name, self.folder / folder, self.schema, bucket_spec
            )
        else:
            columns = ", ".join(map(catalog.qualified, self._visible_columns()))
            source_sql = "{stored}"
            if self.spec.versioned_by:
                source_sql = f"(SELECT *, {self._age()} AS _age FROM {source_sql}) WHERE _age = 1"
            partition_columns = (
                [LOAD, self.spec.partition] if self.spec.partition else [LOAD]
            )
            query = f"SELECT {columns} FROM {source_sql}"
            schema = self._schema_with_load()
            catalog.publish_folders(
                database, self.folder, schema, partition_columns, self._live(), query
            )
        (self.folder / _PUBLICATIONS).write_text(database, str(version))

    def compact(
        self, max_loads: int, merge_rows: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact each partition that spans ``max_loads`` or more loads into a single load.

        ``merge_rows`` optionally reduces the rows first; its input includes the ``load`` column.
        """
        active_folders = loads.list_active_folders(
            self.folder, bool(self.spec.partition)
        ).values()
        folders_to_compact = [
            name
            for folders in active_folders
            if len(folders) >= max_loads
            for name in folders
        ]
        if folders_to_compact:
            df = self._scan(folders_to_compact)
            partition_columns = [self.spec.partition] if self.spec.partition else []
            self.replace(
                (merge_rows(df) if merge_rows else df).hint(
                    "rebalance", *partition_columns
                )
            )

    def _create_or_verify(self) -> None:
        stored_spec = read_table_spec(self.folder)
        if stored_spec is None:
            persisted_fields = ("schema", "partition", "bucket_by", "versioned_by")
            spec_dict = {name: getattr(self.spec, name) for name in persisted_fields}
            self.folder.write_text(_SCHEMA_FILE, json.dumps(spec_dict))
        elif (
            stored_spec.partition != self.spec.partition
            or list(stored_spec.versioned_by) != list(self.spec.versioned_by)
            or StructType.fromDDL(stored_spec.schema) != self.schema
        ):
            raise ConstraintViolation(
                f"{self.folder.path} holds {stored_spec}, not {self.spec}"
            )

    def _update_publications(self) -> None:
        """Refresh stale catalog entries. Also runs on open, in case a writer died after commit."""
        publications = self.folder / _PUBLICATIONS
        for database in publications.glob("*"):
            if publications.read_text(database) != str(self.version()):
                self.publish(database)

    def _write(
        self,
        df: DataFrame,
        mode: str,
        partitions: Iterable[Period] | None,
        tag: str | None,
        buckets: int | None = None,
        note: str | None = None,
    ) -> None:
        if tag and self.has_written(tag):
            return
        load = loads.begin_load(self.folder, mode, tag)
        load_folder = self.folder / load.name
        conformed_df = df.selectExpr(*self.schema.names).to(self.schema)
        options = (
            {"compression": self.spec.compression} if self.spec.compression else {}
        )
        if buckets:
            bucket_spec = catalog.BucketSpec(self.spec.bucket_by, buckets)
            catalog.write_bucketed(
                conformed_df, load_folder, bucket_spec, self.spec.partition, **options
            )
            load_folder.write_text(_BUCKET_COUNT_FILE, str(buckets))
        else:
            conformed_df.write.parquet(
                load_folder.path, partitionBy=self.spec.partition, **options
            )
        partition_names = (
            self._settle_partitions(load_folder, partitions)
            if self.spec.partition
            else {""}
        )
        if self.spec.key or self.spec.allowed:
            if buckets and len(partition_names) == 1:
                # A bucketed scan lets the primary key check run without a shuffle.
                written_df = self._scan_buckets(
                    f"{load.name}/{partition_names.pop()}", buckets
                )
            else:
                written_df = self._scan([load.name])
            require_constraints(
                written_df, self.spec.name, self.spec.key, self.spec.allowed
            )
        if note:
            load_folder.write_text(_METADATA_FILE, note)
        loads.finish(self.folder, load)
        self._update_publications()

    def _settle_partitions(
        self, load_folder: Folder, partitions: Iterable[Period] | None
    ) -> set[str]:
        """Reject unexpected partitions, create folders for empty ones and return all folder names."""
        written = set(load_folder.glob(f"{self.spec.partition}=*"))
        if partitions is None:
            expected = written - self._folder_names([_NULL_PARTITION])
        else:
            expected = self._folder_names(partitions)
        if unexpected := written - expected:
            raise ConstraintViolation(
                f"{self.spec.name}: unexpected rows in {sorted(unexpected)}"
            )
        for name in expected - written:
            (load_folder / name).create()
        return expected

    def _live(self, partitions: Iterable[Period] | None = None) -> list[str]:
        active_folders = loads.list_active_folders(
            self.folder, bool(self.spec.partition)
        )
        partition_names = (
            active_folders if partitions is None else self._folder_names(partitions)
        )
        return sorted(
            folder
            for name in partition_names
            for folder in active_folders.get(name, ())
        )

    def _folder_names(self, partitions: Iterable[Period | str]) -> set[str]:
        return {f"{self.spec.partition}={value}" for value in partitions}

    def _periods(self, folders: Iterable[str]) -> list[Period]:
        is_date = isinstance(self.schema[self.spec.partition].dataType, DateType)
        parse = date.fromisoformat if is_date else int
        return sorted({parse(name.rpartition("=")[2]) for name in folders})

    def _bucketed_folder(self, partition: Period | None) -> str | None:
        """Return the folder of a partition or unpartitioned table held in a single bucketed load."""
        if not self.spec.bucket_by or (self.spec.partition and partition is None):
            return None
        active_folders = self._live(None if partition is None else [partition])
        if len(active_folders) == 1 and (
            self.folder / Load.of(active_folders[0]).name
        ).glob(_BUCKET_COUNT_FILE):
            return active_folders[0]
        return None

    def _visible_columns(self) -> list[str]:
        hidden_column = self.spec.partition if self.spec.versioned_by else None
        return [name for name in self.schema.names if name != hidden_column]

    def _age(self) -> str:
        keys = ", ".join(map(catalog.qualified, self.spec.versioned_by))
        return (
            f"rank() OVER (PARTITION BY {keys} ORDER BY {catalog.qualified(LOAD)} DESC)"
        )

    def _schema_with_load(self) -> StructType:
        return StructType([*self.schema, StructField(LOAD, StringType())])

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = self._schema_with_load()
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*((self.folder / name).path for name in folders))
        return df.selectExpr(*schema.names)

    def _scan_load(
        self, load_folder: Folder, active_folders: list[str]
    ) -> tuple[DataFrame, int | None]:
        if not load_folder.glob(_BUCKET_COUNT_FILE):
            return self._scan(active_folders).drop(LOAD), None
        bucket_spec = catalog.BucketSpec(
            self.spec.bucket_by, int(load_folder.read_text(_BUCKET_COUNT_FILE))
        )
        df = catalog.read_buckets(load_folder, self.schema, bucket_spec)
        if self.spec.partition:
            df = df.filter(
                F.col(self.spec.partition).isin(self._periods(active_folders))
            )
        return df.selectExpr(*self.schema.names), bucket_spec.count

    def _scan_buckets(self, folder: str, num_buckets: int) -> DataFrame:
        file_schema = StructType(
            [c for c in self.schema if c.name != self.spec.partition]
        )
        bucket_spec = catalog.BucketSpec(self.spec.bucket_by, num_buckets)
        df = catalog.read_buckets(self.folder / folder, file_schema, bucket_spec)
        if self.spec.partition:
            df = df.withColumn(self.spec.partition, F.lit(*self._periods([folder])))
        return df.selectExpr(*self.schema.names)
