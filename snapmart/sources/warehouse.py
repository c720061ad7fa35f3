"""Open, query and publish the tables stored under a warehouse root folder."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from snapmart.session import run_concurrently
from snapmart.sources import loads
from snapmart.sources.bucketed import BucketedTableSpec, BucketedTable
from snapmart.sources.folders import Folder
from snapmart.sources.scratch import new_scratch_path
from snapmart.sources.tables import Table, TableSpec, read_table_spec


class Warehouse:
    """A root folder with one subfolder per table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch folder, for a self-contained run."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it with its declared schema if it is missing."""
        return Table(self.root / spec.name, spec)

    def bucketed(self, spec: BucketedTableSpec) -> BucketedTable:
        """Open a bucketed table."""
        return BucketedTable(self.root / spec.name, spec)

    def replace_all(
        self, writes: Iterable[tuple[TableSpec, DataFrame]]
    ) -> list[DataFrame]:
        """Overwrite several independent tables concurrently and read each one back."""

        def overwrite_table(write: tuple[TableSpec, DataFrame]) -> DataFrame:
            spec, df = write
            table = self.table(spec)
            table.replace(df)
            return table.read()

        return run_concurrently(self.spark, overwrite_table, writes)

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query, registering the tables it mentions as temporary views."""
        for name in self.table_names():
            if name in query.lower():
                self._stored(name).read_bucketed().createOrReplaceTempView(name)
        return self.spark.sql(query)

    def table_names(self) -> list[str]:
        """List the names of all stored tables."""
        return [
            name for name in self.root.glob("*") if read_table_spec(self.root / name)
        ]

    def publish(
        self, database: str | None = None, names: Iterable[str] | None = None
    ) -> str:
        """Register the named tables, or all tables, for every session that shares the catalog.

        Catalog entries are refreshed on later writes and expose only current rows. Returns the
        database name, which by default is derived from the warehouse's folder name.
        """
        database = database or re.sub(r"[^A-Za-z0-9]", "_", self.root.name)
        for name in self.table_names() if names is None else names:
            self._stored(name).publish(database)
        return database

    def obsolete_paths(self) -> list[str]:
        """List paths of overwritten, rejected and abandoned loads for a retention job to delete."""
        tables = (self.root / name for name in self.root.glob("*"))
        return [
            (table / name).path
            for table in tables
            for name in loads.list_obsolete_paths(table)
        ]

    def _stored(self, name: str) -> Table:
        spec = read_table_spec(self.root / name)
        if spec is None:
            raise FileNotFoundError(f"{self.root.path} has no table {name}")
        return self.table(spec)
