"""Tables bucketed and sorted by a key, so joins and merges on that key avoid a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from snapmart.session import settings
from snapmart.sources.folders import Folder
from snapmart.sources.tables import Table, TableSpec

# Allow a bucketed join when the join keys are a superset of the bucket key.
_BUCKETED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class BucketedTableSpec:
    """A bucketed table's name, DDL schema and bucket key."""

    name: str
    schema: str
    key: str


class BucketedTable:
    """An unpartitioned, bucketed Parquet table with atomic overwrites."""

    def __init__(self, folder: Folder, spec: BucketedTableSpec) -> None:
        self.spec = spec
        self._table = Table(
            folder, TableSpec(spec.name, spec.schema, bucket_by=(spec.key,))
        )

    def exists(self) -> bool:
        """Return whether a write has been committed."""
        return self._table.buckets() is not None

    def buckets(self) -> int:
        """Return the table's current bucket count."""
        self._require_rows()
        return self._table.buckets()

    def read(self) -> DataFrame:
        """Read the table with its bucketing metadata available to the optimiser."""
        self._require_rows()
        return self._table.read_bucketed()

    def read_splittable(self) -> DataFrame:
        """Read the table as plain Parquet, so the bucket count does not limit parallelism."""
        return self._table.read()

    def replace(self, df: DataFrame, buckets: int) -> None:
        """Overwrite the table with ``df``, which may be derived from its current contents.

        Rebalancing on the key aligns tasks with buckets. This avoids writing one file per task per
        bucket, while still letting Spark split a large or skewed bucket across tasks.
        """
        self._table.replace(
            df.hint("rebalance", buckets, self.spec.key), buckets=buckets
        )

    def overwrite_keys(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates``, replacing all existing rows that match on ``keys``.

        ``keys`` must include the bucket key. Only the updates are shuffled; existing rows stay in
        their buckets.
        """
        buckets = self.buckets()
        bucketed_updates = updates.repartition(buckets, self.spec.key)
        unchanged = self.read().join(bucketed_updates, list(keys), "left_anti")
        with settings(updates.sparkSession, _BUCKETED_JOIN_SETTINGS):
            self._table.replace(
                unchanged.unionByName(bucketed_updates), buckets=buckets
            )

    def _require_rows(self) -> None:
        if not self.exists():
            raise FileNotFoundError(
                f"Nothing is stored in {self._table.folder.path} yet"
            )
