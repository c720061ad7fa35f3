"""Streaming sinks that support frequent writes without full table rewrites.

Writes are idempotent: each takes a batch tag and is a no-op if that batch is already committed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.operators.joins import fits_broadcast
from snapmart.operators.upsert import get_new_records, semi_join
from snapmart.sources.scratch import kept_on_disk
from snapmart.sources.tables import Table, TableSpec
from snapmart.sources.warehouse import Warehouse

LOADS_PER_COMPACTION = 32
DEFAULT_PARTS = 8
"""Default number of hash partitions for a streaming table. Aim for about one per gigabyte."""

DEFAULT_DAILY_PARTS = 4
"""Default number of hash partitions per day for a table that is also partitioned by day."""


@dataclass(frozen=True)
class HashPartitioning:
    """Hash partitioning on ``key``, so that a batch reads only the partitions it affects.

    The partition column's name includes the count, so opening a table with a different count fails.
    """

    key: str
    count: int = DEFAULT_PARTS

    @property
    def name(self) -> str:
        return f"part_of_{self.count}"

    def number(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.count)).cast("int")

    def spec(
        self, name: str, schema: str, versioned_by: Sequence[str] = ()
    ) -> TableSpec:
        columns = f"{schema}, {self.name} int"
        return TableSpec(name, columns, partition=self.name, versioned_by=versioned_by)

    def placed(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to avoid small files."""
        return rows.withColumn(self.name, self.number()).hint("rebalance", self.name)


@dataclass(frozen=True)
class DailyHashPartitioning(HashPartitioning):
    """Hash partitioning within each date of the ``day`` column."""

    day: str = "day"

    def number(self) -> Column:
        return F.unix_date(self.day) * self.count + super().number()

    def days(self, partition_ids: Iterable[int]) -> set[date]:
        """Return the dates that the given partitions belong to."""
        return {
            date(1970, 1, 1) + timedelta(days=partition_id // self.count)
            for partition_id in partition_ids
        }


def append_batch(
    table: Table,
    rows: DataFrame,
    tag: str,
    compact_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append a batch, first compacting earlier ones if enough have accumulated."""
    if not table.has_written(tag):
        table.compact(LOADS_PER_COMPACTION, compact_fn)
        table.append(rows, tag)


@contextmanager
def appended(
    table: Table, parts: HashPartitioning, rows: DataFrame, tag: str
) -> Iterator[DataFrame]:
    """Append a batch and yield its rows, persisted for the duration of the ``with`` block.

    The rows are read back from the table only if an earlier attempt already committed them.
    """
    if table.has_written(tag):
        yield table.read_tagged(tag)
    else:
        with kept_on_disk(rows):
            append_batch(table, parts.placed(rows), tag)
            yield rows


def union_with_prior_rows(
    new_df: DataFrame, table: Table, tag: str, keys: Sequence[str]
) -> DataFrame:
    """Union a committed batch, flagged ``is_new``, with at least the prior rows sharing its keys.

    Only the batch's partitions are read. If its keys are small enough to broadcast, rows with other
    keys are filtered out before any shuffle. Key comparison is null-safe.
    """
    prior_df = table.read_except(tag, table.partitions(tag)).select(*new_df.columns)
    keys_df = new_df.select(F.struct(*keys).alias("_key"))
    if fits_broadcast(keys_df):
        prior_df = prior_df.join(
            F.broadcast(keys_df), F.struct(*keys) == F.col("_key"), "left_semi"
        )
    return new_df.withColumn("is_new", F.lit(True)).union(
        prior_df.withColumn("is_new", F.lit(False))
    )


def update_running_totals(
    table: Table, deltas_df: DataFrame, keys: Sequence[str], tag: str
) -> None:
    """Add deltas to a table of running totals that is small enough to rewrite on every batch."""
    sums = [F.sum(name).alias(name) for name in deltas_df.columns if name not in keys]
    table.replace(
        table.read().unionByName(deltas_df).groupBy(*keys).agg(*sums), tag=tag
    )


class UpsertTable:
    """A merge-on-read table in which the latest write for a key replaces all its earlier rows.

    A batch appends only the keys that it changed, and every reader, including SQL, resolves each
    key's latest rows. The table is hash partitioned on its first key column, and each partition is
    compacted independently once enough versions have accumulated.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: str,
        keys: Sequence[str],
        parts: int,
    ) -> None:
        self.parts = HashPartitioning(keys[0], parts)
        self.table = warehouse.table(self.parts.spec(name, schema, versioned_by=keys))

    def read(self) -> DataFrame:
        """Return the latest rows for each key."""
        return self.table.read()

    def read_touched(self, tag: str) -> DataFrame:
        """Return the current rows that match the tagged batch on the first key column."""
        versions_df = self.table.read_with_load(self.table.partitions(tag))
        changed_df = self.table.read_tagged(tag)
        return self.table.current(semi_join(versions_df, changed_df, [self.parts.key]))

    def upsert(self, rows: DataFrame, tag: str) -> None:
        """Insert ``rows``, replacing any existing rows with the same keys."""
        if self.table.has_written(tag):
            # A streaming aggregation commits its state only when the whole batch is consumed.
            rows.write.save(format="noop", mode="append")
        append_batch(self.table, self.parts.placed(rows), tag, self._condense)

    def _condense(self, versions_df: DataFrame) -> DataFrame:
        return self.table.current(versions_df).withColumn(
            self.parts.name, self.parts.number()
        )


class EventLedger:
    """A table that deduplicates events on write, no matter how late a duplicate arrives.

    Duplicates share an event time, so the table is partitioned by day and a batch is compared only
    with its own days. Unlike ``dropDuplicates`` without a watermark, this avoids unbounded
    streaming state.
    """

    def __init__(self, table: Table, keys: Sequence[str], time: str) -> None:
        self.table = table
        self.keys = list(keys)
        self.time = time

    def admit(self, batch_df: DataFrame, tag: str) -> DataFrame:
        """Append and return the batch's new events. Key comparison is null-safe."""
        partition_col = self.table.spec.partition
        event_date = F.to_date(self.time)
        batch_days = [
            row[0] for row in batch_df.select(event_date).distinct().collect()
        ]
        new_df = get_new_records(batch_df, self.table.read(batch_days), self.keys)
        append_batch(
            self.table,
            new_df.withColumn(partition_col, event_date).hint(
                "rebalance", partition_col
            ),
            tag,
        )
        return self.table.read_tagged(tag)
