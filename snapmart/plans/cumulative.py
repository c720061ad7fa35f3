"""Incremental loads for cumulative tables, where each snapshot builds on the previous period's."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from snapmart.functions.calendar import Period, periods_between, shift_period
from snapmart.operators.joins import estimate_size_bytes
from snapmart.session import get_shuffle_partitions
from snapmart.sources.tables import Table

logger = logging.getLogger(__name__)

_BYTES_PER_BUCKET = 128 << 20


class MissingSnapshotError(LookupError):
    """A required snapshot is missing or incomplete. Treating it as empty would lose history."""


def read_snapshot(table: Table, period: Period) -> DataFrame:
    """Read the completed snapshot for a period, preserving any bucketing."""
    if period not in table.partitions():
        raise MissingSnapshotError(
            f"{table.spec.name} has no finished snapshot of {period}"
        )
    return table.read_bucketed(period)


def choose_bucket_count(table: Table, facts: DataFrame) -> int:
    """Choose the bucket count for the next snapshots: one per core, increasing with snapshot size.

    Changing the count shuffles the snapshot, so it only grows by doubling, up to the session's
    number of shuffle partitions. The first snapshot's size is estimated from ``facts``.
    """
    spark = facts.sparkSession
    partitions = table.partitions()
    current_buckets = partitions and table.buckets(partitions[-1])
    max_buckets = max(get_shuffle_partitions(spark), current_buckets or 0)
    num_buckets = current_buckets or spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(
        table.read(partitions[-1:]) if partitions else facts
    )
    target_buckets = min(size_bytes // _BYTES_PER_BUCKET, max_buckets)
    while num_buckets < target_buckets:
        num_buckets *= 2
    return min(num_buckets, max_buckets)


@dataclass(frozen=True)
class CumulativeLoad:
    """Incremental loader for a cumulative snapshot table.

    Attributes:
        table: The target table, partitioned by period and bucketed by entity key.
        facts: The source data for the snapshots.
        advance: Takes the snapshot preceding a range of periods (None on the initial load), the
            range's first and last period and a bucket count, and returns the range's snapshots
            partitioned into those buckets.
        describe: Takes a range's first and last period and returns a note to store with its snapshots.
    """

    table: Table
    facts: DataFrame
    advance: Callable[[DataFrame | None, Period, Period, int], DataFrame]
    describe: Callable[[Period, Period], str] | None = None

    def load(self, start: Period, end: Period | None = None) -> DataFrame:
        """Write the snapshots for one period or an inclusive range, and return the stored rows.

        Only those partitions are overwritten, so the load is idempotent.
        """
        periods = periods_between(start, start if end is None else end)
        num_buckets = choose_bucket_count(self.table, self.facts)
        snapshots = self.advance(
            self._snapshot_before(start), start, periods[-1], num_buckets
        )
        note = self.describe and self.describe(start, periods[-1])
        self.table.replace(snapshots, periods, buckets=num_buckets, note=note)
        logger.info("Stored %s from %s to %s", self.table.spec.name, start, periods[-1])
        return self.table.read(periods)

    def catch_up(
        self, start: Period, end: Period, periods_per_load: int
    ) -> list[Period]:
        """Backfill the periods in a range that have no completed snapshot, and return them.

        Up to ``periods_per_load`` consecutive periods share one pass over the previous snapshot
        and the facts. An interruption loses at most the batch in progress.
        """
        completed = set(self.table.partitions())
        missing = [
            period for period in periods_between(start, end) if period not in completed
        ]
        for batch in _split_contiguous_periods(missing, periods_per_load):
            self.load(batch[0], batch[-1])
        return missing

    def _snapshot_before(self, period: Period) -> DataFrame | None:
        if all(stored_period >= period for stored_period in self.table.partitions()):
            return None
        return read_snapshot(self.table, shift_period(period, -1))


def _split_contiguous_periods(
    periods: list[Period], max_batch_size: int
) -> list[list[Period]]:
    """Split ascending periods into contiguous batches of at most ``max_batch_size``."""
    batches: list[list[Period]] = []
    for period in periods:
        if (
            batches
            and len(batches[-1]) < max_batch_size
            and batches[-1][-1] == shift_period(period, -1)
        ):
            batches[-1].append(period)
        else:
            batches.append([period])
    return batches
