"""Activity date lists: the distinct event dates for each key, in descending order."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.calendar import explode_periods, day_start, periods_between
from snapmart.functions.datelists import collect_dates, union_dates, with_adjacent_dates
from snapmart.operators.joins import repartition_to_buckets

DAY = "activity_date"
SNAPSHOT_DAY = "current_date_"

Labeller = Callable[[DataFrame, DataFrame | None], DataFrame]
"""Callback that enriches rows by key. Also receives stored rows with mostly the same keys, if any."""


@dataclass(frozen=True)
class DatelistSpec:
    """Column names for the event keys, event time and date list. Null keys are excluded."""

    keys: tuple[str, ...]
    time: str
    dates: str


def filter_date_range(
    events: DataFrame,
    time_col: str,
    start_date: date,
    end_date: date,
    partition_col: str = DAY,
) -> DataFrame:
    """Return events whose ``time_col`` is between ``start_date`` and ``end_date``, inclusive.

    Partition large logs by event date, as ``partition_col``, to enable partition pruning. Spark
    cannot skip Parquet row groups using a timestamp without a time zone.
    """
    if partition_col in events.columns:
        events = events.filter(
            F.col(partition_col).between(start_date.isoformat(), end_date.isoformat())
        )
    end_time = day_start(end_date) + F.make_dt_interval(F.lit(1))
    return events.filter(
        (F.col(time_col) >= day_start(start_date)) & (F.col(time_col) < end_time)
    )


def daily_activity(events: DataFrame, spec: DatelistSpec) -> DataFrame:
    """Return one row per key and active date."""
    valid_events = events.dropna(subset=list(spec.keys))
    return valid_events.select(*spec.keys, F.to_date(spec.time).alias(DAY)).distinct()


def collect_datelists(events: DataFrame, spec: DatelistSpec) -> DataFrame:
    """Aggregate events into one date list per key, deduplicating dates before the shuffle."""
    valid_events = events.dropna(subset=list(spec.keys))
    return valid_events.groupBy(*spec.keys).agg(
        collect_dates(F.to_date(spec.time)).alias(spec.dates)
    )


def advance_datelists(
    prev_snapshot: DataFrame | None,
    events: DataFrame,
    spec: DatelistSpec,
    start_date: date,
    end_date: date,
    num_buckets: int | None = None,
    labeller: Labeller | None = None,
) -> DataFrame:
    """Build daily snapshots from ``start_date`` to ``end_date`` in one pass over the inputs.

    A key appears in every snapshot from its first active date onward; its list is never truncated.

    Args:
        prev_snapshot: The snapshot for the day before ``start_date``; only later events are read.
            If None, start from an empty snapshot and read all events up to ``end_date``.
        num_buckets: Number of buckets to partition the result into by key. Date lists from a
            previous snapshot with the same bucketing are never shuffled.
        labeller: Adds extra columns. Its input has every key but not the stored date lists.
    """
    since = date.min if prev_snapshot is None else start_date
    recent_df = collect_datelists(
        filter_date_range(events, spec.time, since, end_date), spec
    )
    if prev_snapshot is None:
        datelists = repartition_to_buckets(
            labeller(recent_df, None) if labeller else recent_df, spec.keys, num_buckets
        )
    else:
        merged_dates = F.concat(
            F.coalesce(spec.dates, F.array()), F.coalesce("_stored", F.array())
        )
        joined_df = _join_stored_dates(
            prev_snapshot, recent_df, spec, num_buckets, labeller
        )
        datelists = joined_df.withColumn(spec.dates, merged_dates).drop("_stored")
    if start_date == end_date:
        return datelists.withColumn(SNAPSHOT_DAY, F.lit(end_date))
    return build_datelist_snapshots(
        datelists, spec, periods_between(start_date, end_date)
    )


def build_datelist_snapshots(
    datelists: DataFrame, spec: DatelistSpec, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Build snapshots without a shuffle. ``datelists`` must cover the latest snapshot date."""
    snapshot_date = F.col(SNAPSHOT_DAY)
    return (
        datelists.withColumn(SNAPSHOT_DAY, explode_periods(snapshot_dates))
        .filter(F.element_at(spec.dates, -1) <= snapshot_date)
        .withColumn(spec.dates, F.filter(spec.dates, lambda day: day <= snapshot_date))
    )


def datelists_as_of(
    events: DataFrame, spec: DatelistSpec, snapshot_date: date
) -> DataFrame:
    """Build one snapshot directly from events; equivalent to daily incremental updates."""
    return advance_datelists(None, events, spec, snapshot_date, snapshot_date)


def merge_late_events(
    snapshot: DataFrame,
    events: DataFrame,
    spec: DatelistSpec,
    snapshot_date: date,
    num_buckets: int | None = None,
    labeller: Labeller | None = None,
) -> DataFrame:
    """Merge late-arriving events up to ``snapshot_date`` into that snapshot, keeping dates sorted.

    See :func:`advance_datelists` for ``num_buckets`` and ``labeller``.
    """
    late_df = collect_datelists(
        filter_date_range(events, spec.time, date.min, snapshot_date), spec
    )
    return (
        _join_stored_dates(snapshot, late_df, spec, num_buckets, labeller)
        .withColumns(
            {
                spec.dates: union_dates("_stored", spec.dates),
                SNAPSHOT_DAY: F.lit(snapshot_date),
            }
        )
        .drop("_stored")
    )


def with_added_dates(
    snapshots: DataFrame, old_snapshots: DataFrame, spec: DatelistSpec
) -> DataFrame:
    """Add ``added_dates``, the number of dates added since an older version of the row's snapshot."""
    join_keys = [*spec.keys, SNAPSHOT_DAY]
    old_counts = old_snapshots.select(*join_keys, F.size(spec.dates).alias("_before"))
    added_count = F.size(spec.dates) - F.zeroifnull("_before")
    joined_df = snapshots.join(old_counts, join_keys, "left")
    return joined_df.select(*snapshots.columns, added_count.alias("added_dates"))


def rolling_distinct_counts(
    datelists: DataFrame,
    group_cols: Sequence[str],
    dates_col: str,
    windows: Mapping[str, int],
) -> DataFrame:
    """Compute exact distinct member counts over trailing windows, per group and active date.

    ``datelists`` has one row per group member, and ``windows`` maps each output column to its
    window length in days. Each active date emits a +1 delta, followed by a -1 when the window
    expires or the member is next active, whichever comes first. A running sum of these deltas
    counts each member once, at a cost independent of the window length.
    """
    day = F.col("day")
    entry_delta = F.struct(
        day.alias(DAY), *(F.lit(1).alias(name) for name in ["_active", *windows])
    )
    exit_deltas = [
        F.struct(
            F.least(F.date_add(day, window_days), "after").alias(DAY),
            *(
                F.lit(-1 if name == window_name else 0).alias(name)
                for name in ["_active", *windows]
            ),
        )
        for window_name, window_days in windows.items()
    ]
    daily_deltas = (
        datelists.select(*group_cols, F.inline(with_adjacent_dates(dates_col)))
        .select(*group_cols, F.inline(F.array(entry_delta, *exit_deltas)))
        .groupBy(*group_cols, DAY)
        .agg(*(F.sum(name).alias(name) for name in ["_active", *windows]))
    )
    running_window = Window.partitionBy(*group_cols).orderBy(DAY)
    counts = daily_deltas.withColumns(
        {name: F.sum(name).over(running_window) for name in windows}
    )
    return counts.filter(F.col("_active") > 0).drop("_active")


def _join_stored_dates(
    snapshot: DataFrame,
    recent_df: DataFrame,
    spec: DatelistSpec,
    num_buckets: int | None,
    labeller: Labeller | None,
) -> DataFrame:
    """Full outer join recent dates with the snapshot's ``_stored`` dates, adding any labels."""
    keys = list(spec.keys)
    stored_df = snapshot.select(*keys, F.col(spec.dates).alias("_stored"))
    if labeller:
        all_keys_df = stored_df.select(keys).join(
            repartition_to_buckets(recent_df, keys, num_buckets), keys, "full"
        )
        recent_df = labeller(all_keys_df, stored_df)
    return stored_df.join(
        repartition_to_buckets(recent_df, keys, num_buckets), keys, "full"
    )
