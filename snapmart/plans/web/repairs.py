"""Repair the three daily tables when events arrive after their day has been loaded.

A repair atomically rewrites every snapshot affected by a late event and leaves earlier snapshots
unchanged. Repairs are idempotent.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.calendar import shift_period
from snapmart.operators.activity import (
    DAY,
    DatelistSpec,
    Labeller,
    merge_late_events,
    filter_date_range,
    build_datelist_snapshots,
)
from snapmart.operators.checks import any_null
from snapmart.operators.metric_arrays import correct_metric_arrays
from snapmart.plans.cumulative import choose_bucket_count, read_snapshot
from snapmart.plans.web import daily_loads, event_log
from snapmart.plans.web.daily_loads import HOST_ACTIVITY, HOSTS, USER_DEVICES
from snapmart.plans.web.devices import DEVICE_DATELIST_SPEC, make_browser_labeller
from snapmart.plans.web.hosts import (
    HOST_METRIC_ARRAY_SPEC,
    HOST_DATELIST_SPEC,
    compute_daily_metrics,
)
from snapmart.session import run_concurrently
from snapmart.sources.tables import Table, TableSpec
from snapmart.sources.warehouse import Warehouse

REFRESH_WATERMARK = TableSpec(
    "web_activity_refreshed", "received_through date, log_version int"
)

_DAILY_TABLES = (USER_DEVICES, HOSTS, HOST_ACTIVITY)


def repair_user_devices(
    warehouse: Warehouse,
    late_events: DataFrame,
    devices: DataFrame,
    since: date | None = None,
) -> list[date]:
    """Merge late events into the user-device date lists and return the rewritten snapshot dates.

    Snapshots are rewritten from ``since``, which defaults to the earliest event date with both a
    user and a device. As in a regular load, browsers are looked up again for those snapshots.
    """
    table = warehouse.table(USER_DEVICES)
    return _repair_datelists(
        table, late_events, DEVICE_DATELIST_SPEC, since, make_browser_labeller(devices)
    )


def repair_hosts(
    warehouse: Warehouse, late_events: DataFrame, since: date | None = None
) -> list[date]:
    """Merge late events into the host date lists and return the rewritten snapshot dates."""
    return _repair_datelists(
        warehouse.table(HOSTS), late_events, HOST_DATELIST_SPEC, since
    )


def repair_host_activity(
    warehouse: Warehouse, events: DataFrame, days: Collection[date]
) -> list[date]:
    """Recompute ``days`` in the monthly host arrays and return the rewritten snapshot dates.

    A late duplicate can reassign a hit to another host, so ``events`` must contain all events for
    those days, not just the late ones. Events for other days or days not yet loaded are not read.
    """
    table = warehouse.table(HOST_ACTIVITY)
    partitions = table.partitions()
    days = [
        day
        for day in days
        if any(_snapshot_covers_day(partition, day) for partition in partitions)
    ]
    affected = [
        partition
        for partition in partitions
        if any(_snapshot_covers_day(partition, day) for day in days)
    ]
    if affected:
        latest_by_month = {
            partition.replace(day=1): partition for partition in affected
        }
        event_day = F.col(DAY) if DAY in events.columns else F.to_date("event_time")
        daily_metrics = compute_daily_metrics(events.filter(event_day.isin(list(days))))
        latest = table.read(latest_by_month.values())
        num_buckets = choose_bucket_count(table, events)
        corrected = correct_metric_arrays(
            latest, daily_metrics, HOST_METRIC_ARRAY_SPEC, days, affected, num_buckets
        )
        table.replace(corrected, affected, buckets=num_buckets)
    return affected


def repair_all(
    warehouse: Warehouse,
    events: DataFrame,
    devices: DataFrame,
    days: Collection[date],
    late_events: DataFrame | None = None,
) -> None:
    """Repair all three tables. ``events`` must contain all events for the days with late arrivals.

    If given, ``late_events`` must include every late event and is merged into the date lists
    instead of ``events``.
    """
    pairs_since, hosts_since = _get_first_active_dates(
        late_events or events, DEVICE_DATELIST_SPEC, HOST_DATELIST_SPEC
    )
    if late_events is not None and any(day < pairs_since for day in days):
        # Also redo the browser lookup from days whose late events have a null user or device.
        (pairs_since,) = _get_first_active_dates(events, DEVICE_DATELIST_SPEC)
    repairs = [
        lambda: repair_user_devices(
            warehouse, late_events or events, devices, pairs_since
        ),
        lambda: repair_hosts(warehouse, late_events or events, hosts_since),
        lambda: repair_host_activity(warehouse, events, days),
    ]
    run_concurrently(warehouse.spark, lambda repair: repair(), repairs)


def refresh_activity_tables(
    warehouse: Warehouse,
    events: DataFrame,
    devices: DataFrame,
    first: date,
    through: date,
) -> None:
    """Ingest events received by ``through``, repair existing snapshots and load missing ones.

    Afterwards, snapshots from ``first`` onwards match a full rebuild from the event log. Only new
    or changed event partitions are read. The watermark is committed last, so an interrupted run
    is safe to retry.
    """
    watermark_table = warehouse.table(REFRESH_WATERMARK)
    log = warehouse.table(event_log.EVENT_LOG)
    received_through, version = watermark_table.read().first() or (date.min, 0)
    # Re-ingest the last arrival date in case it was incomplete during the previous run.
    event_log.ingest(warehouse, events, min(received_through, through), through)
    tables = [warehouse.table(spec) for spec in _DAILY_TABLES]
    latest_partition = max(
        (day for table in tables for day in table.partitions()), default=date.min
    )
    if changed_days := [
        day for day in log.partitions_since(version) if day <= latest_partition
    ]:
        repair_all(
            warehouse,
            log.read(changed_days),
            devices,
            changed_days,
            log.read_since(version, changed_days),
        )
    scan_start = min(_get_scan_start_date(table, first) for table in tables)
    pending_days = [day for day in log.partitions() if day >= scan_start]
    daily_loads.catch_up(warehouse, log.read(pending_days), devices, first, through)
    new_watermark = [(max(received_through, through), log.version())]
    watermark_table.replace(
        warehouse.spark.createDataFrame(
            new_watermark, REFRESH_WATERMARK.schema
        ).coalesce(1)
    )


def get_event_dates(events: DataFrame) -> list[date]:
    """Return the distinct event dates in ascending order."""
    return sorted(
        row[0] for row in events.select(F.to_date("event_time")).distinct().collect()
    )


def _snapshot_covers_day(snapshot_date: date, day: date) -> bool:
    """Return whether the snapshot's month-to-date arrays include ``day``."""
    return snapshot_date.replace(day=1) <= day <= snapshot_date


def _get_scan_start_date(table: Table, first: date) -> date:
    """Return the first missing snapshot date after ``first``; older files need not be listed.

    Returns ``date.min`` if ``first`` itself has no snapshot.
    """
    partitions, day = set(table.partitions()), first
    while day in partitions:
        day = shift_period(day, 1)
    return day if day > first else date.min


def _get_first_active_dates(events: DataFrame, *specs: DatelistSpec) -> list[date]:
    """Return each spec's earliest event date with non-null keys, or ``date.max``, in one scan."""
    min_timestamps = (
        F.min(F.when(~any_null(spec.keys), F.col(spec.time))) for spec in specs
    )
    return [
        day or date.max for day in events.agg(*map(F.to_date, min_timestamps)).first()
    ]


def _repair_datelists(
    table: Table,
    late_events: DataFrame,
    spec: DatelistSpec,
    since: date | None,
    labeller: Labeller | None = None,
) -> list[date]:
    """Rewrite the affected snapshots. Only the latest is read, as the others derive from it."""
    partitions = table.partitions()
    if not partitions:
        return []
    if since is None:
        (since,) = _get_first_active_dates(
            filter_date_range(late_events, spec.time, date.min, partitions[-1]), spec
        )
    if since > partitions[-1]:
        return []
    affected = [day for day in partitions if day >= since]
    num_buckets = choose_bucket_count(table, late_events)
    latest = read_snapshot(table, partitions[-1])
    merged = merge_late_events(
        latest, late_events, spec, partitions[-1], num_buckets, labeller
    )
    table.replace(
        build_datelist_snapshots(merged, spec, affected), affected, buckets=num_buckets
    )
    return affected
