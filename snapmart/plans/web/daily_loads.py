"""Daily incremental loads of the three cumulative tables built from the request log.

When reading from the stored event log, a daily load scans only that day's partition. Snapshots are
bucketed by key, so the load shuffles that day's keys but none of the stored arrays.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from snapmart.functions.calendar import DAYS_PER_WEEK
from snapmart.operators.activity import (
    SNAPSHOT_DAY,
    advance_datelists,
    filter_date_range,
)
from snapmart.operators.metric_arrays import advance_metric_arrays
from snapmart.plans.cumulative import CumulativeLoad
from snapmart.plans.web.devices import DEVICE_DATELIST_SPEC, make_browser_labeller
from snapmart.plans.web.hosts import (
    HOST_METRIC_ARRAY_SPEC,
    HOST_DATELIST_SPEC,
    compute_daily_metrics,
)
from snapmart.session import run_concurrently
from snapmart.sources.tables import TableSpec
from snapmart.sources.warehouse import Warehouse

USER_DEVICES = TableSpec(
    name="user_devices_cumulated",
    schema=(
        "user_id bigint, device_id bigint, browser_type string, "
        "device_activity_datelist array<date>, current_date_ date"
    ),
    key=("user_id", "device_id", SNAPSHOT_DAY),
    partition=SNAPSHOT_DAY,
    bucket_by=DEVICE_DATELIST_SPEC.keys,
)

HOSTS = TableSpec(
    name="hosts_cumulated",
    schema="host string, host_activity_datelist array<date>, current_date_ date",
    key=("host", SNAPSHOT_DAY),
    partition=SNAPSHOT_DAY,
    bucket_by=HOST_DATELIST_SPEC.keys,
)

HOST_ACTIVITY = TableSpec(
    name="host_activity_reduced",
    schema=(
        "current_date_ date, month_date date, host string, hit_array array<bigint>, "
        "unique_visitors_array array<bigint>"
    ),
    key=(SNAPSHOT_DAY, "host"),
    partition=SNAPSHOT_DAY,
    bucket_by=HOST_METRIC_ARRAY_SPEC.keys,
)


def build_user_devices_load(
    warehouse: Warehouse, events: DataFrame, devices: DataFrame
) -> CumulativeLoad:
    """Build the load for user-device date lists. The browser lookup is refreshed on each run."""

    def advance(
        previous: DataFrame | None, start_date: date, end_date: date, num_buckets: int
    ) -> DataFrame:
        labeller = make_browser_labeller(devices)
        return advance_datelists(
            previous,
            events,
            DEVICE_DATELIST_SPEC,
            start_date,
            end_date,
            num_buckets,
            labeller,
        )

    return CumulativeLoad(warehouse.table(USER_DEVICES), events, advance)


def build_hosts_load(warehouse: Warehouse, events: DataFrame) -> CumulativeLoad:
    """Build the load for host date lists. Anonymous requests count as activity."""

    def advance(
        previous: DataFrame | None, start_date: date, end_date: date, num_buckets: int
    ) -> DataFrame:
        return advance_datelists(
            previous, events, HOST_DATELIST_SPEC, start_date, end_date, num_buckets
        )

    return CumulativeLoad(warehouse.table(HOSTS), events, advance)


def build_host_activity_load(warehouse: Warehouse, events: DataFrame) -> CumulativeLoad:
    """Build the load for month-to-date arrays of hits and unique visitors per host."""

    def advance(
        previous: DataFrame | None, start_date: date, end_date: date, num_buckets: int
    ) -> DataFrame:
        scan_start = start_date.replace(day=1) if previous is None else start_date
        daily_metrics = compute_daily_metrics(
            filter_date_range(events, "event_time", scan_start, end_date)
        )
        return advance_metric_arrays(
            previous,
            daily_metrics,
            HOST_METRIC_ARRAY_SPEC,
            start_date,
            end_date,
            num_buckets,
        )

    return CumulativeLoad(warehouse.table(HOST_ACTIVITY), events, advance)


def build_daily_loads(
    warehouse: Warehouse, events: DataFrame, devices: DataFrame
) -> list[CumulativeLoad]:
    """Build the three daily loads, which are independent of each other."""
    return [
        build_user_devices_load(warehouse, events, devices),
        build_hosts_load(warehouse, events),
        build_host_activity_load(warehouse, events),
    ]


def catch_up(
    warehouse: Warehouse,
    events: DataFrame,
    devices: DataFrame,
    start_date: date,
    end_date: date,
    days_per_load: int = DAYS_PER_WEEK,
) -> None:
    """Backfill all three tables over a date range, skipping completed snapshots."""
    run_concurrently(
        warehouse.spark,
        lambda load: load.catch_up(start_date, end_date, days_per_load),
        build_daily_loads(warehouse, events, devices),
    )
