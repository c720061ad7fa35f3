"""Entry points for the web jobs and reports, each run on the input tables in ``data_dir``.

Jobs that write tables use a new scratch warehouse and load their upstream tables first.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.calendar import shift_period
from snapmart.operators.activity import (
    SNAPSHOT_DAY,
    daily_activity,
    datelists_as_of,
    filter_date_range,
    with_added_dates,
)
from snapmart.operators.dedup import deduplicate_with_counts
from snapmart.operators.metric_arrays import arrays_since_first_activity
from snapmart.operators.profile import find_heavy_hitters
from snapmart.plans.cumulative import CumulativeLoad
from snapmart.plans.web import (
    audiences,
    churn,
    daily_loads,
    devices,
    event_log,
    forecast,
    hosts,
    repairs,
    requests,
    segments,
    users,
)
from snapmart.sources.inputs import read_input
from snapmart.sources.warehouse import Warehouse

MONTH_START = date(2023, 1, 1)
MONTH_END = date(2023, 1, 31)


def web_events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically deduplicate events to one row per request, with its occurrence count."""
    return deduplicate_with_counts(_events(spark, data_dir), requests.REQUEST_KEY)


def events_with_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every event with its device's browser."""
    return devices.with_browser(
        _events(spark, data_dir), _read_devices(spark, data_dir)
    )


def device_browser_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices mapped to multiple browsers and count the affected users."""
    return devices.find_browser_conflicts(
        _read_devices(spark, data_dir), _events(spark, data_dir)
    )


def daily_device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active days for each user and device."""
    return daily_activity(_events(spark, data_dir), devices.DEVICE_DATELIST_SPEC)


def device_datelist_as_of(
    spark: SparkSession, data_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Rebuild the user-device date lists as of ``day``, without using a previous snapshot."""
    return datelists_as_of(_events(spark, data_dir), devices.DEVICE_DATELIST_SPEC, day)


def web_events_ingest(
    spark: SparkSession, data_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Ingest events received through ``day``, then the rest, replay ``day`` and return the log."""
    warehouse = Warehouse.scratch(spark)
    events = _events(spark, data_dir)
    for first, last in [(date.min, day), (shift_period(day, 1), date.max), (day, day)]:
        event_log.ingest(warehouse, events, first, last)
    return warehouse.table(event_log.EVENT_LOG).read()


def activity_refresh_run(
    spark: SparkSession, data_dir: str, first: date = date(2023, 1, 30)
) -> DataFrame:
    """Refresh incrementally through ``first``, the next day and the last arrival date.

    Returns the device date lists with the number of dates added since each was first written.
    """
    warehouse = Warehouse.scratch(spark)
    events = _events(spark, data_dir)
    table = warehouse.table(daily_loads.USER_DEVICES)
    initial_snapshots = []
    last = _get_max_date(events, "received_at", at_least=shift_period(first, 1))
    for through in sorted({first, shift_period(first, 1), last}):
        existing_partitions = set(table.partitions())
        repairs.refresh_activity_tables(
            warehouse, events, _read_devices(spark, data_dir), first, through
        )
        initial_snapshots.append(
            table.read(set(table.partitions()) - existing_partitions)
        )
    *earlier, latest = initial_snapshots
    before = reduce(DataFrame.union, earlier)
    repaired = with_added_dates(
        table.read(existing_partitions), before, devices.DEVICE_DATELIST_SPEC
    )
    # The latest snapshots were written by the final run, so no dates have been added to them.
    return repaired.unionByName(latest.withColumn("added_dates", F.lit(0)))


def user_devices_daily_load(
    spark: SparkSession, data_dir: str, day: date = MONTH_START
) -> DataFrame:
    """Incrementally load one day into the user-device date lists and return the new snapshot."""
    warehouse, log = _create_warehouse_with_log(spark, data_dir, date.min, day)
    return _advance_snapshot_to(
        day,
        daily_loads.build_user_devices_load(
            warehouse, log, _read_devices(spark, data_dir)
        ),
    )


def hosts_daily_load(
    spark: SparkSession, data_dir: str, day: date = MONTH_START
) -> DataFrame:
    """Incrementally load one day into the host date lists and return the new snapshot."""
    return _advance_snapshot_to(
        day,
        daily_loads.build_hosts_load(
            *_create_warehouse_with_log(spark, data_dir, date.min, day)
        ),
    )


def host_activity_daily_load(
    spark: SparkSession, data_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Append one day to the monthly host metric arrays and return the new snapshot."""
    warehouse, log = _create_warehouse_with_log(
        spark, data_dir, shift_period(day, -1).replace(day=1), day
    )
    loader = daily_loads.build_host_activity_load(warehouse, log)
    return _advance_snapshot_to(day, loader)


def host_datelist_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = MONTH_START,
    last: date = MONTH_END,
) -> DataFrame:
    """Backfill host snapshots in one job, reload the last day and return all snapshots."""
    loader = daily_loads.build_hosts_load(
        *_create_warehouse_with_log(spark, data_dir, date.min, last)
    )
    loader.load(first, last)
    loader.load(last)
    return loader.table.read()


def late_event_repair(
    spark: SparkSession, data_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Load the user-device date lists from on-time events, then merge in late-arriving events."""
    warehouse = Warehouse.scratch(spark)
    events = _events(spark, data_dir)
    is_late = requests.days_late() > 0
    device_lookup = _read_devices(spark, data_dir)
    loader = daily_loads.build_user_devices_load(
        warehouse, events.filter(~is_late), device_lookup
    )
    before = loader.load(day)
    repairs.repair_user_devices(warehouse, events.filter(is_late), device_lookup)
    repaired = with_added_dates(
        loader.table.read(), before, devices.DEVICE_DATELIST_SPEC
    )
    return repaired.drop("browser_type", SNAPSHOT_DAY)


def host_datelist_repair(
    spark: SparkSession, data_dir: str, first: date = MONTH_START
) -> DataFrame:
    """Load daily host date lists from on-time events, then merge in late-arriving events."""
    warehouse = Warehouse.scratch(spark)
    events = _events(spark, data_dir)
    is_late = requests.days_late() > 0
    loader = daily_loads.build_hosts_load(warehouse, events.filter(~is_late))
    before = loader.load(first, _get_max_date(events, "event_time", at_least=first))
    repairs.repair_hosts(warehouse, events.filter(is_late))
    repaired = with_added_dates(loader.table.read(), before, hosts.HOST_DATELIST_SPEC)
    return repaired.filter(F.col(SNAPSHOT_DAY) <= hosts.get_latest_event_date(events))


def host_activity_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily host metric arrays from on-time events, then recompute days with late events."""
    warehouse, log = _create_warehouse_with_log(spark, data_dir, date.min, date.max)
    is_late = requests.days_late() > 0
    loader = daily_loads.build_host_activity_load(warehouse, log.filter(~is_late))
    if days := warehouse.table(event_log.EVENT_LOG).partitions():
        loader.load(days[0], days[-1])
    before = loader.table.read()
    repairs.repair_host_activity(
        warehouse, log, repairs.get_event_dates(log.filter(is_late))
    )
    return hosts.with_added_hits(loader.table.read(), before)


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and active user-device pairs that a midnight load misses each day."""
    return requests.compute_lateness_by_day(_events(spark, data_dir))


def device_activity_bitmask(
    spark: SparkSession, data_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Encode each user-device pair's last 31 days as a 32-bit mask and flag any activity."""
    return devices.encode_activity_bitmasks(
        device_datelist_as_of(spark, data_dir, day), day
    )


def device_activity_bitmask_compat(
    spark: SparkSession, data_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Build the legacy bitmask for reconciliation. It excludes the as-of date."""
    snapshot = device_datelist_as_of(spark, data_dir, day)
    return devices.encode_activity_bitmasks(snapshot, day, include_day=False)


def active_devices_by_day(
    spark: SparkSession,
    data_dir: str,
    first: date = MONTH_START,
    last: date = MONTH_END,
) -> DataFrame:
    """Count active and known user-device pairs per day from the date lists as of ``last``."""
    return devices.count_user_devices_by_day(
        device_datelist_as_of(spark, data_dir, last), first, last
    )


def browser_engagement(
    spark: SparkSession, data_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Summarise users' active days in the month by browser."""
    snapshot = device_datelist_as_of(spark, data_dir, day)
    return devices.compute_engagement_by_browser(
        snapshot, _read_devices(spark, data_dir), day
    )


def host_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits and unique visitors per host and day."""
    return hosts.compute_daily_metrics(_events(spark, data_dir))


def host_month_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the final hit and visitor arrays for each host and month from the events."""
    return hosts.monthly_arrays(_events(spark, data_dir))


def host_activity_compat(
    spark: SparkSession, data_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Build legacy arrays for reconciliation. They start at a host's first hit and never reset."""
    return arrays_since_first_activity(
        host_daily_metrics(spark, data_dir), hosts.HOST_METRIC_ARRAY_SPEC, day
    )


def host_weekly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's weekly traffic and growth from its monthly arrays."""
    return hosts.compute_weekly_traffic(host_month_arrays(spark, data_dir))


def host_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a host's traffic spiked relative to the prior week or dropped to zero."""
    return hosts.detect_traffic_anomalies(_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts per host."""
    return hosts.count_rolling_active_users(_events(spark, data_dir))


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users per day."""
    return users.compute_growth_accounting(_load_user_datelists(spark, data_dir))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute week-by-week retention for each weekly cohort of new users."""
    return users.compute_cohort_retention(_load_user_datelists(spark, data_dir))


def user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's longest activity streak and longest inactivity gap."""
    return users.compute_activity_streaks(_load_user_datelists(spark, data_dir))


def user_host_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's main host."""
    return users.build_main_host_history(_events(spark, data_dir))


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise events by user and device, returning one row per session."""
    return requests.build_device_sessions(_events(spark, data_dir))


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users that are transitively linked by shared devices."""
    return users.resolve_identity_groups(_events(spark, data_dir))


def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per day, to decide how long daily loads should wait."""
    return requests.estimate_arrival_delays(_events(spark, data_dir))


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the user, device and host keys that are frequent enough to cause data skew."""
    hot_keys = find_heavy_hitters(
        _events(spark, data_dir), ["user_id", "device_id", "host"], share
    )
    return hot_keys.withColumnRenamed("row_count", "rows_estimate")


def approx_host_monthly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily visitor sketches per host and estimate monthly visitors from them."""
    summaries = audiences.write_daily_summaries(
        Warehouse.scratch(spark), _events(spark, data_dir)
    )
    return audiences.estimate_monthly_visitors(summaries)


def approx_host_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise audience overlap of the top 20 hosts."""
    return audiences.estimate_audience_overlap(_events(spark, data_dir))


def device_churn_model(
    spark: SparkSession, data_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Return next week's churn probability and outcome per monthly active user-device pair."""
    return churn.backtest_churn(_events(spark, data_dir), day)


def host_hits_forecast(
    spark: SparkSession, data_dir: str, day: date = MONTH_END
) -> DataFrame:
    """Return forecast and actual hits per host for the seven days after ``day``."""
    return forecast.backtest_hits(host_daily_metrics(spark, data_dir), day)


def user_activity_segments(
    spark: SparkSession,
    data_dir: str,
    first: date = MONTH_START,
    last: date = MONTH_END,
) -> DataFrame:
    """Cluster users into five segments by their activity rate on each day of the week."""
    return segments.segment_users(_load_user_datelists(spark, data_dir), first, last)


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "web_events")


def _read_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "devices")


def _create_warehouse_with_log(
    spark: SparkSession, data_dir: str, first: date, last: date
) -> tuple[Warehouse, DataFrame]:
    """Create a scratch warehouse and initialise its event log for the given date range."""
    warehouse = Warehouse.scratch(spark)
    events = _events(spark, data_dir)
    return warehouse, event_log.initialise_event_log(
        warehouse, filter_date_range(events, "event_time", first, last)
    )


def _get_max_date(events: DataFrame, time: str, at_least: date) -> date:
    return max(events.agg(F.to_date(F.max(time))).first()[0] or at_least, at_least)


def _load_user_datelists(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.build_user_datelists(_events(spark, data_dir))


def _advance_snapshot_to(day: date, loader: CumulativeLoad) -> DataFrame:
    loader.load(shift_period(day, -1))
    return loader.load(day)
