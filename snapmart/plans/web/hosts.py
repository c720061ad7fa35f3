"""Host traffic: daily metrics, monthly metric arrays and the reports built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapmart.functions.calendar import MONTH_DAYS, DAYS_PER_WEEK, week_start
from snapmart.operators.activity import (
    DAY,
    SNAPSHOT_DAY,
    DatelistSpec,
    collect_datelists,
    rolling_distinct_counts,
)
from snapmart.operators.metric_arrays import (
    MetricArraySpec,
    build_monthly_arrays,
    explode_metric_arrays,
)
from snapmart.plans.web.requests import hits

HOST_DATELIST_SPEC = DatelistSpec(
    keys=("host",), time="event_time", dates="host_activity_datelist"
)

HOST_METRIC_ARRAY_SPEC = MetricArraySpec(
    keys=("host",),
    arrays={"hits": "hit_array", "unique_visitors": "unique_visitors_array"},
)


def compute_daily_metrics(events: DataFrame) -> DataFrame:
    """Count hits and exact unique visitors per host and day."""
    return (
        hits(events)
        .groupBy("host", F.to_date("event_time").alias(DAY))
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct("user_id").alias("unique_visitors"),
        )
    )


def monthly_arrays(events: DataFrame) -> DataFrame:
    """Build final metric arrays per host and month, up to the latest event date."""
    return build_monthly_arrays(
        compute_daily_metrics(events),
        HOST_METRIC_ARRAY_SPEC,
        get_latest_event_date(events),
    )


def with_added_hits(snapshots: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add ``added_hits``, each row's net change in hits from an earlier version of its snapshot."""
    join_keys = [SNAPSHOT_DAY, "host"]
    total_hits = F.aggregate("hit_array", F.lit(0).cast("long"), lambda acc, x: acc + x)
    joined = snapshots.join(
        baseline.select(*join_keys, total_hits.alias("_before")), join_keys, "left"
    )
    return joined.select(
        *snapshots.columns, (total_hits - F.zeroifnull("_before")).alias("added_hits")
    )


def compute_weekly_traffic(arrays: DataFrame) -> DataFrame:
    """Compute traffic and growth per host and calendar week from one array row per host-month."""
    peak_sort_key = F.struct(-F.col("hits"), DAY)
    weekly_metrics = (
        explode_metric_arrays(arrays, HOST_METRIC_ARRAY_SPEC)
        .filter(F.col("hits") > 0)
        .groupBy("host", week_start(DAY).alias("week_start"))
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("unique_visitors").alias("visitor_days"),
            F.min(peak_sort_key)[DAY].alias("peak_date"),
        )
    )
    week_over_week = weekly_metrics.withColumn(
        "previous_hits", _sum_prior_week_hits("week_start")
    )
    return week_over_week.withColumn("growth", F.try_divide("hits", "previous_hits"))


def detect_traffic_anomalies(
    events: DataFrame, min_hits: int = 20, spike_factor: int = 3
) -> DataFrame:
    """Detect daily traffic spikes and outages for hosts with at least a week of history.

    A spike has at least ``min_hits`` hits and exceeds ``spike_factor`` times the prior week's daily
    mean. An outage is a day with no hits after seven consecutive active days.
    """
    host_window = Window.partitionBy("host").orderBy(DAY)
    day, next_day = F.col(DAY), F.date_add(DAY, 1)
    active_row = F.struct(day, "hits")
    # Only the first inactive day of a gap can be an outage, so the rest are not zero-filled.
    gap_row = F.struct(next_day.alias(DAY), F.lit(0).cast("long").alias("hits"))
    is_next_day_active = F.lead(DAY).over(host_window) == next_day
    daily_metrics = (
        compute_daily_metrics(events)
        .withColumn(
            "_days",
            F.when(is_next_day_active, F.array(active_row)).otherwise(
                F.array(active_row, gap_row)
            ),
        )
        .select("host", F.inline("_days"))
        .withColumns(
            {
                "prior_hits": _sum_prior_week_hits(DAY),
                "prior_days": F.count_if(F.col("hits") > 0).over(
                    _prior_week_window(DAY)
                ),
                "age": F.datediff(day, F.min(DAY).over(host_window)),
            }
        )
    )
    hit_count = F.col("hits")
    is_spike = (hit_count >= min_hits) & (
        DAYS_PER_WEEK * hit_count > spike_factor * F.col("prior_hits")
    )
    is_outage = (hit_count == 0) & (F.col("prior_days") == DAYS_PER_WEEK)
    last_hit_day = get_latest_event_date(events.dropna(subset=["user_id", "host"]))
    return (
        daily_metrics.filter(
            (F.col("age") >= DAYS_PER_WEEK)
            & (day <= last_hit_day)
            & (is_spike | is_outage)
        )
        .withColumn("kind", F.when(is_spike, "spike").otherwise("outage"))
        .select("host", DAY, "kind", "hits", "prior_hits")
    )


def count_rolling_active_users(events: DataFrame) -> DataFrame:
    """Count exact daily, weekly and monthly active users per host on each day it had users."""
    visit_spec = DatelistSpec(
        keys=("host", "user_id"), time="event_time", dates="dates"
    )
    windows = {
        "daily_users": 1,
        "weekly_users": DAYS_PER_WEEK,
        "monthly_users": MONTH_DAYS,
    }
    return rolling_distinct_counts(
        collect_datelists(events, visit_spec), ["host"], visit_spec.dates, windows
    )


def get_latest_event_date(events: DataFrame) -> Column:
    """Return the latest event date as a scalar subquery."""
    return events.agg(F.to_date(F.max("event_time"))).scalar()


def _prior_week_window(date_col: str) -> WindowSpec:
    return (
        Window.partitionBy("host")
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )


def _sum_prior_week_hits(date_col: str) -> Column:
    return F.coalesce(F.sum("hits").over(_prior_week_window(date_col)), F.lit(0))
