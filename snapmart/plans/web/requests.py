"""Derive requests, hits, sessions and late-arrival metrics from the raw event log.

The log contains duplicate rows and retries, and sometimes records one request under two hosts. A
request is therefore identified by user, device and event time, regardless of its other columns.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.calendar import seconds_between
from snapmart.operators.activity import DAY
from snapmart.operators.sessions import EVENTS, sessionise

USER_DEVICE_KEY = ("user_id", "device_id")
# event_time goes first: it is nearly unique and mostly ordered, which makes the key cheap to sort.
REQUEST_KEY = ("event_time", *USER_DEVICE_KEY)
SESSION_GAP = timedelta(minutes=30)

_DELAY_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def hits(events: DataFrame) -> DataFrame:
    """Deduplicate requests with a non-null user and host, keeping the minimum host on conflict."""
    attributed = events.filter(F.isnotnull("user_id") & F.isnotnull("host"))
    return attributed.groupBy(*REQUEST_KEY).agg(F.min("host").alias("host"))


def build_device_sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Build the session fact table, with one row per user, device and session."""
    sessions = sessionise(events, USER_DEVICE_KEY, "event_time", gap, label="host")
    return sessions.withColumnsRenamed(
        {EVENTS: "requests", "labels": "hosts", "first_label": "entry_host"}
    )


def days_late() -> Column:
    """Return the calendar days from event to arrival, clamped at 0 to allow for clock skew."""
    return F.greatest(F.datediff("received_at", "event_time"), F.lit(0))


def compute_lateness_by_day(events: DataFrame) -> DataFrame:
    """Count the late requests and user-device pairs that a midnight load misses each day.

    A pair is missed when all of its requests for the day are late.
    """
    requests = (
        events.groupBy(*REQUEST_KEY)
        .agg(F.count("*").alias("row_count"), F.min(days_late()).alias("days_late"))
        .withColumn(DAY, F.to_date("event_time"))
    )
    pair_stats = requests.groupBy(DAY, *USER_DEVICE_KEY).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("requests"),
        F.count_if(F.col("days_late") > 0).alias("late_requests"),
        F.max("days_late").alias("max_days_late"),
    )
    has_user_and_device = F.isnotnull("user_id") & F.isnotnull("device_id")
    all_late = F.col("late_requests") == F.col("requests")
    return pair_stats.groupBy(DAY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "requests", "late_requests")
        ),
        F.max("max_days_late").alias("max_days_late"),
        F.count_if(has_user_and_device & all_late).alias("missed_pairs"),
    )


def estimate_arrival_delays(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate daily delay percentiles in seconds, with relative rank error ``1 / accuracy``."""
    delay = seconds_between("event_time", "received_at")
    percentiles = F.percentile_approx(delay, list(_DELAY_QUANTILES.values()), accuracy)
    return events.groupBy(F.to_date("event_time").alias(DAY)).agg(
        F.count("*").alias("row_count"),
        *(
            percentiles[index].alias(name)
            for index, name in enumerate(_DELAY_QUANTILES)
        ),
    )
