"""Streaming jobs over the web request log."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.calendar import hour_start, shift_period
from snapmart.functions.datelists import collect_dates
from snapmart.operators.activity import DAY
from snapmart.operators.sessions import END, EVENTS, extend_sessions
from snapmart.plans.web.devices import DEVICE_DATELIST_SPEC, with_browser
from snapmart.plans.web.requests import USER_DEVICE_KEY, REQUEST_KEY, SESSION_GAP, hits
from snapmart.sources.inputs import SCHEMAS
from snapmart.sources.tables import Table, TableSpec
from snapmart.sources.warehouse import Warehouse
from snapmart.streaming.jobs import StreamJob
from snapmart.streaming.sinks import (
    DEFAULT_DAILY_PARTS,
    DEFAULT_PARTS,
    DailyHashPartitioning,
    EventLedger,
    UpsertTable,
    update_running_totals,
    append_batch,
    appended,
    union_with_prior_rows,
)

MAX_EVENT_DELAY = timedelta(hours=24)

_REQUEST_COLUMNS = "user_id bigint, device_id bigint, event_time timestamp_ntz"


class RequestLog(StreamJob):
    """Stores each request exactly once, partitioned by event date."""

    name = "web_requests"
    inputs = ("web_events",)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.requests = _create_request_ledger(
            warehouse, self.name, SCHEMAS["web_events"]
        )

    def prepare(self, events_df: DataFrame) -> DataFrame:
        return events_df

    def store(self, batch_df: DataFrame, tag: str) -> None:
        self.requests.admit(batch_df, tag)

    def result(self) -> DataFrame:
        return self.requests.table.read().drop(DAY)


class DeviceDatelists(StreamJob):
    """Maintains the date list and the latest event time of every user and device."""

    name = "live_device_datelists"
    inputs = ("web_events",)

    def __init__(self, warehouse: Warehouse, parts: int = DEFAULT_PARTS) -> None:
        super().__init__(warehouse)
        schema = (
            "user_id bigint, device_id bigint, device_activity_datelist array<date>, "
            "last_seen timestamp_ntz"
        )
        self.datelists = UpsertTable(
            warehouse, self.name, schema, USER_DEVICE_KEY, parts
        )

    def prepare(self, events_df: DataFrame) -> DataFrame:
        return (
            events_df.dropna(subset=list(USER_DEVICE_KEY))
            .groupBy(*USER_DEVICE_KEY)
            .agg(
                collect_dates(F.to_date("event_time")).alias(
                    DEVICE_DATELIST_SPEC.dates
                ),
                F.max("event_time").alias("last_seen"),
            )
        )

    def store(self, batch_df: DataFrame, tag: str) -> None:
        self.datelists.upsert(batch_df, tag)

    def result(self) -> DataFrame:
        return self.datelists.read()


class HostDailyMetrics(StreamJob):
    """Maintains exact hits and unique visitors per host and day, no matter how late data arrives.

    A late duplicate whose host sorts first retracts a hit, and possibly a visitor, from another
    host. Each batch is therefore applied as signed deltas, first to the hits per host, day and
    user, then to the daily metrics. Counts are updated incrementally, and only the partitions
    containing the batch's days and users are read.
    """

    name = "live_host_daily_metrics"
    inputs = ("web_events",)

    def __init__(self, warehouse: Warehouse, parts: int = DEFAULT_DAILY_PARTS) -> None:
        super().__init__(warehouse)
        self.parts = DailyHashPartitioning("user_id", parts, DAY)
        visit_schema = f"host string, {DAY} date, user_id bigint, hits bigint"
        hit_schema = f"{_REQUEST_COLUMNS}, host string"
        self.hits = warehouse.table(self.parts.spec(f"{self.name}_hits", hit_schema))
        self.visits = warehouse.table(
            self.parts.spec(f"{self.name}_visits", visit_schema)
        )
        self.metrics = warehouse.table(
            _daily_partitioned_spec(
                self.name, "host string, hits bigint, unique_visitors bigint"
            )
        )

    def prepare(self, events_df: DataFrame) -> DataFrame:
        return events_df.select(*REQUEST_KEY, "host")

    def store(self, batch_df: DataFrame, tag: str) -> None:
        hits_df = hits(batch_df).withColumn(DAY, F.to_date("event_time"))
        with appended(self.hits, self.parts, hits_df, tag) as new_df:
            with appended(
                self.visits, self.parts, self._moved_hits(new_df, tag), tag
            ) as deltas_df:
                self._update_figures(deltas_df, tag)

    def _update_figures(self, deltas_df: DataFrame, tag: str) -> None:
        days = self.parts.days(self.visits.partitions(tag))
        metrics_df = (
            self.metrics.read(days)
            .unionByName(self._moved_figures(deltas_df, tag))
            .groupBy("host", DAY)
            .agg(*(F.sum(name).alias(name) for name in ("hits", "unique_visitors")))
            .filter(F.col("hits") > 0)
        )
        self.metrics.replace(metrics_df.hint("rebalance", DAY), days, tag)

    def _moved_hits(self, new_df: DataFrame, tag: str) -> DataFrame:
        """Return the batch's signed hit deltas per host, day and user."""
        new_df = new_df.select(*REQUEST_KEY, "host")
        may_exist = F.to_date("event_time").isin(self._revisited_days(self.hits, tag))
        prior_host = F.min(F.when(~F.col("is_new"), F.col("host")))
        current_host = F.min("host")
        changes_df = (
            union_with_prior_rows(new_df.filter(may_exist), self.hits, tag, REQUEST_KEY)
            .groupBy(*REQUEST_KEY)
            .agg(prior_host.alias("before"), current_host.alias("now"))
            .filter(~F.equal_null("before", "now"))
            .select(
                *REQUEST_KEY, F.expr("stack(2, now, 1, before, -1) AS (host, change)")
            )
            .filter(F.isnotnull("host"))
        )
        return (
            changes_df.unionByName(
                new_df.filter(~may_exist).withColumn("change", F.lit(1))
            )
            .groupBy("host", F.to_date("event_time").alias(DAY), "user_id")
            .agg(F.sum("change").alias("hits"))
            .filter(F.col("hits") != 0)
        )

    def _moved_figures(self, deltas_df: DataFrame, tag: str) -> DataFrame:
        """Return the batch's hit and unique visitor deltas for each visit (host, day and user)."""
        total_hits = F.sum("hits")
        hit_delta = F.sum(F.when(F.col("is_new"), F.col("hits")).otherwise(0))
        visitor_delta = (total_hits > 0).cast("long") - (total_hits > hit_delta).cast(
            "long"
        )
        visit_key = ["host", DAY, "user_id"]
        may_exist = F.col(DAY).isin(self._revisited_days(self.visits, tag))
        changes_df = (
            union_with_prior_rows(
                deltas_df.filter(may_exist), self.visits, tag, visit_key
            )
            .groupBy(*visit_key)
            .agg(hit_delta.alias("hits"), visitor_delta.alias("unique_visitors"))
        )
        first_visits_df = deltas_df.filter(~may_exist).withColumn(
            "unique_visitors", F.lit(1)
        )
        return changes_df.union(first_visits_df.select(*changes_df.columns)).drop(
            "user_id"
        )

    def _revisited_days(self, table: Table, tag: str) -> set[date]:
        """Return the days on which the batch shares a partition with prior rows.

        On any other day, all of the batch's rows are new.
        """
        return self.parts.days(
            set(table.partitions(tag)) & set(table.partitions_except(tag))
        )

    def result(self) -> DataFrame:
        return self.metrics.read().select("host", DAY, "hits", "unique_visitors")


class BrowserHourlyRequests(StreamJob):
    """Counts requests per browser and hour, and quarantines rows that arrive over a day late."""

    name = "live_browser_hourly_requests"
    inputs = ("web_events",)

    def __init__(self, warehouse: Warehouse, devices: DataFrame) -> None:
        super().__init__(warehouse)
        self.devices = devices
        self.requests = _create_request_ledger(
            warehouse, f"{self.name}_seen", _REQUEST_COLUMNS
        )
        self.set_aside = warehouse.table(
            TableSpec(f"{self.name}_set_aside", SCHEMAS["web_events"])
        )
        self.counts = warehouse.table(
            TableSpec(
                self.name,
                "hour_start timestamp_ntz, browser_type string, requests bigint",
            )
        )

    def prepare(self, events_df: DataFrame) -> DataFrame:
        return events_df

    def store(self, batch_df: DataFrame, tag: str) -> None:
        append_batch(self.set_aside, batch_df.filter(_is_too_late()), tag)
        new_df = self.requests.admit(
            batch_df.filter(~_is_too_late()).select(*REQUEST_KEY), tag
        )
        deltas_df = with_browser(new_df, self.devices).select(
            hour_start("event_time").alias("hour_start"),
            "browser_type",
            F.lit(1).alias("requests"),
        )
        update_running_totals(
            self.counts, deltas_df, ["hour_start", "browser_type"], tag
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class UserSessions(StreamJob):
    """Sessionizes each user's requests across devices, dropping rows that arrive over a day late.

    Sessions are partitioned by end date. A request can only affect sessions that end after or
    shortly before it, so a batch rewrites only the last few daily partitions.
    """

    name = "live_user_sessions"
    inputs = ("web_events",)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.requests = _create_request_ledger(
            warehouse, f"{self.name}_seen", _REQUEST_COLUMNS
        )
        schema = (
            "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
            "requests bigint"
        )
        self.sessions = warehouse.table(_daily_partitioned_spec(self.name, schema))

    def prepare(self, events_df: DataFrame) -> DataFrame:
        return events_df.filter(F.isnotnull("user_id") & ~_is_too_late()).select(
            *REQUEST_KEY
        )

    def store(self, batch_df: DataFrame, tag: str) -> None:
        new_df = self.requests.admit(batch_df, tag)
        batch_days = self.requests.table.partitions(tag)
        if not batch_days:
            return
        affected_days = [
            day
            for day in self.sessions.partitions()
            if day >= shift_period(batch_days[0], -1)
        ]
        existing_df = self.sessions.read(affected_days).withColumnRenamed(
            "requests", EVENTS
        )
        merged_df = (
            extend_sessions(existing_df, new_df, ["user_id"], "event_time", SESSION_GAP)
            .withColumnRenamed(EVENTS, "requests")
            .withColumn(DAY, F.to_date(END))
        )
        self.sessions.replace(
            merged_df.hint("rebalance", DAY), {*affected_days, *batch_days}, tag
        )

    def result(self) -> DataFrame:
        return self.sessions.read().drop(DAY)


def _is_too_late() -> Column:
    return F.col("received_at") - F.col("event_time") > F.lit(MAX_EVENT_DELAY)


def _daily_partitioned_spec(name: str, schema: str) -> TableSpec:
    return TableSpec(name, f"{schema}, {DAY} date", partition=DAY)


def _create_request_ledger(warehouse: Warehouse, name: str, schema: str) -> EventLedger:
    return EventLedger(
        warehouse.table(_daily_partitioned_spec(name, schema)),
        REQUEST_KEY,
        "event_time",
    )
