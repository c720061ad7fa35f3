"""Cross-device reports on signed-in users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.calendar import DAYS_PER_WEEK, week_start
from snapmart.functions.datelists import find_streaks, with_adjacent_dates
from snapmart.operators.activity import DAY, DatelistSpec, collect_datelists
from snapmart.operators.dedup import deduplicate
from snapmart.operators.graph import find_connected_components
from snapmart.operators.history import HistorySpec, collapse_runs
from snapmart.operators.joins import lookup_join
from snapmart.operators.series import fill_with_zeros
from snapmart.plans.web.requests import USER_DEVICE_KEY
from snapmart.sources.scratch import materialise

USER_DATELIST_SPEC = DatelistSpec(keys=("user_id",), time="event_time", dates="dates")
MAIN_HOST_HISTORY_SPEC = HistorySpec(keys=("user_id",), period=DAY, tracked=("host",))


def build_user_datelists(events: DataFrame) -> DataFrame:
    """Collect each user's active ``dates`` in descending order."""
    return collect_datelists(events, USER_DATELIST_SPEC)


def compute_growth_accounting(datelists: DataFrame) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users per day.

    Only active days are aggregated. Churned and stale counts are derived from previous days'
    totals, which avoids a cross join of users and dates.
    """
    days_since_active = F.datediff("day", "before")
    daily_counts = (
        datelists.select(F.inline(with_adjacent_dates("dates")))
        .groupBy(F.col("day").alias(DAY))
        .agg(
            F.count_if(days_since_active.isNull()).alias("new_users"),
            F.count_if(days_since_active == 1).alias("retained"),
            F.count_if(days_since_active > 1).alias("resurrected"),
        )
    )
    # The data is aggregated to one row per day, so these unpartitioned windows are cheap.
    day_window = Window.orderBy(DAY)
    active_users = F.col("new_users") + F.col("retained") + F.col("resurrected")
    return (
        fill_with_zeros(daily_counts, [], DAY)
        .withColumn(
            "churned",
            F.lag(active_users, default=0).over(day_window) - F.col("retained"),
        )
        .withColumn(
            "stale",
            F.sum("new_users").over(day_window) - active_users - F.col("churned"),
        )
    )


def compute_cohort_retention(datelists: DataFrame) -> DataFrame:
    """Compute retention for each weekly cohort of new users, from its first week onwards."""
    user_weeks = datelists.select(
        week_start(F.element_at("dates", -1)).alias("cohort_week"),
        F.explode(F.array_distinct(F.transform("dates", week_start))).alias("week"),
    )
    weekly_counts = user_weeks.groupBy(
        "cohort_week", _weeks_since_cohort("week").alias("week_number")
    ).agg(F.count("*").alias("active_users"))
    # The data is aggregated to one row per cohort and week, so these windows are cheap.
    week = F.date_add("cohort_week", F.col("week_number") * DAYS_PER_WEEK)
    last_week = _weeks_since_cohort(F.max(week).over(Window.partitionBy()))
    cohort_size = F.first("active_users").over(
        Window.partitionBy("cohort_week").orderBy("week_number")
    )
    return fill_with_zeros(
        weekly_counts, ["cohort_week"], "week_number", last_week
    ).select(
        "cohort_week",
        "week_number",
        cohort_size.alias("cohort_size"),
        "active_users",
        (F.col("active_users") / cohort_size).alias("retention"),
    )


def compute_activity_streaks(datelists: DataFrame) -> DataFrame:
    """Compute each user's longest activity streak (earliest on ties) and longest inactivity gap."""
    streaks = F.col("runs")
    longest = F.array_min(
        F.transform(
            streaks,
            lambda streak: F.struct(
                F.datediff(streak["first"], streak["last"]), streak.alias("run")
            ),
        )
    )["run"]
    gaps = F.transform(
        streaks,
        lambda streak, index: F.datediff(
            streak["first"], F.get(streaks, index + 1)["last"]
        )
        - 1,
    )
    return datelists.withColumn("runs", find_streaks("dates")).select(
        "user_id",
        F.size("dates").alias("active_days"),
        F.size(streaks).alias("streaks"),
        (F.datediff(longest["last"], longest["first"]) + 1).alias("longest_streak"),
        longest["first"].alias("longest_start"),
        F.coalesce(F.array_max(gaps), F.lit(0)).alias("longest_gap"),
    )


def build_main_host_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's most requested host per day.

    A null host is treated like any other host value.
    """
    host_counts = (
        events.filter(F.isnotnull("user_id"))
        .groupBy("user_id", F.to_date("event_time").alias(DAY), "host")
        .agg(F.count_distinct("event_time").alias("requests"))
    )
    main_hosts = deduplicate(host_counts, ["user_id", DAY], prefer=[F.desc("requests")])
    return collapse_runs(main_hosts, MAIN_HOST_HISTORY_SPEC).withColumnRenamed(
        "periods", "active_days"
    )


def resolve_identity_groups(events: DataFrame) -> DataFrame:
    """Group users linked by shared devices, using the minimum user ID as the group ID."""
    user_devices = materialise(
        events.filter(F.isnotnull("user_id")).select(*USER_DEVICE_KEY).distinct()
    )
    components = find_connected_components(
        user_devices.dropna(), "user_id", "device_id"
    )
    labelled = lookup_join(user_devices, components, ["user_id"]).withColumn(
        "component", F.coalesce("component", "user_id")
    )
    groups = labelled.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count_distinct("user_id").alias("group_users"),
        F.count_distinct("device_id").alias("group_devices"),
    )
    users = labelled.select("user_id", "component").distinct()
    return lookup_join(users, groups, ["component"]).drop("component")


def _weeks_since_cohort(week: Column | str) -> Column:
    return (F.datediff(week, "cohort_week") / DAYS_PER_WEEK).cast("int")
