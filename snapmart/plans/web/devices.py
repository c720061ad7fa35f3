"""Device browser lookup and reports on user-device activity date lists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.functions.calendar import (
    MONTH_DAYS,
    DAYS_PER_WEEK,
    explode_period_range,
    shift_period,
)
from snapmart.functions.datelists import (
    activity_mask,
    any_day_active,
    dates_between,
    format_mask,
)
from snapmart.operators.activity import DAY, DatelistSpec, Labeller
from snapmart.operators.joins import fits_broadcast, lookup_join
from snapmart.plans.web.requests import USER_DEVICE_KEY
from snapmart.sources.scratch import materialise

DEVICE_DATELIST_SPEC = DatelistSpec(
    keys=USER_DEVICE_KEY, time="event_time", dates="device_activity_datelist"
)


def with_browser(
    df: DataFrame, devices: DataFrame, measure_on: DataFrame | None = None
) -> DataFrame:
    """Add ``browser_type`` and ``device_known`` without adding or dropping rows.

    If a device has several rows with different browsers, the minimum ``browser_type`` is used.
    """
    return lookup_join(
        df, _build_browser_lookup(devices), ["device_id"], measure_on=measure_on
    ).select(*df.columns, "browser_type", F.isnotnull("_listed").alias("device_known"))


def make_browser_labeller(devices: DataFrame) -> Labeller:
    """Return a labeller that enriches date lists using :func:`with_browser`."""

    def add_browser_columns(
        df: DataFrame, stored_snapshot: DataFrame | None
    ) -> DataFrame:
        if stored_snapshot is None and not fits_broadcast(
            _build_browser_lookup(devices)
        ):
            # Materialise so that hot key detection does not need an extra scan of all events.
            df = materialise(df)
        return with_browser(df, devices, measure_on=stored_snapshot)

    return add_browser_columns


def find_browser_conflicts(devices: DataFrame, events: DataFrame) -> DataFrame:
    """Return devices with multiple browsers (counting null) and their affected user counts."""
    conflicts = materialise(
        devices.filter(F.isnotnull("device_id"))
        .select("device_id", "browser_type")
        .distinct()
        .groupBy("device_id")
        .agg(
            F.count("*").alias("value_count"),
            F.sort_array(F.collect_list("browser_type")).alias("browser_types"),
        )
        .filter(F.col("value_count") > 1)
    )
    # Pre-filter only by broadcast: a shuffle join moves every event, the count only distinct pairs.
    if fits_broadcast(conflicts):
        events = events.join(F.broadcast(conflicts), "device_id", "left_semi")
    user_counts = events.groupBy("device_id").agg(
        F.count_distinct("user_id").alias("affected_users")
    )
    return conflicts.join(user_counts, "device_id", "left").fillna(
        0, ["affected_users"]
    )


def encode_activity_bitmasks(
    snapshot: DataFrame,
    as_of_date: date,
    window_days: int = MONTH_DAYS,
    include_day: bool = True,
) -> DataFrame:
    """Encode each pair's last ``window_days`` days in 32 bits, latest leftmost, without a shuffle.

    ``include_day=False`` gives the legacy encoding, which is shifted left by one bit. This drops
    ``as_of_date`` from the mask, so a pair active only on that date counts as inactive.
    """
    mask_end, mask_days = (
        (as_of_date, window_days)
        if include_day
        else (shift_period(as_of_date, -1), window_days - 1)
    )
    mask = activity_mask(DEVICE_DATELIST_SPEC.dates, F.lit(mask_end), mask_days)
    return snapshot.select(*USER_DEVICE_KEY, mask.alias("activity_mask")).withColumns(
        {
            "activity_bits": format_mask("activity_mask"),
            "is_monthly_active": any_day_active("activity_mask"),
        }
    )


def count_user_devices_by_day(
    snapshot: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count active and cumulative user-device pairs for each day in a date range."""
    dates_col = DEVICE_DATELIST_SPEC.dates
    active = F.transform(
        dates_between(dates_col, start_date, end_date),
        lambda day: _daily_counts_struct(day, 1, 0),
    )
    first_seen = _daily_counts_struct(
        F.greatest(F.element_at(dates_col, -1), F.lit(start_date)), 0, 1
    )
    increments = snapshot.select(F.inline(F.array_append(active, first_seen)))
    date_spine = snapshot.sparkSession.range(1).select(
        explode_period_range(start_date, end_date), F.lit(0), F.lit(0)
    )
    daily_counts = (
        increments.union(date_spine)
        .filter(F.col(DAY) <= end_date)
        .groupBy(DAY)
        .agg(F.sum("active").alias("active_pairs"), F.sum("new").alias("new"))
    )
    # Only one row per day remains, so the unpartitioned window is cheap.
    known_pairs = F.sum("new").over(Window.orderBy(DAY))
    return daily_counts.select(DAY, "active_pairs", known_pairs.alias("known_pairs"))


def compute_engagement_by_browser(
    snapshot: DataFrame, devices: DataFrame, as_of_date: date
) -> DataFrame:
    """Count users by browser and number of month-to-date active days.

    The masks of a user's devices with the same browser are merged with a bitwise OR.
    """
    dates_col = DEVICE_DATELIST_SPEC.dates
    mask_end = F.lit(as_of_date)
    masks = snapshot.select(
        *USER_DEVICE_KEY,
        activity_mask(dates_col, mask_end, as_of_date.day).alias("month"),
        activity_mask(dates_col, mask_end, DAYS_PER_WEEK).alias("week"),
    )
    return (
        with_browser(masks, devices)
        .groupBy("user_id", "browser_type")
        .agg(F.bit_or("month").alias("month"), F.bit_or("week").alias("week"))
        .groupBy("browser_type", F.bit_count("month").alias("active_days"))
        .agg(
            F.count("*").alias("users"),
            F.count_if(any_day_active("week")).alias("weekly_active_users"),
        )
    )


def _build_browser_lookup(devices: DataFrame) -> DataFrame:
    return (
        devices.filter(F.isnotnull("device_id"))
        .groupBy("device_id")
        .agg(F.min("browser_type").alias("browser_type"), F.lit(True).alias("_listed"))
    )


def _daily_counts_struct(day: Column, active_count: int, new_count: int) -> Column:
    return F.struct(
        day.alias(DAY),
        F.lit(active_count).alias("active"),
        F.lit(new_count).alias("new"),
    )
