"""Calendar arithmetic on DATE and TIMESTAMP_NTZ values, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

Period = int | date
"""A snapshot period: either an integer, such as a year, or a date."""

DAYS_PER_WEEK = 7
MONTH_DAYS = 31
"""Length in days of the trailing window used to measure monthly activity."""


def shift_period(period: Period, offset: int) -> Period:
    """Shift a period forward by ``offset`` periods, or backward if ``offset`` is negative."""
    return period + (timedelta(days=offset) if isinstance(period, date) else offset)


def periods_between(first: Period, last: Period) -> list[Period]:
    """Return all periods from ``first`` to ``last``, inclusive."""
    if last < first:
        raise ValueError(f"The range from {first} to {last} runs backwards")
    max_offset = (last - first).days if isinstance(first, date) else last - first
    return [shift_period(first, offset) for offset in range(max_offset + 1)]


def explode_period_range(first: Period, last: Period) -> Column:
    """Explode each row into one row per period from ``first`` to ``last``, inclusive."""
    periods = periods_between(first, last)
    return (
        F.lit(first)
        if len(periods) == 1
        else F.explode(F.sequence(F.lit(first), F.lit(last)))
    )


def explode_periods(periods: Sequence[Period]) -> Column:
    """Explode each row into one row per period in ``periods``."""
    return F.explode(F.lit(list(periods)))


def day_start(day: date) -> Column:
    """Return midnight at the start of ``day`` as a TIMESTAMP_NTZ."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def hour_start(time_col: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would apply the session time zone."""
    return F.to_date(time_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time_col)
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the elapsed time between two timestamps in fractional seconds."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18,6)").cast("double")


def time_slot(time_col: str, duration: timedelta) -> Column:
    """Return a timestamp's tumbling window index, with ``duration`` floored to whole seconds."""
    seconds = (F.col(time_col) - day_start(date.min)).cast("long")
    return F.call_function("div", seconds, F.lit(duration // timedelta(seconds=1)))
