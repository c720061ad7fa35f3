"""Expressions over date lists: arrays of distinct active dates in descending order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK_BITS = 32


def sort_dates_desc(dates: Column) -> Column:
    """Sort an array of distinct dates in descending order."""
    return F.sort_array(dates, asc=False)


def collect_dates(day: Column | str) -> Column:
    """Aggregate a group's dates into a date list, bounded at one entry per calendar day."""
    return sort_dates_desc(F.collect_set(day))


def union_dates(left: Column | str, right: Column | str) -> Column:
    """Return the union of two date lists, treating null as empty."""
    return sort_dates_desc(
        F.array_union(F.coalesce(left, F.array()), F.coalesce(right, F.array()))
    )


def dates_between(
    dates: Column | str, first: Column | date, last: Column | date
) -> Column:
    """Filter a date list to the range from ``first`` to ``last``, inclusive."""
    return F.filter(dates, lambda day: day.between(first, last))


def with_adjacent_dates(dates: str) -> Column:
    """Map each date to a struct of ``day`` and the active dates ``before`` and ``after``, if any."""
    return F.transform(
        dates,
        lambda day, index: F.struct(
            day.alias("day"),
            F.get(dates, index + 1).alias("before"),
            F.get(dates, index - 1).alias("after"),
        ),
    )


def find_streaks(dates: str) -> Column:
    """Return maximal streaks of consecutive days as ``(first, last)`` structs, latest first."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            dates,
            lambda day, index: ~F.get(dates, index - step).eqNullSafe(
                F.date_add(day, step)
            ),
        )

    return F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: F.struct(first.alias("first"), last.alias("last")),
    )


def activity_mask(dates: Column | str, end_date: Column, num_days: int) -> Column:
    """Encode the trailing ``num_days`` as a 32-bit mask, with ``end_date`` in the highest bit."""
    if not 0 <= num_days <= MASK_BITS:
        raise ValueError(f"A mask holds 0 to {MASK_BITS} days, not {num_days}")

    def set_bit(mask: Column, day: Column) -> Column:
        days_ago = F.datediff(end_date, day)
        bit = F.call_function("shiftright", F.lit(1 << (MASK_BITS - 1)), days_ago)
        return F.when(days_ago.between(0, num_days - 1), mask.bitwiseOR(bit)).otherwise(
            mask
        )

    return F.aggregate(dates, F.lit(0).cast("long"), set_bit)


def format_mask(mask: Column | str) -> Column:
    """Format a bitmask as a 32-character binary string, most significant bit first."""
    return F.lpad(F.bin(mask), MASK_BITS, "0")


def any_day_active(mask: Column | str) -> Column:
    """Return whether a bitmask contains at least one active day."""
    return F.bit_count(mask) > 0
