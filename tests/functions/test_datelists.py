from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from snapmart.functions import datelists
from tests.support import assert_rows, jan


@pytest.mark.parametrize(
    ("dates", "mask"),
    [
        ([jan(31)], 0x80000000),
        ([jan(30), jan(1)], 0x40000002),
        ([date(2022, 12, 31)], 0),
        ([date(2023, 2, 1)], 0),
        ([jan(31) - timedelta(days=64)], 0),
    ],
)
def test_activity_mask_sets_one_bit_per_active_day_in_window(spark, dates, mask):
    mask_col = datelists.activity_mask(F.lit(dates), F.lit(jan(31)), 31)
    result_df = spark.range(1).select(
        mask_col, datelists.format_mask(mask_col), datelists.any_day_active(mask_col)
    )
    assert_rows(result_df, [(mask, f"{mask:032b}", mask != 0)])


def test_activity_mask_rejects_window_over_32_days(spark):
    with pytest.raises(ValueError, match="33"):
        datelists.activity_mask("dates", F.lit(jan(31)), 33)


def test_find_streaks_matches_brute_force(frame):
    rng = Random(1)
    day_sets = [
        sorted(rng.sample(range(1, 13), size), reverse=True) for size in range(1, 13)
    ]

    def get_expected_streaks(days):
        start_dates = [jan(day) for day in days if day - 1 not in days]
        return list(zip(start_dates, (jan(day) for day in days if day + 1 not in days)))

    df = frame(
        "dates array<date>", [([jan(day) for day in days],) for days in day_sets]
    )
    assert_rows(
        df.select(datelists.find_streaks("dates")),
        [(get_expected_streaks(days),) for days in day_sets],
    )


def test_union_dates_deduplicates_and_sorts_descending(frame):
    df = frame(
        "a array<date>, b array<date>",
        [([jan(3), jan(1)], [jan(3), jan(2)]), (None, [jan(9)])],
    )
    result_df = df.select(datelists.union_dates("a", "b"))
    assert_rows(result_df, [([jan(3), jan(2), jan(1)],), ([jan(9)],)])
