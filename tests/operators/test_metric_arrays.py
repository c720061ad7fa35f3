from datetime import date

import pytest
from pyspark.sql import functions as F

from snapmart.operators import metric_arrays
from tests.support import assert_rows, jan

HITS_SPEC = metric_arrays.MetricArraySpec(("host",), {"hits": "hit_array"})
FEB_1, FEB_2 = date(2023, 2, 1), date(2023, 2, 2)
DAILY_ROWS = [
    ("early", jan(30), 1),
    ("late", jan(31), 2),
    ("late", FEB_1, 4),
    ("early", FEB_2, 8),
]

SNAPSHOT_ROWS = [
    (jan(31), jan(1), "early", [0] * 29 + [1, 0]),
    (jan(31), jan(1), "late", [0] * 30 + [2]),
    (FEB_1, FEB_1, "late", [4]),
    (FEB_2, FEB_1, "late", [4, 0]),
    (FEB_2, FEB_1, "early", [0, 8]),
]


@pytest.fixture
def daily(frame):
    return frame("host string, activity_date date, hits bigint", DAILY_ROWS)


def test_daily_increments_zero_pad_new_hosts_and_reset_each_month(daily):
    snapshot = metric_arrays.advance_metric_arrays(
        None, daily, HITS_SPEC, jan(30), jan(30)
    )
    incremental_rows = []
    for day in (jan(31), FEB_1, FEB_2):
        snapshot = metric_arrays.advance_metric_arrays(
            snapshot, daily, HITS_SPEC, day, day
        )
        incremental_rows += snapshot.collect()
    assert_rows(incremental_rows, SNAPSHOT_ROWS)


def test_date_range_matches_daily_increments_with_or_without_previous_snapshot(daily):
    snapshot = metric_arrays.advance_metric_arrays(
        None, daily, HITS_SPEC, jan(30), jan(30)
    )
    for previous in (None, snapshot):
        result = metric_arrays.advance_metric_arrays(
            previous, daily, HITS_SPEC, jan(31), FEB_2
        )
        assert_rows(result, SNAPSHOT_ROWS)


def test_monthly_arrays_match_final_snapshots_and_explode_to_input(daily):
    monthly_arrays = metric_arrays.build_monthly_arrays(daily, HITS_SPEC, F.lit(FEB_2))
    assert_rows(monthly_arrays, [row for row in SNAPSHOT_ROWS if row[0] != FEB_1])
    assert_rows(
        metric_arrays.explode_metric_arrays(monthly_arrays, HITS_SPEC).filter(
            "hits > 0"
        ),
        DAILY_ROWS,
    )


def test_arrays_since_first_activity_span_months(daily):
    arrays = metric_arrays.arrays_since_first_activity(daily, HITS_SPEC, FEB_1)
    assert_rows(
        arrays, [(FEB_1, FEB_1, "early", [1, 0, 0]), (FEB_1, FEB_1, "late", [2, 4])]
    )
