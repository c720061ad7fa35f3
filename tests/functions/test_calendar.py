from datetime import date, timedelta

import pytest

from snapmart.functions import calendar
from tests.support import assert_rows, parse_timestamp, jan


def test_periods_between_supports_years_and_dates():
    assert calendar.periods_between(2019, 2021) == [2019, 2020, 2021]
    assert calendar.periods_between(jan(31), date(2023, 2, 1)) == [
        jan(31),
        date(2023, 2, 1),
    ]
    with pytest.raises(ValueError, match="backwards"):
        calendar.periods_between(jan(2), jan(1))


def test_time_functions_ignore_session_timezone_dst_gap(frame):
    row = parse_timestamp("03-12 02:30:00.25"), parse_timestamp("03-12 03:30")
    df = frame("a timestamp_ntz, b timestamp_ntz", [row])
    slots = {name: calendar.time_slot(name, timedelta(minutes=30)) for name in "ab"}
    result_df = df.select(
        calendar.hour_start("a"),
        calendar.seconds_between("a", "b"),
        slots["b"] - slots["a"],
    )
    assert_rows(result_df, [(parse_timestamp("03-12 02:00"), 3599.75, 2)])
