from hypothesis import given
from hypothesis import strategies as st

from snapmart.operators import activity
from tests.support import assert_rows, parse_timestamp, jan

VISITS_SPEC = activity.DatelistSpec(("key",), "time", "dates")
EVENT_SCHEMA = "key string, time timestamp_ntz"


def make_events(frame, key_days):
    return frame(
        EVENT_SCHEMA,
        [(key, parse_timestamp(f"01-{day:02d} 09:00")) for key, day in key_days],
    )


def test_date_filter_includes_midnight_and_excludes_next_midnight(frame):
    times = [
        "01-01 23:59:59.999999",
        "01-02 00:00",
        "01-02 23:59:59.999999",
        "01-03 00:00",
    ]
    events = frame("time timestamp_ntz", [(parse_timestamp(time),) for time in times])
    filtered = activity.filter_date_range(events, "time", jan(2), jan(2))
    assert_rows(filtered, [(parse_timestamp(time),) for time in times[1:3]])


def test_carries_forward_datelists_for_inactive_keys(frame):
    events = make_events(
        frame, [("a", 1), ("a", 1), ("a", 3), ("b", 3), ("b", 4), (None, 1)]
    )
    assert_rows(
        activity.advance_datelists(None, events, VISITS_SPEC, jan(2), jan(3)),
        [
            ("a", [jan(1)], jan(2)),
            ("a", [jan(3), jan(1)], jan(3)),
            ("b", [jan(3)], jan(3)),
        ],
    )


@given(
    key_days=st.lists(st.tuples(st.sampled_from("abc"), st.integers(1, 6)), min_size=5)
)
def test_incremental_updates_match_full_rebuild(frame, key_days):
    events = make_events(frame, key_days)
    snapshot = None
    for start_day, end_day in [(1, 1), (2, 2), (3, 5)]:
        snapshots = activity.advance_datelists(
            snapshot, events, VISITS_SPEC, jan(start_day), jan(end_day)
        )
        snapshot = snapshots.filter(snapshots.current_date_ == jan(end_day))

    def rebuild_datelist(key, as_of_day):
        return sorted(
            {jan(day) for k, day in key_days if k == key and day <= as_of_day},
            reverse=True,
        )

    expected = [
        (key, rebuild_datelist(key, as_of_day), jan(as_of_day))
        for key in "abc"
        for as_of_day in (3, 4, 5)
    ]
    assert_rows(snapshots, [row for row in expected if row[1]])


def test_merges_late_events_in_date_order(frame):
    snapshot = activity.datelists_as_of(
        make_events(frame, [("a", 1), ("a", 3)]), VISITS_SPEC, jan(3)
    )
    late_events = make_events(frame, [("a", 2), ("a", 3), ("b", 1), ("b", 4)])
    merged = activity.merge_late_events(snapshot, late_events, VISITS_SPEC, jan(3))
    assert_rows(
        activity.with_added_dates(merged, snapshot, VISITS_SPEC),
        [("a", [jan(3), jan(2), jan(1)], jan(3), 1), ("b", [jan(1)], jan(3), 1)],
    )


def test_rolling_windows_count_each_member_once(frame):
    member_dates = [[jan(5), jan(2), jan(1)], [jan(3)], [jan(2)]]
    datelists = frame(
        "site string, dates array<date>", [("s", dates) for dates in member_dates]
    )
    counts = activity.rolling_distinct_counts(
        datelists, ["site"], "dates", {"one": 1, "three": 3}
    )
    assert_rows(
        counts.drop("site"),
        [(jan(1), 1, 1), (jan(2), 2, 2), (jan(3), 1, 3), (jan(5), 1, 2)],
    )
