from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapmart.operators import history
from tests.support import assert_rows, count_shuffles

GRADES_SPEC = history.HistorySpec(("key",), "year", ("grade",))
SNAPSHOT_SCHEMA = "key string, year int, grade string"
HISTORY_SCHEMA = "key string, grade string, start_date int, end_date int"

INITIAL_HISTORY_ROWS = [
    ("same", "bad", 0, 0),
    ("same", "good", 1, 2),
    ("changed", "good", 1, 2),
    ("left", "good", 1, 2),
    ("unrated", None, 1, 2),
    ("first rated", None, 1, 2),
]
THIRD_YEAR_ROWS = [
    ("same", 3, "good"),
    ("changed", 3, "bad"),
    ("new", 3, "star"),
    ("unrated", 3, None),
    ("first rated", 3, "good"),
]


def make_yearly_snapshots(frame, grades):
    return frame(
        SNAPSHOT_SCHEMA, [("k", year, grade) for year, grade in enumerate(grades, 1)]
    )


def test_changes_to_and_from_null_start_streaks(frame):
    streaks = history.assign_streaks(
        make_yearly_snapshots(frame, ["good", "good", None, None, "good"]), GRADES_SPEC
    )
    assert_rows(
        streaks.select("year", "change_indicator", "streak_identifier"),
        [(1, 0, 0), (2, 0, 0), (3, 1, 1), (4, 0, 1), (5, 1, 2)],
    )


def test_missing_period_does_not_start_new_version(frame):
    snapshots = frame(
        SNAPSHOT_SCHEMA, [("k", 1, "good"), ("k", 3, "good"), ("k", 4, "bad")]
    )
    history_df = history.backfill_history(snapshots, GRADES_SPEC, 3)
    assert_rows(history_df, [("k", "good", 1, 3, 3)])
    assert count_shuffles(history_df) == 1


def test_increment_extends_and_inserts_versions_without_dropping_rows(frame):
    history_df = frame(HISTORY_SCHEMA, INITIAL_HISTORY_ROWS)
    snapshot = frame(SNAPSHOT_SCHEMA, THIRD_YEAR_ROWS)
    assert_rows(
        history.increment_history(history_df, snapshot, GRADES_SPEC, 3).drop("year"),
        [
            ("same", "bad", 0, 0),
            ("same", "good", 1, 3),
            ("changed", "good", 1, 2),
            ("changed", "bad", 3, 3),
            ("new", "star", 3, 3),
            ("left", "good", 1, 2),
            ("unrated", None, 1, 3),
            ("first rated", None, 1, 2),
            ("first rated", "good", 3, 3),
        ],
    )


def test_legacy_increment_drops_new_keys_missing_keys_and_null_attribute_rows(frame):
    history_df = frame(HISTORY_SCHEMA, INITIAL_HISTORY_ROWS)
    snapshot = frame(SNAPSHOT_SCHEMA, THIRD_YEAR_ROWS)
    assert_rows(
        history.legacy_increment_history(history_df, snapshot, GRADES_SPEC, 3),
        [
            ("same", "bad", 0, 0),
            ("same", "good", 1, 3),
            ("changed", "good", 1, 2),
            ("changed", "bad", 3, 3),
        ],
    )


@given(grades=st.lists(st.sampled_from([None, "good", "bad"]), min_size=6, max_size=6))
def test_consecutive_increments_match_backfill(frame, grades):
    expected = []
    for grade, group in groupby(enumerate(grades, 1), key=lambda entry: entry[1]):
        years = [year for year, _ in group]
        expected.append(("k", grade, years[0], years[-1], 6))

    snapshots = make_yearly_snapshots(frame, grades)
    history_df = history.backfill_history(snapshots, GRADES_SPEC, 4)
    for year in (5, 6):
        history_df = history.increment_history(
            history_df, snapshots.filter(f"year = {year}"), GRADES_SPEC, year
        )
    assert_rows(history_df, expected)
    assert_rows(history.backfill_history(snapshots, GRADES_SPEC, 6), expected)


def test_diff_returns_added_and_removed_versions(frame):
    old_df = frame(HISTORY_SCHEMA, [("k", None, 1, 2), ("k", "good", 3, 4)])
    new_df = frame(HISTORY_SCHEMA, [("k", None, 1, 2), ("k", "bad", 3, 4)])
    assert_rows(
        history.diff_histories(old_df, new_df, GRADES_SPEC),
        [("k", "good", 3, 4, "removed"), ("k", "bad", 3, 4, "added")],
    )


def test_point_in_time_join_returns_one_row_per_fact(frame):
    history_df = frame(HISTORY_SCHEMA, [("k", "good", 1, 2), ("k", "bad", 3, 3)])
    facts = frame(
        "key string, year int", [("k", 0), ("k", 2), ("k", 2), ("k", 3), (None, 1)]
    )
    joined_df = history.join_history_as_of(
        facts, history_df, GRADES_SPEC, F.col("year"), "run"
    )
    assert_rows(
        joined_df.select("year", "run.grade"),
        [(0, None), (2, "good"), (2, "good"), (3, "bad"), (1, None)],
    )


def test_detects_each_violation_type(frame):
    second_versions = {
        "sound": ("bad", 3, 5),
        "backwards": ("bad", 6, 5),
        "gap": ("bad", 4, 5),
        "overlap": ("bad", 2, 5),
        "unmerged": (None, 3, 5),
        "not_open": ("bad", 3, 4),
    }
    rows = [
        (key, *version)
        for key, second in second_versions.items()
        for version in [(None, 1, 2), second]
    ]
    violations = history.find_history_violations(
        frame(HISTORY_SCHEMA, rows), GRADES_SPEC, 5
    ).select("key", "defect")
    assert_rows(
        violations,
        [(key, key) for key in list(second_versions)[1:]] + [("backwards", "gap")],
    )
