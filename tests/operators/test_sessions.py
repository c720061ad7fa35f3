from datetime import timedelta

from snapmart.operators.sessions import extend_sessions, sessionise
from tests.support import assert_rows, parse_timestamp

SESSION_GAP = timedelta(minutes=30)
EVENT_SCHEMA = "user int, time timestamp_ntz, page string"
SESSION_SCHEMA = (
    "user int, session_start timestamp_ntz, session_end timestamp_ntz, events bigint"
)


def test_session_ends_only_when_inactivity_exceeds_gap(frame):
    events = [
        (1, parse_timestamp("01-01 23:45"), None),
        (1, parse_timestamp("01-02 00:15"), "b"),
        (1, parse_timestamp("01-02 00:15"), "a"),
        (1, parse_timestamp("01-02 00:31"), "a"),
        (1, parse_timestamp("01-02 01:01:00.000001"), "c"),
        (None, parse_timestamp("01-02 00:00"), "c"),
    ]
    assert_rows(
        sessionise(frame(EVENT_SCHEMA, events), ["user"], "time", SESSION_GAP, "page"),
        [
            (
                1,
                parse_timestamp("01-01 23:45"),
                parse_timestamp("01-02 00:31"),
                3,
                1,
                None,
            ),
            (
                1,
                parse_timestamp("01-02 01:01:00.000001"),
                parse_timestamp("01-02 01:01:00.000001"),
                1,
                1,
                "c",
            ),
        ],
    )


def test_late_events_update_and_merge_existing_sessions(frame):
    sessions = [
        (1, parse_timestamp("01-01 06:00"), parse_timestamp("01-01 09:00"), 10),
        (1, parse_timestamp("01-01 10:00"), parse_timestamp("01-01 10:05"), 2),
        (2, parse_timestamp("01-01 10:00"), parse_timestamp("01-01 10:00"), 1),
    ]
    events = [
        (1, parse_timestamp("01-01 06:10")),
        (1, parse_timestamp("01-01 08:00")),
        (1, parse_timestamp("01-01 09:30")),
    ]
    assert_rows(
        extend_sessions(
            frame(SESSION_SCHEMA, sessions),
            frame(EVENT_SCHEMA, events),
            ["user"],
            "time",
            SESSION_GAP,
        ),
        [
            (1, parse_timestamp("01-01 06:00"), parse_timestamp("01-01 10:05"), 15),
            sessions[2],
        ],
    )
