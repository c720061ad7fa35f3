"""Streaming results are unaffected by micro-batch boundaries and mid-batch crashes."""

from datetime import timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from snapmart.plans.actors.duckdb_sql import ACTOR_RUNS
from snapmart.plans.web.duckdb_sql import HOST_DAILY_METRICS
from snapmart.sources.inputs import read_input_stream
from snapmart.streaming import actors, arena, sinks, web
from tests.odd_rows import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    parse_timestamp,
    jan,
    recorded_work,
    crash_after_commit,
)


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(sinks, "LOADS_PER_COMPACTION", 2)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes one file per input and runs the job.

    The job first fails after a commit `crashes` times, then runs to completion.
    """
    file_ids = count()

    def run_batch(job, *input_batches, crashes=0):
        for name, rows in zip(job.inputs, input_batches):
            folder = tmp_path / f"{name}.parquet"
            folder.mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows), folder / f"{next(file_ids)}.parquet"
            )
        streams = [read_input_stream(spark, str(tmp_path), name) for name in job.inputs]
        for _ in range(crashes):
            with pytest.raises(
                StreamingQueryException, match="Stopped"
            ), crash_after_commit():
                job.run(*streams)
        return job.run(*streams)

    return run_batch


def make_request(user_id, device_id, event_time, host="h", delay=timedelta()):
    return (
        user_id,
        device_id,
        host,
        parse_timestamp(event_time),
        None,
        None,
        parse_timestamp(event_time) + delay,
    )


def test_deduplicates_requests_regardless_of_lateness(warehouse, feed):
    job = web.RequestLog(warehouse)
    first = [make_request(1, 1, "01-01 09:00"), make_request(None, None, "01-01 09:00")]
    second = make_request(1, 1, "03-01 09:00")
    late = make_request(None, 0, "01-01 09:00")
    feed(job, first + first)
    feed(job, [second], crashes=1)
    stored_df = feed(
        job, [late, make_request(None, None, "01-01 09:00", "other"), first[0]]
    )
    assert_rows(stored_df, [*first, second, late])
    assert job.requests.table.read([jan(1)]).count() == 3


def test_late_date_is_inserted_into_datelist_in_order(warehouse, feed):
    job = web.DeviceDatelists(warehouse)
    feed(job, [make_request(1, 1, "01-01 09:00"), make_request(2, 1, "01-01 09:00")])
    feed(
        job,
        [make_request(1, 1, "01-20 09:00"), make_request(None, 1, "01-20 09:00")],
        crashes=1,
    )
    assert_rows(
        feed(
            job,
            [make_request(1, 1, "01-05 09:00"), make_request(1, 1, "01-01 10:00")],
            crashes=2,
        ),
        [
            (1, 1, [jan(20), jan(5), jan(1)], parse_timestamp("01-20 09:00")),
            (2, 1, [jan(1)], parse_timestamp("01-01 09:00")),
        ],
    )


def test_late_duplicate_can_reassign_hit_to_another_host(warehouse, feed):
    job = web.HostDailyMetrics(warehouse)
    assert_rows(
        feed(job, [make_request(1, None, "01-01 09:00", "b")]), [("b", jan(1), 1, 1)]
    )
    assert_rows(
        feed(job, [make_request(1, None, "01-01 09:00", "a")]), [("a", jan(1), 1, 1)]
    )


def test_host_metrics_match_batch_result_on_edge_cases(warehouse, feed, odd_dir):
    job = web.HostDailyMetrics(warehouse)
    events = generate_edge_case_tables()["web_events"]
    feed(job, events[::2])
    assert_matches_sql(feed(job, events[1::2], crashes=2), HOST_DAILY_METRICS, odd_dir)


def test_host_metrics_do_not_reread_current_batch(spark, warehouse, feed, as_if_large):
    job = web.HostDailyMetrics(warehouse, parts=1)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    feed(
        job,
        [
            make_request(1, None, "01-01 09:00", "b"),
            make_request(2, 1, "01-01 09:00", "b"),
        ],
    )
    late = [
        make_request(1, None, "01-01 09:00", "a"),
        make_request(2, 1, "01-01 09:00", "c"),
    ]
    excluded = [
        make_request(None, 1, "01-02 09:00"),
        make_request(1, 1, "01-02 10:00", None),
    ]
    new = [make_request(user, None, "01-02 09:00", "") for user in range(50)]
    with recorded_work(spark) as metrics:
        result_df = feed(job, 2 * (late + excluded + new))
    expected = [("a", jan(1), 1, 1), ("b", jan(1), 1, 1), ("", jan(2), 50, 50)]
    assert_rows(result_df, expected)
    assert metrics.rows_read("-append-batch0/") > 0
    assert metrics.rows_read("-append-batch1/") == 0
    assert_rows(feed(job, excluded, crashes=3), expected)
    assert set(get_cached_rdds()) <= cached_before


def test_hourly_counts_drop_duplicates_and_quarantine_too_late_rows(
    warehouse, frame, feed
):
    job = web.BrowserHourlyRequests(warehouse, frame("devices", [(1, "b"), (1, "a")]))
    one_day = timedelta(hours=24)
    too_late = make_request(
        5, 1, "01-01 09:30", delay=one_day + timedelta(microseconds=1)
    )
    feed(
        job,
        [
            make_request(1, 1, "01-01 09:00"),
            make_request(2, 1, "01-09 09:00", delay=-8 * one_day),
        ],
    )
    feed(
        job,
        [make_request(None, None, "01-01 09:59"), make_request(3, 1, "01-01 09:10")],
        crashes=3,
    )
    last_batch = [
        make_request(1, 1, "01-01 09:00", delay=one_day),
        make_request(4, 1, "01-01 09:20", delay=one_day),
    ]
    assert_rows(
        feed(job, [*last_batch, too_late]),
        [
            (parse_timestamp("01-01 09:00"), "a", 3),
            (parse_timestamp("01-01 09:00"), None, 1),
            (parse_timestamp("01-09 09:00"), "a", 1),
        ],
    )
    assert_rows(job.set_aside.read(), [too_late])


def test_late_request_merges_sessions_across_midnight(warehouse, feed):
    job = web.UserSessions(warehouse)
    old = "01-01 09:00"
    evening = "01-05 23:40"
    night = "01-06 00:40"
    assert (
        feed(job, [make_request(1, 1, time) for time in (old, evening, night)]).count()
        == 3
    )
    original_files = job.sessions.read([jan(1)]).inputFiles()
    feed(
        job,
        [
            make_request(None, 1, night),
            make_request(1, 1, "01-01 09:10", delay=timedelta(days=5)),
        ],
    )
    assert_rows(
        feed(
            job,
            [make_request(1, None, "01-06 00:10"), make_request(1, 1, night)],
            crashes=2,
        ),
        [
            (1, parse_timestamp(old), parse_timestamp(old), 1),
            (1, parse_timestamp(evening), parse_timestamp(night), 3),
        ],
    )
    assert job.sessions.read([jan(1)]).inputFiles() == original_files


def test_late_credits_leave_no_stale_history_rows(warehouse, feed, odd_dir):
    job = actors.ActorsHistory(warehouse, 2021)
    credits = generate_edge_case_tables()["actor_films"]
    feed(job, credits[::3])
    warehouse.publish("streamed")
    feed(job, credits[1::3], crashes=2)
    assert_matches_sql(feed(job, credits[2::3]), ACTOR_RUNS, odd_dir)
    assert_matches_sql(warehouse.sql(f"SELECT * FROM {job.name}"), ACTOR_RUNS, odd_dir)
    published_df = warehouse.spark.newSession().table(f"streamed.{job.name}")
    assert_matches_sql(published_df, ACTOR_RUNS, odd_dir)


def test_player_reenters_leaderboard_with_full_history(warehouse, feed):
    job = arena.PlayerLeaderboard(warehouse, top=1)
    assert_rows(feed(job, [("m", "a", "4"), ("m", "b", "n/a")]), [("a", 1, 4.0, 1)])
    assert_rows(
        feed(job, [("n", "b", "6"), ("n", None, "9")], crashes=2), [("b", 1, 6.0, 1)]
    )
    assert_rows(feed(job, [("o", "a", "8")]), [("a", 2, 6.0, 1), ("b", 1, 6.0, 1)])


def test_medals_are_counted_whichever_join_side_arrives_first(warehouse, feed):
    job = arena.MapMedalTotals(warehouse)
    assert_rows(feed(job, [], [("m", "p", "7", "1"), ("never", "p", "7", "1")]), [])
    totals = feed(job, [("m", "x"), ("m", "x")], [("m", "p", "7", "10")], crashes=3)
    assert_rows(totals, [("x", "7", 2, 11)])
    medal_rows = [("m", None, "7", "100"), ("m", "p", "7", "?")]
    totals = feed(job, [("m", "x"), ("m", "y"), ("m", None)], medal_rows)
    assert_rows(totals, [("x", "7", 3, 111), ("y", "7", 3, 111)])


def test_existing_tables_without_checkpoint_are_rejected(warehouse, frame, feed):
    job = web.RequestLog(warehouse)
    job.store(frame("web_events", [make_request(1, 1, "01-01 09:00")]), "batch0")
    with pytest.raises(RuntimeError, match="no progress"):
        feed(job, [make_request(2, 1, "01-01 09:00")])


def generate_history_rows(table_name, num_rows):
    """Generate synthetic rows for an input table, each with a unique key."""
    make_row = {
        "web_events": lambda n: make_request(n, n, "01-01 09:00"),
        "actor_films": lambda n: (f"actor {n}", 2020, "film", 1, 5.0),
        "match_details": lambda n: ("match", f"player {n}", str(n)),
        "arena_matches": lambda n: (f"match {n}", "map"),
        "medals_matches_players": lambda n: (f"match {n}", "player", "7", "1"),
    }[table_name]
    return list(map(make_row, range(num_rows)))


@pytest.mark.parametrize(
    "make_job",
    [
        web.HostDailyMetrics,
        web.DeviceDatelists,
        partial(actors.ActorsHistory, last_year=2021),
        partial(arena.PlayerLeaderboard, top=3),
        arena.MapMedalTotals,
    ],
)
def test_small_batch_reads_small_fraction_of_history(spark, warehouse, feed, make_job):
    job = make_job(warehouse, parts=50)
    num_history_rows = 10_000
    feed(job, *(generate_history_rows(name, num_history_rows) for name in job.inputs))
    with recorded_work(spark) as metrics:
        feed(job, *(generate_history_rows(name, 1) for name in job.inputs))
    assert metrics.plans and metrics.rows_read(job.name) < num_history_rows / 10
