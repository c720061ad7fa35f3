"""Ingestion and repairs propagate late-arriving rows to snapshots despite crashes and reruns."""

from datetime import date

import pytest

from snapmart.plans.web import daily_loads, event_log, queries, repairs
from snapmart.sources.inputs import read_input
from tests.support import (
    Stopped,
    assert_rows,
    parse_timestamp,
    jan,
    recorded_work,
    crash_after_commit,
    crash_before_commit,
    write_inputs,
)

FEB_2 = date(2023, 2, 2)


def make_request(user_id, host, event_time, received_at):
    return (
        user_id,
        7,
        host,
        parse_timestamp(event_time),
        None,
        None,
        parse_timestamp(received_at),
    )


def assert_matches_full_rebuild(warehouse, events, devices, start_date, end_date):
    for load in daily_loads.build_daily_loads(warehouse, events, devices):
        rebuilt_df = load.advance(None, start_date, end_date, 2).select(
            *load.table.schema.names
        )
        assert_rows(load.table.read(), rebuilt_df)


def test_ingest_is_exactly_once_across_crashes_reruns_and_new_rows(warehouse, frame):
    rows = [make_request(1, "h", "01-01 09:00", "01-01 09:00")] * 2
    rows.append(make_request(None, "", "01-01 10:00", "01-03 09:00"))
    rows.append(make_request(2, "h", "01-04 00:00", "01-03 23:59"))
    log = warehouse.table(event_log.EVENT_LOG)
    events = frame("web_events", rows)
    assert event_log.ingest(warehouse, events, jan(3), jan(3)) == [jan(1), jan(4)]
    for crash in (crash_before_commit("*"), crash_after_commit()):
        with pytest.raises(Stopped), crash:
            event_log.ingest(warehouse, events, jan(1), jan(2))
    assert event_log.ingest(warehouse, events, jan(1), jan(3)) == [jan(1)]
    assert event_log.ingest(warehouse, events, jan(1), jan(3)) == []

    rows.append(rows[2])
    assert event_log.ingest(warehouse, frame("web_events", rows), jan(3), jan(3)) == [
        jan(1)
    ]
    assert_rows(log.read().select(events.columns), rows)
    assert log.read([jan(4)]).count() == 1


def test_repair_updates_snapshots_only_from_affected_day_onward(warehouse, frame):
    on_time = [
        make_request(1, "m", "01-29 09", "01-29 09"),
        make_request(1, "z", "01-30 09", "01-30 09"),
    ]
    late = [
        make_request(1, "a", "01-30 09", "02-02 09"),
        make_request(2, "m", "01-30 10", "02-02 09"),
    ]
    events = frame("web_events", on_time + late)
    devices = frame("devices", [(7, "b")])
    loads = daily_loads.build_daily_loads(
        warehouse, frame("web_events", on_time), devices
    )
    daily_loads.catch_up(warehouse, loads[0].facts, devices, jan(29), date(2023, 2, 1))
    original_files = [set(load.table.read([jan(29)]).inputFiles()) for load in loads]

    for _ in range(2):
        repairs.repair_all(
            warehouse, events.filter("day(event_time) = 30"), devices, [jan(30)]
        )
        daily_loads.catch_up(warehouse, events, devices, jan(29), FEB_2)
        assert_matches_full_rebuild(warehouse, events, devices, jan(29), FEB_2)
    assert [
        set(load.table.read([jan(29)]).inputFiles()) for load in loads
    ] == original_files
    assert (2, 7, "b", [jan(30)], jan(31)) in loads[0].table.read().collect()
    assert "z" not in {row.host for row in loads[2].table.read().collect()}


def test_refresh_after_crash_matches_rebuild_from_received_rows(
    spark, warehouse, odd_dir
):
    events, devices = (
        read_input(spark, odd_dir, name) for name in ("web_events", "devices")
    )
    repairs.refresh_activity_tables(warehouse, events, devices, jan(30), jan(30))
    with pytest.raises(Stopped), crash_before_commit("current_date_=*"):
        repairs.refresh_activity_tables(warehouse, events, devices, jan(30), FEB_2)
    for _ in range(2):
        repairs.refresh_activity_tables(warehouse, events, devices, jan(30), FEB_2)
        received_events = events.filter(f"to_date(received_at) <= '{FEB_2}'")
        assert_matches_full_rebuild(warehouse, received_events, devices, jan(30), FEB_2)


def test_refresh_skips_partitions_without_new_rows(spark, warehouse, frame):
    rows = [make_request(n, "h", "01-02 09:00", "01-03 09:00") for n in range(1000)]
    rows += [
        make_request(1, "h", time, "01-04 09:00")
        for time in ("01-01 09:00", "01-04 09:00")
    ]
    events = frame("web_events", rows)
    devices = frame("devices", [])
    repairs.refresh_activity_tables(warehouse, events, devices, jan(3), jan(3))
    with recorded_work(spark) as metrics:
        repairs.refresh_activity_tables(warehouse, events, devices, jan(3), jan(4))
    assert 0 < metrics.rows_read(event_log.EVENT_LOG.name) < 20
    assert_matches_full_rebuild(warehouse, events, devices, jan(3), jan(4))


def test_incremental_ingest_scans_input_once_and_leaves_nothing_cached(
    spark, warehouse, tmp_path
):
    rows = [
        make_request(n, "h", "01-01 09:00", f"01-0{1 + n % 3} 09:00") for n in range(30)
    ]
    events = read_input(spark, write_inputs(tmp_path, web_events=rows), "web_events")
    log = warehouse.table(event_log.EVENT_LOG)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    assert event_log.ingest(warehouse, events, jan(8), jan(9)) == []
    assert log.version() == 0

    event_log.ingest(warehouse, events, jan(1), jan(1))
    cached_before = set(get_cached_rdds())
    with recorded_work(spark) as metrics:
        event_log.ingest(warehouse, events, jan(1), jan(3))
    assert metrics.rows_read("web_events.parquet") == len(rows)
    assert set(get_cached_rdds()) <= cached_before
    assert_rows(log.read().select(events.columns), rows)


def test_initial_load_scans_events_once(spark, warehouse, frame, as_if_large):
    rows = [make_request(n % 50, "h", "01-02 09:00", "01-02 09:00") for n in range(200)]
    log = event_log.initialise_event_log(warehouse, frame("web_events", rows))
    load = daily_loads.build_user_devices_load(
        warehouse, log, frame("devices", [(7, "b")])
    )
    with recorded_work(spark) as metrics:
        snapshot = load.load(jan(2))
    assert metrics.rows_read(event_log.EVENT_LOG.name) == len(rows)
    assert_rows(snapshot, [(n, 7, "b", [jan(2)], jan(2)) for n in range(50)])


def test_refresh_scans_partition_with_late_rows_only_to_reaggregate(
    spark, warehouse, frame
):
    old = [make_request(n, "h", "01-02 09:00", "01-02 09:00") for n in range(1000)]
    new = [make_request(n, "h", "01-03 09:00", "01-03 09:00") for n in range(100)]
    visitors = [(-1, "a"), (-1, "a"), (None, "b"), (-2, None), (1, "c")]
    late = [
        make_request(user, host, "01-02 09:00", "01-03 09:00")
        for user, host in visitors
    ]
    events = frame("web_events", old + new + late)
    devices = frame("devices", [(7, "b")])
    repairs.refresh_activity_tables(warehouse, events, devices, jan(2), jan(2))
    with recorded_work(spark) as metrics:
        repairs.refresh_activity_tables(warehouse, events, devices, jan(2), jan(3))
    assert metrics.rows_read(event_log.EVENT_LOG.name) <= len(old) + 3 * len(
        new
    ) + 5 * len(late)
    assert_matches_full_rebuild(warehouse, events, devices, jan(2), jan(3))


def test_late_anonymous_event_refreshes_browser_lookup_for_event_date(warehouse, frame):
    rows = [
        make_request(1, "h", "01-02 09", "01-02 09"),
        make_request(None, None, "01-02 10", "01-03 09"),
    ]
    for day, browser in [(jan(2), "old"), (jan(3), "new")]:
        devices = frame("devices", [(7, browser)])
        repairs.refresh_activity_tables(
            warehouse, frame("web_events", rows), devices, jan(2), day
        )
    stored_df = warehouse.table(daily_loads.USER_DEVICES).read()
    assert_rows(stored_df, [(1, 7, "new", [jan(2)], day) for day in (jan(2), jan(3))])


def test_refresh_report_skips_self_comparison_of_latest_snapshots(spark, tmp_path):
    rows = [
        make_request(1, "h", "01-30 09", "01-30 09"),
        make_request(1, "h", "01-31 09", "02-02 09"),
    ]
    report = queries.activity_refresh_run(
        spark, write_inputs(tmp_path, web_events=rows)
    )
    with recorded_work(spark) as metrics:
        added_date_counts = report.select("current_date_", "added_dates").collect()
    assert_rows(
        added_date_counts,
        [(jan(30), 0), (jan(31), 1), (date(2023, 2, 1), 0), (FEB_2, 0)],
    )
    assert metrics.rows_read(daily_loads.USER_DEVICES.name) == 6
