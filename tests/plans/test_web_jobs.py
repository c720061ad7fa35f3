"""Tests for crash recovery, incremental processing and query plans of the daily web loads."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from snapmart.operators.activity import DAY
from snapmart.plans.web import daily_loads, event_log, queries
from snapmart.plans.web.devices import encode_activity_bitmasks
from snapmart.session import settings
from snapmart.sources.inputs import read_input
from tests.support import (
    Stopped,
    assert_rows,
    parse_timestamp,
    get_final_plan,
    jan,
    recorded_work,
    count_shuffles,
    crash_before_commit,
)

FEB_2 = date(2023, 2, 2)


def test_restart_across_month_boundary_matches_uninterrupted_run(
    spark, warehouse, odd_dir
):
    inputs = read_input(spark, odd_dir, "web_events"), read_input(
        spark, odd_dir, "devices"
    )
    loads = daily_loads.build_daily_loads(warehouse, *inputs)
    with pytest.raises(Stopped), crash_before_commit("current_date_=2023-02-01"):
        daily_loads.catch_up(warehouse, *inputs, jan(30), FEB_2, days_per_load=1)
    assert [load.table.partitions() for load in loads] == [[jan(30), jan(31)]] * 3
    committed_files = [set(load.table.read().inputFiles()) for load in loads]

    daily_loads.catch_up(warehouse, *inputs, jan(30), FEB_2)
    for load, files in zip(loads, committed_files):
        assert files < set(load.table.read().inputFiles())
        expected_df = load.advance(None, jan(30), FEB_2, 2).select(
            *load.table.schema.names
        )
        assert_rows(load.table.read(), expected_df)


def test_browser_lookup_is_refreshed_daily(warehouse, frame):
    events = frame("web_events", [(1, 7, "h", parse_timestamp("01-01 09:00"))])
    for day, browser in [(jan(1), "old"), (jan(2), "new")]:
        devices = frame("devices", [(7, browser), (7, "other"), (7, None)])
        snapshot = daily_loads.build_user_devices_load(warehouse, events, devices).load(
            day
        )
        assert_rows(snapshot, [(1, 7, browser, [jan(1)], day)])
    assert count_shuffles(encode_activity_bitmasks(snapshot, jan(2))) == 0


def test_scan_prunes_unused_columns(spark, sample_dir):
    scan = get_final_plan(queries.device_datelist_as_of(spark, sample_dir)).split(
        "FileScan"
    )[-1]
    assert (
        "ReadSchema: struct<user_id:bigint,device_id:bigint,event_time:timestamp_ntz>"
        in scan
    )


def test_daily_load_reads_one_day_without_shuffling_history(
    spark, warehouse, sample_dir, as_if_large
):
    events = read_input(spark, sample_dir, "web_events")
    log = event_log.initialise_event_log(warehouse, events)
    daily_row_count = events.filter(F.to_date("event_time") == jan(20)).count()
    for load in daily_loads.build_daily_loads(
        warehouse, log, read_input(spark, sample_dir, "devices")
    ):
        load.load(jan(19))
        with settings(spark, {"spark.sql.shuffle.partitions": 7}), recorded_work(
            spark
        ) as metrics:
            snapshot = load.load(jan(20))
        assert 0 < metrics.rows_read(event_log.EVENT_LOG.name) <= daily_row_count
        assert "_stored" in "".join(metrics.plans)
        assert "_stored" not in set.union(*metrics.shuffled_columns())
        assert len(snapshot.inputFiles()) <= load.table.buckets(jan(20))


def test_daily_load_prunes_other_date_partitions(spark, warehouse, frame, tmp_path):
    log_path = tmp_path / "web_events.parquet"
    df = frame(
        "web_events",
        [(1, 7, "h", parse_timestamp(f"01-0{day} 09:00")) for day in (1, 2, 3)],
    )
    df.withColumn(DAY, F.to_date("event_time")).write.parquet(
        str(log_path), partitionBy=DAY
    )
    events = read_input(spark, str(tmp_path), "web_events")
    loads = daily_loads.build_daily_loads(warehouse, events, frame("devices", []))

    for day, corrupt_day in [(jan(1), jan(3)), (jan(2), jan(1))]:
        # Corrupt another partition's files so the load fails if it opens any of them.
        for path in log_path.glob(f"{DAY}={corrupt_day}/*.parquet"):
            path.write_text("corrupt")
        assert [load.load(day).count() for load in loads] == [1, 1, 1]
