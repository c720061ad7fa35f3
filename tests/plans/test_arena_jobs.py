"""Tests for arena job side outputs, idempotency and failure recovery."""

import os
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from snapmart.operators.joins import Salting
from snapmart.plans.arena import deliveries, duckdb_sql, exports, layout, queries, view
from snapmart.plans.arena.analysis import analyse_matches
from snapmart.plans.arena.exports import Exports
from snapmart.session import settings
from snapmart.sources.layouts import footprints, list_layout_files
from tests.odd_rows import CSV_HEADER
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    get_final_plan,
    in_order,
    recorded_work,
    fetch_sql_rows,
    crash_before_commit,
    write_inputs,
)

# Synthetic CSV batch; the last three lines are intentionally corrupt.
CSV_LINES = [CSV_HEADER, "m,p,3,1,1,0", "", "m,q,n/a,1,1,0", "m,,3,1,1,0", "m;p"]


@pytest.fixture
def lines(frame):
    return frame(
        "match_detail_lines", [("f", n, line) for n, line in enumerate(CSV_LINES, 1)]
    )


@pytest.fixture
def many_sorts_dir(tmp_path, monkeypatch):
    """Return a directory of exports whose 2,400-row match view needs 24 sort tasks."""
    monkeypatch.setattr("snapmart.sources.layouts.ROWS_PER_SORT", 100, raising=False)
    matches = [f"m{n}" for n in range(600)]
    return write_inputs(
        tmp_path,
        arena_matches=[(match, "map", "playlist") for match in matches],
        match_details=[(match, player, "1") for match in matches for player in "pq"],
        medals_matches_players=[
            (match, player, "medal") for match in matches for player in "pq"
        ],
        medals=[("medal", "Medal")],
        maps=[("map", "Map")],
    )


def test_ingest_deduplicates_lines_across_batches(warehouse, lines):
    for batch_df in (lines.filter("line_no <= 4"), lines, lines):
        deliveries.ingest_lines(warehouse, batch_df)
    stored_df = warehouse.table(deliveries.DELIVERED_DETAILS).read()
    assert_rows(stored_df, [("f", 2, "m", "p", 3, 1, 1, "0")])
    assert_rows(
        warehouse.table(deliveries.INGEST_QUARANTINE).read().drop("file_name"),
        [
            (4, CSV_LINES[3], "bad_number"),
            (5, CSV_LINES[4], "no_key"),
            (6, CSV_LINES[5], "malformed"),
        ],
    )


def test_upsert_preserves_data_on_failure_and_is_idempotent(warehouse, frame, lines):
    initial_rows = [("m", "p", "0", "0", "0", "0"), ("m", "z", "9", "9", "0", "1")]
    table = warehouse.bucketed(deliveries.CURRENT_DETAILS)
    table.replace(frame("match_details", initial_rows), 16)
    with pytest.raises(Stopped), crash_before_commit("_buckets"):
        deliveries.upsert_match_details(warehouse, lines)
    assert_rows(table.read(), initial_rows)

    for _ in range(2):
        deliveries.upsert_match_details(warehouse, lines)
        assert_rows(
            table.read(),
            [CSV_LINES[1].split(","), CSV_LINES[3].split(","), initial_rows[1]],
        )
    assert table.buckets() == 16
    assert_rows(
        warehouse.table(deliveries.MERGE_QUARANTINE).read().select("line_no"),
        [(5,), (6,)],
    )


def test_typed_load_records_invalid_values_and_overwrites_on_rerun(
    spark, warehouse, tmp_path
):
    details = [("m", "p", "?", "", "1"), ("m", "q", "?", "-1", None)]
    raw_exports = Exports.from_parquet(
        spark, write_inputs(tmp_path, match_details=details)
    )
    for _ in range(2):
        exports.load_typed_tables(warehouse, raw_exports)
    assert_rows(
        warehouse.table(exports.BAD_VALUES).read().drop("table_name"),
        [("player_total_kills", "?", 2), ("player_total_deaths", "-1", 1)],
    )
    death_totals = exports.compute_control_totals(warehouse).filter(
        "column_name = 'player_total_deaths'"
    )
    assert_rows(death_totals, [("match_details", "player_total_deaths", 2, 2, 1, 0)])


def test_analysis_registers_view_and_returns_reports(
    spark, warehouse, sample_dir, tmp_path
):
    csv_dir = str(tmp_path / "csv")
    Exports.from_parquet(spark, sample_dir).to_csv(csv_dir)
    for num_buckets in (2, 4):
        reports = analyse_matches(warehouse, csv_dir, num_buckets, view_name="analysed")
    (view_row_count,) = spark.sql("SELECT count(*) FROM analysed").first()
    assert view_row_count == len(
        fetch_sql_rows(duckdb_sql.MATCH_VIEW_NAMED, sample_dir)
    )
    assert_rows(
        reports.footprints.select("layout", "row_count"),
        [("low", view_row_count), ("high", view_row_count)],
    )
    assert_matches_sql(
        reports.cardinalities, duckdb_sql.MATCH_VIEW_CARDINALITY, sample_dir
    )


def test_both_lookup_tables_are_broadcast_with_auto_broadcast_disabled(
    spark, sample_dir
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_final_plan(
            queries.match_view_named(spark, sample_dir).groupBy().count()
        )
    assert (plan.count("BroadcastHashJoin"), plan.count("SortMergeJoin")) == (2, 2)


def test_copies_are_complete_and_sorted_and_sizes_match_data_files(
    spark, warehouse, odd_dir
):
    view_df = view.match_view(Exports.from_parquet(spark, odd_dir).typed())
    layout.write_sorted_copies(warehouse, view_df.limit(1))
    copies = layout.write_sorted_copies(warehouse, view_df)
    expected_files, expected_totals = [], []
    for name, table in copies.items():
        assert_matches_sql(table.read(), duckdb_sql.MATCH_VIEW_NAMED, odd_dir)
        paths = [path.removeprefix("file://") for path in table.read().inputFiles()]
        for path in paths:
            sort_keys = (
                pq.ParquetFile(path).read(list(layout.LAYOUTS[name])).to_pylist()
            )
            assert [tuple(key.values()) for key in sort_keys] == in_order(sort_keys)
        sizes = list(map(os.path.getsize, paths))
        expected_files += [
            (name, f"file:{path}", size) for path, size in zip(paths, sizes)
        ]
        expected_totals.append((name, view_df.count(), len(sizes), sum(sizes)))
    assert_rows(list_layout_files(copies), expected_files)
    assert_rows(footprints(copies), expected_totals)


def test_each_copy_is_aggregated_before_union(warehouse, frame):
    player_stats = [
        ("a", "p", 2),
        ("a", "p", 2),
        ("a", None, 1),
        (None, "q", None),
        ("", None, None),
    ]
    rows = [
        ("m", "map", playlist, None, None, player, kills)
        for playlist, player, kills in player_stats
    ]
    copies = layout.write_sorted_copies(warehouse, frame(view.MATCH_VIEW.schema, rows))
    summary = layout.summarise_copies(copies)
    groups = [("a", 3, 1, 5), (None, 1, 1, 0), ("", 1, 0, 0)]
    assert_rows(
        summary, [(name, "map", *group) for name in layout.LAYOUTS for group in groups]
    )
    after_union, before_union = get_final_plan(summary).split("Union")
    assert "Aggregate" in before_union and "Aggregate" not in after_union


def test_empty_view_reports_footprints_for_both_layouts(spark, empty_dir):
    footprint_df = queries.layout_footprint(spark, empty_dir)
    assert_rows(footprint_df.select("layout", "row_count"), [("low", 0), ("high", 0)])


def test_sort_order_advice_recommends_smallest_complete_copy(spark, odd_dir):
    advice = {
        row.layout: row for row in queries.sort_order_advice(spark, odd_dir).collect()
    }
    (recommended,) = (row for row in advice.values() if row.recommended)
    assert recommended.total_size_bytes == min(
        row.total_size_bytes for row in advice.values()
    )
    view_row_count = len(fetch_sql_rows(duckdb_sql.MATCH_VIEW_NAMED, odd_dir))
    assert {row.row_count for row in advice.values()} == {view_row_count}
    assert advice["rising"].distinct_estimates == sorted(
        advice["nested"].distinct_estimates
    )


def test_upsert_does_not_shuffle_existing_rows(
    spark, warehouse, frame, lines, as_if_large
):
    table = warehouse.bucketed(deliveries.CURRENT_DETAILS)
    table.replace(frame("match_details", [(f"m{n}", "p") for n in range(200)]), 16)
    with recorded_work(spark) as execution:
        deliveries.upsert_match_details(warehouse, lines)
    (write_plan,) = (
        plan
        for plan in execution.plans
        if "LeftAnti" in plan and "Bucketed: true" in plan
    )
    target_subplan = write_plan.partition("LeftAnti")[2].partition("Scan parquet")[0]
    assert (
        "Exchange" not in target_subplan
        and "Exchange" not in write_plan.partition("LeftAnti")[0]
    )
    assert table.read().count() == 202


def test_sort_order_advice_builds_and_counts_view_once(
    spark, odd_dir, as_if_large, monkeypatch
):
    monkeypatch.delattr(Salting, "measure")
    with recorded_work(spark) as execution:
        queries.sort_order_advice(spark, odd_dir)
    write_plans = [
        plan
        for plan in execution.plans
        if "WriteFiles" in plan and "count_medals" in plan
    ]
    assert (len(write_plans), sum("SortMergeJoin" in plan for plan in write_plans)) == (
        4,
        1,
    )


def test_sort_order_advice_scales_sort_tasks_with_view_size(spark, many_sorts_dir):
    advice = queries.sort_order_advice(spark, many_sorts_dir)
    assert_rows(advice.select("row_count", "file_count"), [(2400, 24)] * 4)
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None


def assert_sorted_in_small_parts(paths):
    row_counts = [
        pq.read_metadata(path.removeprefix("file:")).num_rows for path in paths
    ]
    assert sum(row_counts) == 2400
    assert max(row_counts) <= 200


def test_analysis_splits_large_buckets_before_sorting(spark, warehouse, many_sorts_dir):
    csv_dir = f"{many_sorts_dir}/csv"
    Exports.from_parquet(spark, many_sorts_dir).to_csv(csv_dir)
    analyse_matches(warehouse, csv_dir, buckets=2, view_name="analysed")
    for name in layout.LAYOUTS:
        table = warehouse.table(replace(view.MATCH_VIEW, name=f"match_view_{name}"))
        assert_sorted_in_small_parts(row.path for row in table.data_files().collect())
    assert "Bucketed: true" in get_final_plan(spark.table("analysed"))


def test_layout_file_sizes_sorts_both_copies_in_small_partitions(spark, many_sorts_dir):
    files = queries.layout_file_sizes(spark, many_sorts_dir).collect()
    for name in layout.LAYOUTS:
        assert_sorted_in_small_parts(row.path for row in files if row.layout == name)
