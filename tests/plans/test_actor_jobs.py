"""Tests for actor job idempotency, restart recovery and input validation."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snapmart.operators.checks import ConstraintViolation
from snapmart.plans.actors import history, network, queries
from snapmart.plans.actors.dimension import (
    build_actors_load,
    restate_snapshots,
    build_yearly_states,
)
from snapmart.plans.actors.duckdb_sql import (
    ACTOR_STATES,
    ACTORS_HISTORY_BACKFILL,
    ACTORS_HISTORY_RECONCILIATION,
    ACTORS_SNAPSHOT_RESTATEMENT,
)
from snapmart.plans.cumulative import MissingSnapshotError
from snapmart.sources.inputs import read_input
from snapmart.sources.scratch import get_scratch_folder
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows,
    get_final_plan,
    recorded_work,
    crash_before_commit,
    write_inputs,
)

ACTOR_STATE_SCHEMA = (
    "actor string, current_year int, quality_class string, is_active boolean"
)


@pytest.fixture
def credits(spark, odd_dir):
    return read_input(spark, odd_dir, "actor_films")


def test_yearly_load_is_idempotent(warehouse, credits):
    loader = build_actors_load(warehouse, credits)
    expected = loader.load(2020).collect() + loader.load(2021).collect()
    for year, other_year in [(2021, 2020), (2020, 2021)]:
        files_before = loader.table.read([other_year]).inputFiles()
        loader.load(year)
        assert loader.table.read([other_year]).inputFiles() == files_before
    assert_rows(loader.table.read(), expected)


def test_skipping_a_year_raises_missing_snapshot_error(warehouse, credits):
    loader = build_actors_load(warehouse, credits)
    loader.load(2018)
    with pytest.raises(MissingSnapshotError, match="2019"):
        loader.load(2020)


def test_restart_loads_only_uncommitted_years(warehouse, credits, odd_dir):
    failed_loader = build_actors_load(warehouse, credits)
    with pytest.raises(Stopped), crash_before_commit("current_year=2019"):
        failed_loader.catch_up(1970, 2021, periods_per_load=49)
    assert failed_loader.table.partitions() == list(range(1970, 2019))
    committed_files = set(failed_loader.table.read().inputFiles())

    restarted_loader = build_actors_load(warehouse, credits)
    assert restarted_loader.catch_up(1970, 2021, periods_per_load=2) == [
        2019,
        2020,
        2021,
    ]
    assert restarted_loader.catch_up(1970, 2021, periods_per_load=2) == []
    stored_df = restarted_loader.table.read()
    assert committed_files < set(stored_df.inputFiles())
    film_count = F.size("films").cast("long").alias("film_count")
    states = stored_df.select(
        "actor", "current_year", "quality_class", "is_active", film_count
    )
    assert_matches_sql(states, ACTOR_STATES, odd_dir)


def test_history_increments_match_backfill_and_are_idempotent(
    warehouse, credits, odd_dir
):
    states = build_yearly_states(credits, 2020)
    history.backfill_actor_history(warehouse, states, 2018)
    for year in (2019, 2020, 2020):
        merged_df = history.increment_actor_history(
            warehouse, states.filter(f"current_year = {year}"), year
        )
    assert_matches_sql(merged_df, ACTORS_HISTORY_BACKFILL, odd_dir)


def test_increment_requires_previous_history(warehouse, frame):
    with pytest.raises(MissingSnapshotError):
        history.increment_actor_history(warehouse, frame(ACTOR_STATE_SCHEMA, []), 2021)


def test_history_rejects_invalid_quality_class_and_duplicate_actor(warehouse, frame):
    with pytest.raises(ConstraintViolation):
        history.backfill_actor_history(
            warehouse, frame(ACTOR_STATE_SCHEMA, [("a", 2020, "superb", True)]), 2020
        )
    history.backfill_actor_history(
        warehouse, frame(ACTOR_STATE_SCHEMA, [("a", 2020, "star", True)]), 2020
    )
    with pytest.raises(ConstraintViolation):
        history.increment_actor_history(
            warehouse, frame(ACTOR_STATE_SCHEMA, [("a", 2021, "star", True)] * 2), 2021
        )


def test_history_restatement_matches_backfill_and_is_idempotent(
    warehouse, credits, odd_dir
):
    year_end = date(2020, 12, 31)
    credits_at_year_end = credits.filter(F.col("loaded_on") <= year_end)
    history.backfill_actor_history(
        warehouse, build_yearly_states(credits_at_year_end, 2020), 2020
    )
    assert history.restate_actor_history(warehouse, credits, 2020, year_end).count() > 0
    assert (
        history.restate_actor_history(warehouse, credits, 2020, year_end).count() == 0
    )
    stored_df = warehouse.table(history.ACTORS_HISTORY).read()
    assert_matches_sql(stored_df, ACTORS_HISTORY_BACKFILL, odd_dir)


def test_incremental_load_does_not_shuffle_stored_films(
    spark, warehouse, credits, as_if_large
):
    loader = build_actors_load(warehouse, credits)
    loader.load(2020)
    with recorded_work(spark) as execution:
        loader.load(2021)
    assert "films" not in set.union(*execution.shuffled_columns())


def test_overlapping_restatements_match_rebuild_without_double_counting(
    warehouse, frame
):
    def make_credit(actor, year, rating, load_year):
        return actor, year, "film", 1, rating, "id", date(load_year, 6, 1)

    initial_rows = [
        make_credit("a", 2017, 5.0, 2017),
        make_credit("a", 2018, 9.0, 2018),
    ]
    late_rows = [make_credit("a", 2018, 9.0, 2021), make_credit("b", 2019, None, 2021)]
    late_rows.append(make_credit("a", 2018, 3.0, 2022))
    loader = build_actors_load(warehouse, frame("actor_films", initial_rows))
    files_before = loader.load(2017).inputFiles()
    loader.load(2018, 2020)

    years = [2018, 2019, 2020]
    for received_rows, rewritten_years in [
        (late_rows[:2], years),
        (late_rows, years),
        (late_rows, []),
    ]:
        credits = frame("actor_films", initial_rows + received_rows)
        assert restate_snapshots(warehouse, credits) == rewritten_years
        rebuilt_df = build_actors_load(warehouse, credits).advance(None, 2017, 2020, 2)
        assert_rows(loader.table.read(), rebuilt_df)
    assert set(loader.table.read([2017]).inputFiles()) == set(files_before)


def test_restatement_handles_snapshots_with_different_load_cutoffs(warehouse, credits):
    assert restate_snapshots(warehouse, credits) == []
    for year in (2019, 2020):
        build_actors_load(warehouse, credits.filter(F.year("loaded_on") <= year)).load(
            year
        )
    loader = build_actors_load(warehouse, credits)
    for year in (2021, 2019):
        loader.load(year)
    assert restate_snapshots(warehouse, credits)
    assert_rows(loader.table.read(), loader.advance(None, 2019, 2021, 2))


def test_pagerank_leaves_only_its_result_in_scratch_folder(spark, credits):
    paths_before = get_scratch_folder(spark).glob("*")
    network.compute_actor_pagerank(credits, iterations=1)
    assert len(get_scratch_folder(spark).glob("*")) == len(paths_before) + 1


def test_large_multi_year_writes_use_multiple_tasks_per_bucket(
    warehouse, frame, monkeypatch
):
    def make_batch(year, load_year):
        return [
            (f"a{n}", year, "film", 1, 5.0, "id", date(load_year, 6, 1))
            for n in range(200)
        ]

    def assert_snapshots_written(rows, end_year, tasks_per_bucket):
        rebuilt_df = build_actors_load(warehouse, frame("actor_films", rows)).advance(
            None, 2015, end_year, None
        )
        assert_rows(loader.table.read(), rebuilt_df)
        files = loader.table.read([end_year]).inputFiles()
        assert len(files) == tasks_per_bucket * loader.table.buckets(end_year)
        footer = pq.read_metadata(files[0].removeprefix("file://"))
        assert footer.row_group(0).column(0).compression == "ZSTD"
        assert loader.table.read_bucketed(end_year).filter("actor = 'a7'").count() == 1

    monkeypatch.setattr(
        "snapmart.operators.dimensions.RECORDS_PER_TASK", 100, raising=False
    )
    initial_rows = make_batch(2015, 2015)
    late_rows = make_batch(2019, 2021)
    loader = build_actors_load(warehouse, frame("actor_films", initial_rows))
    for start_year, end_year in [(2015, 2017), (2018, 2020)]:
        loader.load(start_year, end_year)
        assert_snapshots_written(initial_rows, end_year, tasks_per_bucket=2)
    restate_snapshots(warehouse, frame("actor_films", late_rows * 2))
    assert_snapshots_written(initial_rows + late_rows * 2, 2020, tasks_per_bucket=3)


def test_reconciliation_materialises_each_history_once(spark, odd_dir):
    with recorded_work(spark) as execution:
        changes = queries.actors_history_reconciliation(spark, odd_dir)
    assert sum("streak_identifier" in plan for plan in execution.plans) == 2
    assert "Window" not in get_final_plan(changes)
    assert_matches_sql(changes, ACTORS_HISTORY_RECONCILIATION, odd_dir)


def test_restatement_reports_outcomes_without_shuffling_films(
    spark, tmp_path, as_if_large
):
    arrivals = [
        ("a", 2016, 2016),
        ("b", 2019, 2019),
        ("a", 2019, 2021),
        ("b", 2018, 2021),
    ]
    rows = [
        (actor, year, "film", 1, 5.0, "id", date(load_year, 6, 1))
        for actor, year, load_year in arrivals
    ]
    data_dir = write_inputs(tmp_path, actor_films=rows)
    restated_df = queries.actors_snapshot_restatement(spark, data_dir)
    with recorded_work(spark) as execution:
        outcomes = {row.outcome for row in restated_df.collect()}
    assert outcomes == {"kept", "updated", "inserted"}
    assert "films" not in set.union(*execution.shuffled_columns())
    assert_matches_sql(restated_df, ACTORS_SNAPSHOT_RESTATEMENT, data_dir)
