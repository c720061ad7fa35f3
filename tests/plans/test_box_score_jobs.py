"""Tests for box score upserts: out-of-order batches, idempotency and partition rewrites."""

from datetime import datetime

from snapmart.plans.games import box_scores
from snapmart.sources.inputs import read_input
from tests.support import assert_rows


def test_upsert_handles_out_of_order_and_duplicate_batches(spark, warehouse, odd_dir):
    details = read_input(spark, odd_dir, "game_details")
    newer_df = details.filter("year(loaded_at) = 2022")
    older_df = details.filter("year(loaded_at) < 2022")
    for batch_df in (newer_df, older_df, older_df):
        box_scores.upsert_box_scores(warehouse, batch_df)
    stored_df = warehouse.table(box_scores.BOX_SCORES).read()
    assert_rows(
        stored_df.drop("load_year"), box_scores.get_latest_valid_records(details)
    )
    assert_rows(
        warehouse.table(box_scores.QUARANTINE).read(),
        [row for row in details.collect() if None in row[:3]],
    )


def test_correction_rewrites_only_affected_partitions(warehouse, frame):
    def make_box_score(game_id, points, load_year):
        return (
            game_id,
            1,
            1,
            2019,
            "name",
            "G",
            60,
            points,
            0,
            0,
            None,
            datetime(load_year, 6, 1),
        )

    table = warehouse.table(box_scores.BOX_SCORES)
    initial_df = frame(
        "game_details", [make_box_score(1, 10, 2019), make_box_score(2, 20, 2020)]
    )
    box_scores.upsert_box_scores(warehouse, initial_df)
    files_before = table.read([2020]).inputFiles()
    box_scores.upsert_box_scores(
        warehouse, frame("game_details", [make_box_score(1, 12, 2022)])
    )
    assert_rows(
        table.read().select("game_id", "pts", "load_year"),
        [(1, 12, 2022), (2, 20, 2020)],
    )
    assert table.read([2020]).inputFiles() == files_before
