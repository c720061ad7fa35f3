import pytest
from pyspark.sql import functions as F

from snapmart.operators import upsert
from snapmart.session import settings
from tests.support import assert_rows, get_final_plan

SCHEMA = "version int, key string"


def test_batch_overwrites_all_existing_rows_with_matching_keys(frame):
    existing_df = frame(SCHEMA, [(1, "a"), (2, "a"), (1, "b"), (1, "b"), (1, None)])
    batch_df = frame(SCHEMA, [(0, "a"), (0, "c")])
    merged_df = upsert.overwrite_keys(existing_df, batch_df, ["key"])
    assert_rows(
        upsert.with_merge_outcome(merged_df, existing_df, batch_df, ["key"]),
        [(0, "a", "updated"), (0, "c", "inserted"), (1, None, "kept")]
        + [(1, "b", "kept")] * 2,
    )


def test_upsert_does_not_overwrite_newer_row_with_stale_version(frame):
    existing_df = frame(SCHEMA, [(2, "a"), (2, "b")])
    batch_df = frame(SCHEMA, [(1, "a"), (3, "b")])
    merged_df = upsert.upsert_by_priority(
        existing_df, batch_df, ["key"], [F.desc("version")]
    )
    assert_rows(merged_df, [(2, "a"), (3, "b")])


@pytest.mark.parametrize(
    "threshold", [-1, 5_000], ids=["shuffled", "narrowed by broadcast"]
)
def test_get_new_records_excludes_existing_keys_and_deduplicates(
    spark, frame, threshold
):
    existing_df = spark.range(10_000).selectExpr("nullif(string(id), '0') AS key")
    batch_df = frame(SCHEMA, [(1, "7"), (1, None), (2, "new"), (1, "new")])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        new_df = upsert.get_new_records(batch_df, existing_df, ["key"])
        assert ("LeftSemi" in get_final_plan(new_df)) == (threshold > 0)
    assert_rows(new_df, [(1, "new")])
