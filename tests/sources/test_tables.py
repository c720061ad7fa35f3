from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from snapmart.operators.checks import ConstraintViolation
from snapmart.sources import loads
from snapmart.sources.tables import TableSpec
from tests.support import assert_rows, count_shuffles

GRADES_SPEC = TableSpec(
    "grades",
    "year int, name string, grade string",
    key=("year", "name"),
    partition="year",
    allowed={"grade": ("good", "bad")},
)
INITIAL_ROWS = [(1, "a", "good"), (2, "a", None)]

without_key = pytest.mark.parametrize(
    "spec", [replace(GRADES_SPEC, key=())], ids=["no key"]
)


@pytest.fixture
def spec():
    return GRADES_SPEC


@pytest.fixture
def table(warehouse, frame, spec):
    table = warehouse.table(spec)
    table.replace(frame(GRADES_SPEC.schema, INITIAL_ROWS))
    return table


def test_missing_table_is_created_empty_with_declared_schema(warehouse):
    df = warehouse.table(GRADES_SPEC).read()
    assert df.dtypes == [("year", "int"), ("name", "string"), ("grade", "string")]
    assert df.collect() == []
    with pytest.raises(ConstraintViolation, match="holds"):
        warehouse.table(replace(GRADES_SPEC, schema="year int, name int, grade string"))


def test_partition_overwrite_preserves_other_partitions(table, frame):
    table.replace(frame(GRADES_SPEC.schema, [(2, "b", "bad")]), [2])
    assert_rows(table.read(), [(1, "a", "good"), (2, "b", "bad")])
    assert all("year=1" in path for path in table.read([1]).inputFiles())


def test_overwrite_with_no_rows_commits_empty_partitions(table, frame):
    table.replace(frame(GRADES_SPEC.schema, []), [2, 3])
    assert table.partitions() == [1, 2, 3]
    assert_rows(table.read(), INITIAL_ROWS[:1])
    assert_rows(table.read([3]), [])


def test_overwrite_can_read_from_target_table(table):
    table.replace(table.read().withColumn("grade", F.lit("bad")))
    assert_rows(table.read(), [(1, "a", "bad"), (2, "a", "bad")])


@pytest.mark.parametrize(
    ("rows", "partitions"),
    [
        pytest.param([(2, "b", "good"), (2, "b", "bad")], [2], id="repeated key"),
        pytest.param([(2, None, "good")], [2], id="null key"),
        pytest.param([(2, "b", "great")], [2], id="value not allowed"),
        pytest.param([(1, "b", "good")], [2], id="other partition"),
        pytest.param([(None, "b", "good")], None, id="null partition"),
    ],
)
def test_invalid_rows_are_rejected_without_modifying_table(
    table, frame, rows, partitions
):
    with pytest.raises(ConstraintViolation):
        table.replace(frame(GRADES_SPEC.schema, rows), partitions)
    assert_rows(table.read(), INITIAL_ROWS)


def test_missing_column_raises_instead_of_defaulting_to_null(table):
    with pytest.raises(PySparkException, match="grade"):
        table.replace(table.read().drop("grade"))


def test_load_without_commit_marker_is_ignored(table, frame, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(loads, "finish", lambda *_: None)
        table.replace(frame(GRADES_SPEC.schema, [(2, "lost", None), (3, "lost", None)]))
    assert table.partitions() == [1, 2]
    table.replace(frame(GRADES_SPEC.schema, [(3, "c", None)]))
    assert_rows(table.read(), [*INITIAL_ROWS, (3, "c", None)])


def test_sql_reads_current_rows_by_table_name(warehouse, table, frame):
    table.replace(frame(GRADES_SPEC.schema, [(2, "b", "bad")]))
    assert_rows(warehouse.sql("SELECT name FROM Grades WHERE year = 2"), [("b",)])


def test_append_to_keyed_table_is_rejected(table, frame):
    with pytest.raises(ConstraintViolation, match="has a key"):
        table.append(frame(GRADES_SPEC.schema, INITIAL_ROWS[:1]))
    assert_rows(table.read(), INITIAL_ROWS)


@without_key
def test_tagged_write_is_idempotent(table, frame):
    for _ in range(2):
        table.append(frame(GRADES_SPEC.schema, [(2, "b", None)]), tag="delivery-7")
    assert_rows(table.read(), [*INITIAL_ROWS, (2, "b", None)])
    assert_rows(table.read_tagged("delivery-7"), [(2, "b", None)])
    assert_rows(table.read_except("delivery-7"), INITIAL_ROWS)
    assert table.partitions("delivery-7") == [2]


@without_key
def test_compaction_rewrites_only_fragmented_partitions(table, frame):
    original_files = table.read([1]).inputFiles()
    table.append(frame(GRADES_SPEC.schema, [(2, "b", None)]))
    table.compact(max_loads=2)
    assert_rows(table.read(), [*INITIAL_ROWS, (2, "b", None)])
    assert table.read([1]).inputFiles() == original_files
    assert len(table.read([2]).inputFiles()) == 1


def test_obsolete_paths_match_unreferenced_files(warehouse, table, frame):
    for name in "bc":
        table.replace(frame(GRADES_SPEC.schema, [(2, name, None)]))
    obsolete_paths = tuple(
        path.removeprefix("file:") for path in warehouse.obsolete_paths()
    )
    all_files = map(
        str, Path(table.folder.path.removeprefix("file:")).rglob("*.parquet")
    )
    live_files = {
        row.path.removeprefix("file:") for row in table.data_files().collect()
    }
    assert {
        path for path in all_files if not path.startswith(obsolete_paths)
    } == live_files
    assert sum("_finished" in path for path in obsolete_paths) == 1


def test_read_each_load_preserves_bucketing_and_skips_replaced_partitions(
    warehouse, frame
):
    table = warehouse.table(replace(GRADES_SPEC, bucket_by=("name",)))
    table.replace(
        frame(GRADES_SPEC.schema, [(year, "a", "good") for year in (1, 2, 3, 4)]),
        buckets=2,
    )
    table.replace(frame(GRADES_SPEC.schema, [(3, "b", "bad")]))
    table.replace(frame(GRADES_SPEC.schema, []), [4], buckets=3)
    (first_df, second_df, third_df), bucket_counts = zip(*table.read_each_load())
    assert bucket_counts == (2, None, 3)
    assert_rows(first_df, [(1, "a", "good"), (2, "a", "good")])
    assert_rows(second_df, [(3, "b", "bad")])
    assert_rows(third_df, [])
    assert count_shuffles(first_df.groupBy("name").count()) == 0
