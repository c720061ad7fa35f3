"""Shared test helpers for comparing results, running DuckDB and inspecting query plans."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from snapmart.operators.joins import ROWS_PER_SALT_SETTING
from snapmart.session import settings
from snapmart.sources import loads
from snapmart.sources.inputs import SCHEMAS

LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    ROWS_PER_SALT_SETTING: 20,
}
"""Forces large-input code paths by disabling auto-broadcast and lowering the salting threshold."""


def jan(day: int) -> date:
    return date(2023, 1, day)


def parse_timestamp(text: str) -> datetime:
    """Parse a string such as ``01-31 09:00`` as a timestamp in 2023."""
    return datetime.fromisoformat(f"2023-{text}")


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table for a DDL schema or input table name, padding short rows with nulls."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def write_inputs(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def plain(value):
    """Recursively convert rows, structs and arrays to tuples."""
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value


def in_order(rows: Iterable) -> list[tuple]:
    return sorted(map(plain, rows), key=_sort_key)


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    actual, expected = (
        in_order(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    diffs = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert not diffs, f"{len(diffs)} rows differ, first (actual, expected): {diffs[0]}"
    assert len(actual) == len(expected)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_matches_relation(df, connect_duckdb(data_dir).sql(sql))


def assert_matches_relation(df: DataFrame, expected: duckdb.DuckDBPyRelation) -> None:
    """Assert that a DataFrame matches a DuckDB relation's column names, types and rows."""
    schema = from_arrow_schema(
        expected.limit(0).arrow().schema, prefer_timestamp_ntz=True
    )
    assert df.dtypes == [
        (column.name, column.dataType.simpleString()) for column in schema
    ]
    assert_rows(df, expected.fetchall())


def get_final_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffles in a query's final physical plan."""
    return len(re.findall(r"- Exchange ", get_final_plan(df)))


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of a DataFrame's rows in its largest partition."""
    row_counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


@dataclass
class ExecutionMetrics:
    """Plans and scan metrics for a block's SQL executions, read from Spark's status store.

    Attributes:
        plans: The final physical plan description of each execution.
        scans: A (description, row count) pair for each file scan.
    """

    plans: list[str] = field(default_factory=list)
    scans: list[tuple[str, int]] = field(default_factory=list)

    def rows_read(self, location: str = "") -> int:
        return sum(row_count for scan, row_count in self.scans if location in scan)

    def shuffled_columns(self) -> list[set[str]]:
        """Return the input column names of each shuffle."""
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(self.plans)
        )
        return [set(re.findall(r"(\w+)#", columns)) for columns in shuffle_inputs]


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield an ``ExecutionMetrics`` that is populated when the block exits."""
    store = spark._jsparkSession.sharedState().statusStore()
    metrics = ExecutionMetrics()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run_marker_query() -> int:
        spark.range(1).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList().last().executionId()

    first_execution_id = run_marker_query() + 1
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield metrics
    for execution_id in range(first_execution_id, run_marker_query()):
        metrics.plans.append(
            store.execution(execution_id).get().physicalPlanDescription()
        )
        raw_metrics = store.executionMetrics(execution_id).mkString("|")
        metric_values = dict(
            entry.split(" -> ", 1) for entry in raw_metrics.split("|") if entry
        )
        for node in as_list(store.planGraph(execution_id).allNodes()):
            if node.name().startswith("Scan parquet"):
                metric_ids = {
                    m.name(): m.accumulatorId() for m in as_list(node.metrics())
                }
                row_count = metric_values.get(
                    str(metric_ids["number of output rows"]), "0"
                )
                metrics.scans.append((node.desc(), int(row_count.replace(",", ""))))


class Stopped(Exception):
    """Raised to simulate a job crash."""


def crash_before_commit(pattern: str):
    """Simulate a crash between write and commit if the load directory has a matching entry."""
    original_finish = loads.finish

    def commit_or_crash(table, load):
        if (table / load.name).glob(pattern):
            raise Stopped
        original_finish(table, load)

    return mock.patch.object(loads, "finish", commit_or_crash)


def crash_after_commit():
    """Simulate a crash immediately after the next load is committed."""
    original_finish = loads.finish

    def commit_and_crash(table, load):
        original_finish(table, load)
        raise Stopped

    return mock.patch.object(loads, "finish", commit_and_crash)


def _sort_key(value):
    if isinstance(value, tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.6g}")
    return (0, 0) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return (
        isinstance(left, float)
        and isinstance(right, float)
        and math.isclose(left, right)
    )
