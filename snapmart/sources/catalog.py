"""Register data files in the catalog to expose bucketing to Spark and tables to other jobs.

All tables created here are external, so dropping one never deletes its files.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapmart.sources.folders import Folder

_OWNER_PROPERTY = "snapmart.layout"
_VIEW = "VIEW"


class BucketSpec(NamedTuple):
    """The columns to bucket and sort by, and the number of buckets."""

    keys: Sequence[str]
    count: int


def write_bucketed(
    rows: DataFrame,
    target: Folder,
    buckets: BucketSpec,
    partition: str | None,
    **options: str,
) -> None:
    """Write bucketed Parquet files.

    If the input is not partitioned to match the buckets, each task writes one file per bucket.
    """
    writer = rows.write.bucketBy(buckets.count, *buckets.keys).sortBy(*buckets.keys)
    with _temporary_table_name(rows.sparkSession) as name:
        writer.saveAsTable(
            name, "parquet", partitionBy=partition, path=target.path, **options
        )


def read_buckets(folder: Folder, schema: StructType, buckets: BucketSpec) -> DataFrame:
    """Read a folder of bucketed files with its bucketing metadata available to the optimiser."""
    with _temporary_table_name(folder.spark) as name:
        _create_external_table(name, _bucketed_layout_ddl(schema, buckets), folder)
        return folder.spark.table(name)


def publish_bucketed_table(
    name: str, folder: Folder, schema: StructType, buckets: BucketSpec
) -> None:
    """Create or update the external table ``name`` to point at a folder of bucketed files.

    As with any Parquet table, sessions that have already read it must run ``REFRESH TABLE``.

    Raises:
        ValueError: The name belongs to a table that was not published by this module.
    """
    spark = folder.spark
    layout = _bucketed_layout_ddl(schema, buckets)
    published_layout = _get_published_layout(spark, name)
    if published_layout == layout:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_literal(folder.path)}")
    elif published_layout:
        spark.sql(f"DROP {_VIEW if published_layout == _VIEW else 'TABLE'} {name}")
    _create_external_table(name, layout, folder)


def publish_folders(
    database: str,
    table_folder: Folder,
    schema: StructType,
    partition_cols: Sequence[str],
    live_partitions: Sequence[str],
    query_template: str,
) -> None:
    """Publish a table as a view over only its live partitions, switched in a single statement.

    Args:
        partition_cols: Partition columns in directory order, such as ``load`` and a date.
        live_partitions: Partition paths to expose, relative to the table folder.
        query_template: The view's SQL, with a ``{stored}`` placeholder for the live rows.

    Raises:
        ValueError: The name belongs to a table that was not published by this module.
    """
    spark = table_folder.spark
    digest = hashlib.sha256(table_folder.path.encode()).hexdigest()[:8]
    view = qualified(database, table_folder.name)
    published_layout = _get_published_layout(spark, view)
    backing_table = qualified(database, f"{table_folder.name}_files_{digest}")
    partitioning = ", ".join(map(qualified, partition_cols))
    _create_external_table(
        backing_table,
        f"({schema.toDDL()}) USING parquet PARTITIONED BY ({partitioning})",
        table_folder,
    )

    registered = {
        row[0] for row in spark.sql(f"SHOW PARTITIONS {backing_table}").collect()
    }
    if new_partitions := set(live_partitions) - registered:
        spark.sql(
            f"ALTER TABLE {backing_table} ADD {' '.join(map(_partition_clause, new_partitions))}"
        )
    path_expr = " || '/' || ".join(
        f"'{column}=' || string({qualified(column)})" for column in partition_cols
    )
    is_live = (
        f"{path_expr} IN ({', '.join(map(_quote_literal, live_partitions))})"
        if live_partitions
        else "false"
    )
    view_sql = query_template.format(
        stored=f"(SELECT * FROM {backing_table} WHERE {is_live})"
    )
    if published_layout:
        spark.sql(f"ALTER VIEW {view} AS {view_sql}")
    else:
        spark.sql(
            f"CREATE VIEW {view} TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{_VIEW}') AS {view_sql}"
        )
    if stale_partitions := registered - set(live_partitions):
        spark.sql(
            f"ALTER TABLE {backing_table} DROP {', '.join(map(_partition_clause, stale_partitions))}"
        )


def query_database(spark: SparkSession, database: str, question: str) -> DataFrame:
    """Run a SQL query against a database in an isolated session with the caller's settings."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.catalog.setCurrentDatabase(qualified(database))
    return session.sql(question)


def qualified(*names: str) -> str:
    """Build a qualified SQL identifier by quoting each name and joining them with dots."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. DataFrames read from it stay valid."""
    name = f"snapmart_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _get_published_layout(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    layout = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
        _OWNER_PROPERTY
    )
    if layout is None:
        raise ValueError(f"{name} already names another table")
    return layout


def _create_external_table(name: str, layout: str, folder: Folder) -> None:
    folder.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {layout} LOCATION {_quote_literal(folder.path)} "
        f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = {_quote_literal(layout)})"
    )


def _bucketed_layout_ddl(schema: StructType, buckets: BucketSpec) -> str:
    keys = ", ".join(map(qualified, buckets.keys))
    clustering = (
        f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets.count} BUCKETS"
    )
    return f"({schema.toDDL()}) USING parquet {clustering}"


def _partition_clause(folder: str) -> str:
    pairs = (segment.split("=", 1) for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{qualified(name)} = {_quote_literal(v)}' for name, v in pairs)})"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
