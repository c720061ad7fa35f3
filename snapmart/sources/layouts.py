"""Write the same data in several sort orders and measure the storage footprint of each."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.session import settings, run_concurrently
from snapmart.sources.tables import Table, TableSpec
from snapmart.sources.warehouse import Warehouse

ROWS_PER_SORT = 500_000
"""Number of rows one task can sort in memory, assuming a few hundred bytes per row."""

_MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def estimate_sort_partitions(row_count: int) -> int:
    """Estimate the partitions needed to sort ``row_count`` rows without spilling to disk."""
    return max(1, math.ceil(row_count / ROWS_PER_SORT))


def write_layouts(
    warehouse: Warehouse,
    spec: TableSpec,
    df: DataFrame,
    layouts: Mapping[str, Sequence[str]],
) -> dict[str, Table]:
    """Write one ``<table>_<layout>`` table per layout, sorting each file by the layout's columns.

    Sorting within files is enough for compression and avoids a shuffle. ``df`` is computed once,
    for the first layout; the other layouts are sorted from that table's files. ``df`` should have
    at least :func:`estimate_sort_partitions` partitions.
    """

    def write_layout(layout: str, source_df: DataFrame) -> Table:
        table = warehouse.table(replace(spec, name=f"{spec.name}_{layout}"))
        table.replace(source_df.sortWithinPartitions(*layouts[layout]))
        return table

    first_layout, *other_layouts = layouts
    base_table = write_layout(first_layout, df)
    spark = warehouse.spark
    # Spark sizes scan partitions by bytes, but sorted rows can compress to as little as a byte each.
    default_partitions = int(
        spark.conf.get(_MIN_SCAN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    with settings(
        spark,
        {
            _MIN_SCAN_PARTITIONS_SETTING: max(
                default_partitions, estimate_sort_partitions(base_table.read().count())
            )
        },
    ):
        other_tables = run_concurrently(
            spark, lambda layout: write_layout(layout, base_table.read()), other_layouts
        )
    return dict(zip(layouts, [base_table, *other_tables]))


def read_layouts(
    tables: Mapping[str, Table],
    aggregate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``aggregate`` to each layout table and union the results with a ``layout`` column.

    Aggregating each table is cheaper than grouping their union by layout: Spark aggregates
    directly from the columnar scan, without first converting every record to a row.
    """
    return _union_layouts(tables, lambda table: aggregate(table.read()))


def list_layout_files(tables: Mapping[str, Table]) -> DataFrame:
    """List the path and size of each layout's data files, excluding markers and checksums."""
    return _union_layouts(tables, Table.data_files)


def footprints(tables: Mapping[str, Table]) -> DataFrame:
    """Return the row count, data file count and total size in bytes of each layout."""

    def compute_footprint(table: Table) -> DataFrame:
        file_stats_df = table.data_files().agg(
            F.count("*").alias("file_count"),
            F.coalesce(F.sum("size_bytes"), F.lit(0)).alias("total_size_bytes"),
        )
        return file_stats_df.select(
            table.read().agg(F.count("*")).scalar().alias("row_count"), "*"
        )

    return _union_layouts(tables, compute_footprint)


def _union_layouts(
    tables: Mapping[str, Table], read: Callable[[Table], DataFrame]
) -> DataFrame:
    layout_dfs = (
        read(table).select(F.lit(name).alias("layout"), "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, layout_dfs)
