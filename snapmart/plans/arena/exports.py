"""Read the game's five exports, parse their numeric columns and load them as typed tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.text import parse_unsigned_int
from snapmart.session import run_concurrently
from snapmart.sources.csv_files import read_csv, write_csv
from snapmart.sources.inputs import SCHEMAS, read_input
from snapmart.sources.tables import TableSpec
from snapmart.sources.warehouse import Warehouse

NUMERIC_COLUMNS = ("player_total_kills", "player_total_deaths", "did_win", "count")

TYPED_SCHEMAS = {
    "arena_matches": SCHEMAS["arena_matches"],
    "match_details": (
        "match_id string, player_gamertag string, player_total_kills int, "
        "player_total_deaths int, did_win int, team_id string"
    ),
    "medals_matches_players": "match_id string, player_gamertag string, medal_id string, count int",
    "medals": SCHEMAS["medals"],
    "maps": SCHEMAS["maps"],
}

BAD_VALUES = TableSpec(
    "match_bad_values",
    "table_name string, column_name string, bad_value string, row_count bigint",
)


class Exports(NamedTuple):
    """The five exported tables. Every column in the raw exports is a string."""

    arena_matches: DataFrame
    match_details: DataFrame
    medals_matches_players: DataFrame
    medals: DataFrame
    maps: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> Exports:
        return cls._make(read_input(spark, data_dir, name) for name in cls._fields)

    @classmethod
    def from_csv(
        cls, spark: SparkSession, csv_dir: str, single_line: bool = False
    ) -> Exports:
        """Read each ``<csv_dir>/<table>.csv``, either a file or a directory of files with headers.

        Set ``single_line`` to make the three large tables splittable, but only if their values
        contain no line breaks. Descriptions in the lookup tables may still span lines.
        """

        def read_table(name: str) -> DataFrame:
            splittable = single_line and name not in ("medals", "maps")
            return read_csv(spark, f"{csv_dir}/{name}.csv", SCHEMAS[name], splittable)

        return cls._make(run_concurrently(spark, read_table, cls._fields))

    def to_csv(self, csv_dir: str) -> None:
        """Write the five CSV directories that :meth:`from_csv` reads."""
        run_concurrently(
            self.maps.sparkSession,
            lambda name: write_csv(getattr(self, name), f"{csv_dir}/{name}.csv"),
            self._fields,
        )

    def typed(self) -> Exports:
        """Return the tables with their numeric columns parsed as integers."""
        return Exports(*map(with_numbers, self))


def with_numbers(table: DataFrame) -> DataFrame:
    """Parse an exported table's numeric columns as integers, setting invalid values to null."""
    return table.withColumns(
        {name: parse_unsigned_int(name) for name in _get_numeric_columns(table)}
    )


def load_typed_tables(warehouse: Warehouse, exports: Exports) -> None:
    """Overwrite the five typed tables and the table of invalid numeric values."""
    typed_tables = [
        (_get_typed_spec(name), table)
        for name, table in exports.typed()._asdict().items()
    ]
    warehouse.replace_all([*typed_tables, (BAD_VALUES, count_invalid_values(exports))])


def count_invalid_values(exports: Exports) -> DataFrame:
    """Count occurrences of each non-empty, unparseable value in the numeric columns."""
    unpivoted = _union_by_name(
        table.withColumn("table_name", F.lit(name)).unpivot(
            "table_name", _get_numeric_columns(table), "column_name", "bad_value"
        )
        for name, table in exports._asdict().items()
        if _get_numeric_columns(table)
    )
    return (
        unpivoted.filter(
            (F.col("bad_value") != "") & parse_unsigned_int("bad_value").isNull()
        )
        .groupBy("table_name", "column_name", "bad_value")
        .agg(F.count("*").alias("row_count"))
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute per-column control totals to reconcile the stored typed tables with the source.

    ``total`` is the sum of values for an integer column, or the sum of lengths for a string column.
    """
    totals = _union_by_name(
        _compute_column_totals(name, warehouse.table(_get_typed_spec(name)).read())
        for name in Exports._fields
    )
    join_keys = ["table_name", "column_name"]
    invalid_counts = (
        warehouse.table(BAD_VALUES)
        .read()
        .groupBy(*join_keys)
        .agg(F.sum("row_count").alias("bad"))
    )
    return totals.join(invalid_counts, join_keys, "left").select(
        *join_keys,
        "row_count",
        "null_count",
        F.zeroifnull("bad").alias("bad_count"),
        "total",
    )


def _compute_column_totals(table_name: str, table: DataFrame) -> DataFrame:
    def build_column_stats(column: str) -> Column:
        value = F.col(column) if column in NUMERIC_COLUMNS else F.length(column)
        return F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
            F.coalesce(F.sum(value), F.lit(0)).alias("total"),
        )

    summary = table.agg(
        F.array(*map(build_column_stats, table.columns)).alias("figures")
    )
    return summary.select(F.lit(table_name).alias("table_name"), F.inline("figures"))


def _get_typed_spec(table_name: str) -> TableSpec:
    return TableSpec(table_name, TYPED_SCHEMAS[table_name])


def _get_numeric_columns(table: DataFrame) -> list[str]:
    return [name for name in table.columns if name in NUMERIC_COLUMNS]


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
