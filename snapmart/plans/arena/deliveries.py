"""Incremental loads of match details delivered as raw CSV lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.text import parse_csv_fields, parse_unsigned_int
from snapmart.operators.checks import any_null
from snapmart.operators.dedup import deduplicate
from snapmart.operators.upsert import get_new_records, with_merge_outcome
from snapmart.plans.arena.exports import TYPED_SCHEMAS, with_numbers
from snapmart.sources.bucketed import BucketedTableSpec
from snapmart.sources.inputs import SCHEMAS
from snapmart.sources.scratch import materialise
from snapmart.sources.tables import Table, TableSpec
from snapmart.sources.warehouse import Warehouse

PLAYER_KEY = ("match_id", "player_gamertag")
FIELDS = (
    *PLAYER_KEY,
    "player_total_kills",
    "player_total_deaths",
    "did_win",
    "team_id",
)
LINE_KEY = ("file_name", "line_no")

DELIVERED_DETAILS = TableSpec(
    "delivered_match_details",
    f"file_name string, line_no bigint, {TYPED_SCHEMAS['match_details']}",
)
INGEST_QUARANTINE = TableSpec(
    "delivered_match_details_quarantine",
    f"{SCHEMAS['match_detail_lines']}, status string",
)
CURRENT_DETAILS = BucketedTableSpec(
    "current_match_details", SCHEMAS["match_details"], "match_id"
)
MERGE_QUARANTINE = TableSpec(
    "current_match_details_quarantine", INGEST_QUARANTINE.schema
)


def parse_detail_lines(lines: DataFrame) -> DataFrame:
    """Parse each line independently, adding six string columns and a ``status``.

    The status is the first match among blank, malformed, header, no_key, bad_number and ok.
    """

    def is_invalid_number(name: str) -> Column:
        return F.isnotnull(name) & parse_unsigned_int(name).isNull()

    fields = F.col("_fields")
    has_invalid_number = (
        is_invalid_number("player_total_kills")
        | is_invalid_number("player_total_deaths")
        | ~F.col("did_win").isin("0", "1")
    )
    status = (
        F.when(F.col("raw_line") == "", "blank")
        .when(fields.isNull(), "malformed")
        .when(fields == F.lit(list(FIELDS)), "header")
        .when(any_null(PLAYER_KEY), "no_key")
        .when(has_invalid_number, "bad_number")
        .otherwise("ok")
    )
    return (
        lines.withColumn("_fields", parse_csv_fields(F.col("raw_line"), len(FIELDS)))
        .withColumns(
            {name: F.get(fields, position) for position, name in enumerate(FIELDS)}
        )
        .withColumn("status", status)
        .drop("_fields")
    )


def ingest_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append valid lines as typed rows and quarantine invalid ones, skipping lines already stored.

    Returns the status of every line, with typed values for the valid ones.
    """
    parsed = materialise(parse_detail_lines(lines))
    is_valid = F.col("status") == "ok"
    typed = with_numbers(
        parsed.select(
            *LINE_KEY, "status", *(F.when(is_valid, F.col(n)).alias(n) for n in FIELDS)
        )
    )
    rejected = parsed.filter(F.col("status").isin("malformed", "no_key", "bad_number"))
    _append_new_lines(warehouse.table(DELIVERED_DETAILS), typed.filter(is_valid))
    _append_new_lines(warehouse.table(INGEST_QUARANTINE), rejected)
    return typed


def upsert_match_details(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Upsert new and corrected records into the bucketed match details table.

    The latest line for a key replaces all existing rows with that key. Values remain strings, so
    only lines that are malformed or lack a key are quarantined. Returns the merged table with each
    row's ``outcome``.
    """
    parsed = materialise(parse_detail_lines(lines))
    rejected = parsed.filter(F.col("status").isin("malformed", "no_key"))
    _append_new_lines(warehouse.table(MERGE_QUARANTINE), rejected)

    accepted = parsed.filter(F.col("status").isin("ok", "bad_number"))
    latest = deduplicate(
        accepted, PLAYER_KEY, [F.desc(name) for name in LINE_KEY]
    ).select(*FIELDS)
    table = warehouse.bucketed(CURRENT_DETAILS)
    before = table.read_splittable()
    table.overwrite_keys(latest, PLAYER_KEY)
    return with_merge_outcome(table.read_splittable(), before, accepted, PLAYER_KEY)


def _append_new_lines(table: Table, lines: DataFrame) -> None:
    table.append(get_new_records(lines, table.read(), LINE_KEY))
