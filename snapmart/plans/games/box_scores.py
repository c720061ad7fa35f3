"""The ``game_details`` table, which holds the latest record per game, team and player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.operators.checks import any_null
from snapmart.operators.dedup import deduplicate
from snapmart.operators.upsert import upsert_by_priority, with_merge_outcome
from snapmart.sources.inputs import SCHEMAS
from snapmart.sources.tables import TableSpec
from snapmart.sources.warehouse import Warehouse

BOX_SCORE_KEY = ("game_id", "team_id", "player_id")

BOX_SCORES = TableSpec(
    name="game_details",
    schema=f"{SCHEMAS['game_details']}, load_year int",
    key=BOX_SCORE_KEY,
    partition="load_year",
)
QUARANTINE = TableSpec("game_details_quarantine", SCHEMAS["game_details"])


def deduplicate_box_scores(box_scores: DataFrame) -> DataFrame:
    """Keep the most recently loaded row per key, grouping null IDs like any other value."""
    return deduplicate(box_scores, BOX_SCORE_KEY, _latest_first_order())


def get_latest_valid_records(box_scores: DataFrame) -> DataFrame:
    """Return the most recently loaded row per key, excluding rows with a null key column."""
    return deduplicate_box_scores(box_scores.filter(~any_null(BOX_SCORE_KEY)))


def upsert_box_scores(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert new, reloaded and corrected rows, keeping the most recently loaded row per key.

    Only year partitions that receive a row or contain an incoming key are rewritten. Rows with a
    null key column are quarantined. The upsert is idempotent for both tables.
    """
    table = warehouse.table(BOX_SCORES)
    quarantine = warehouse.table(QUARANTINE)
    has_null_key = any_null(BOX_SCORE_KEY)
    quarantine.append(updates.filter(has_null_key).exceptAll(quarantine.read()))

    valid_updates = updates.filter(~has_null_key).withColumn(
        "load_year", F.year("loaded_at")
    )
    update_keys = valid_updates.select(*BOX_SCORE_KEY).distinct()
    affected_rows = (
        table.read()
        .join(update_keys, update_keys.columns, "left_semi")
        .unionByName(valid_updates)
    )
    years = [
        row.load_year for row in affected_rows.select("load_year").distinct().collect()
    ]
    table.replace(
        upsert_by_priority(
            table.read(years), valid_updates, BOX_SCORE_KEY, _latest_first_order()
        ),
        years,
    )


def upsert_and_report(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Upsert a batch and return the resulting table with the merge outcome for each key."""
    table = warehouse.table(BOX_SCORES)
    previous_df = table.read()
    upsert_box_scores(warehouse, updates)
    return with_merge_outcome(
        table.read().drop("load_year"), previous_df, updates, BOX_SCORE_KEY
    )


def _latest_first_order() -> list[Column]:
    return [F.desc("loaded_at")]
