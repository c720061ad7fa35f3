"""The ``actors_history_scd`` table: SCD Type 2 history of actor quality class and active status.

The table is partitioned by as-of year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.history import (
    HistorySpec,
    backfill_history,
    diff_histories,
    increment_history,
)
from snapmart.operators.upsert import overwrite_keys, semi_join
from snapmart.plans.actors.dimension import (
    QUALITY_CLASSIFICATION,
    filter_valid_credits,
    build_yearly_states,
)
from snapmart.plans.cumulative import read_snapshot
from snapmart.sources.scratch import materialise
from snapmart.sources.tables import TableSpec
from snapmart.sources.warehouse import Warehouse

ACTOR_HISTORY_SPEC = HistorySpec(
    keys=("actor",), period="current_year", tracked=("quality_class", "is_active")
)

ACTORS_HISTORY = TableSpec(
    name="actors_history_scd",
    schema=(
        "actor string, quality_class string, is_active boolean, start_date int, end_date int, "
        "current_year int"
    ),
    key=("actor", "start_date"),
    partition="current_year",
    allowed={QUALITY_CLASSIFICATION.name: QUALITY_CLASSIFICATION.labels},
)


def backfill_actor_history(
    warehouse: Warehouse, snapshots_df: DataFrame, year: int
) -> DataFrame:
    """Backfill the history from all snapshots through ``year`` and return the written partition."""
    table = warehouse.table(ACTORS_HISTORY)
    table.replace(backfill_history(snapshots_df, ACTOR_HISTORY_SPEC, year), [year])
    return table.read([year])


def increment_actor_history(
    warehouse: Warehouse, snapshot_df: DataFrame, year: int
) -> DataFrame:
    """Merge the snapshot for ``year`` into the previous year's history and write the result."""
    table = warehouse.table(ACTORS_HISTORY)
    previous_df = read_snapshot(table, year - 1)
    table.replace(
        increment_history(previous_df, snapshot_df, ACTOR_HISTORY_SPEC, year), [year]
    )
    return table.read([year])


def restate_actor_history(
    warehouse: Warehouse, credits_df: DataFrame, year: int, loaded_after: date
) -> DataFrame:
    """Restate the stored history for ``year`` to include late-arriving credits.

    Only actors with a late credit are recomputed. Returns the removed and added SCD versions.
    """
    table = warehouse.table(ACTORS_HISTORY)
    stored_df = read_snapshot(table, year)
    eligible_df = filter_valid_credits(credits_df).filter(F.col("year") <= year)
    affected_credits_df = semi_join(
        eligible_df,
        eligible_df.filter(F.col("loaded_on") > loaded_after),
        ACTOR_HISTORY_SPEC.keys,
    )
    restated_df = materialise(
        backfill_history(
            build_yearly_states(affected_credits_df, year), ACTOR_HISTORY_SPEC, year
        )
    )
    table.replace(
        overwrite_keys(stored_df, restated_df, ACTOR_HISTORY_SPEC.keys), [year]
    )
    return diff_histories(
        semi_join(stored_df, restated_df, ACTOR_HISTORY_SPEC.keys),
        restated_df,
        ACTOR_HISTORY_SPEC,
    )
