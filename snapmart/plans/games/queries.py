"""Entry points for the box score jobs and reports, which read their inputs from ``data_dir``."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.functions.calendar import day_start
from snapmart.operators import checks
from snapmart.plans.games import box_scores, seasons
from snapmart.sources.inputs import read_input
from snapmart.sources.warehouse import Warehouse

# Each entry is (table, column, allowed values).
ENUMERATED_COLUMNS = (
    ("game_details", "start_position", ("G", "F", "C")),
    ("match_details", "did_win", ("0", "1")),
)


def game_details_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate box scores, keeping the most recently loaded row per game, team and player."""
    return box_scores.deduplicate_box_scores(_read_game_details(spark, data_dir))


def game_details_upsert(
    spark: SparkSession, data_dir: str, since: date = date(2022, 1, 1)
) -> DataFrame:
    """Write the rows loaded before ``since``, upsert the later rows, and return the merged table."""
    warehouse = Warehouse.scratch(spark)
    details = _read_game_details(spark, data_dir)
    is_incremental = F.col("loaded_at") >= day_start(since)
    box_scores.upsert_box_scores(warehouse, details.filter(~is_incremental))
    return box_scores.upsert_and_report(warehouse, details.filter(is_incremental))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key violations (duplicate or null keys) in the raw box scores."""
    return checks.find_key_violations(
        _read_game_details(spark, data_dir), box_scores.BOX_SCORE_KEY
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values outside the allowed set for each column in ``ENUMERATED_COLUMNS``."""
    violations = (
        checks.find_domain_violations(
            read_input(spark, data_dir, table), column, allowed
        ).select(F.lit(table).alias("table_name"), "*")
        for table, column, allowed in ENUMERATED_COLUMNS
    )
    return reduce(DataFrame.unionByName, violations)


def player_seasons_cumulated(
    spark: SparkSession, data_dir: str, season: int = 2022
) -> DataFrame:
    """Build the cumulative player dimension as of ``season``, with nested season totals."""
    return seasons.build_players_as_of(
        box_scores.get_latest_valid_records(_read_game_details(spark, data_dir)), season
    )


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's wins, draws, losses, points and rank per season."""
    return seasons.compute_standings(
        box_scores.get_latest_valid_records(_read_game_details(spark, data_dir))
    )


def _read_game_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "game_details")
