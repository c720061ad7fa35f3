"""Season aggregates from deduplicated box scores (one row per game, team and player)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.operators.dimensions import DimensionSpec, dimension_as_of
from snapmart.operators.ranking import with_rank

_STATISTICS = ("pts", "reb", "ast")

PLAYER_DIMENSION = DimensionSpec(
    keys=("player_id",),
    period="season",
    fields=("games", *_STATISTICS),
    records="seasons",
    snapshot_period="current_season",
)


def compute_season_totals(box_scores: DataFrame) -> DataFrame:
    """Count games with playing time and sum the statistics per player and season."""
    return box_scores.groupBy("player_id", "season").agg(
        F.count_if(F.col("seconds_played") > 0).alias("games"),
        *(_sum_or_zero(name).alias(name) for name in _STATISTICS),
    )


def build_players_as_of(box_scores: DataFrame, season: int) -> DataFrame:
    """Build the cumulative player dimension as of ``season``, with seasons since last active."""
    players = dimension_as_of(
        compute_season_totals(box_scores), PLAYER_DIMENSION, season
    )
    seasons_idle = F.col("current_season") - F.element_at("seasons", -1).season
    return players.select(
        "player_id", "seasons", "is_active", seasons_idle.alias("seasons_idle")
    )


def compute_game_results(box_scores: DataFrame) -> DataFrame:
    """Compute points scored and conceded per team in games with a season and exactly two teams."""
    team_scores = box_scores.groupBy("game_id", "team_id").agg(
        _sum_or_zero("pts").alias("scored"), F.max("season").alias("season")
    )
    team_struct = F.struct("team_id", "scored")
    games = team_scores.groupBy("game_id").agg(
        F.max("season").alias("season"),
        F.count("*").alias("teams"),
        F.sum("scored").alias("total"),
        F.array(F.min(team_struct), F.max(team_struct)).alias("sides"),
    )
    return (
        games.filter((F.col("teams") == 2) & F.isnotnull("season"))
        .select("game_id", "season", "total", F.inline("sides"))
        .withColumn("conceded", F.col("total") - F.col("scored"))
        .drop("total")
    )


def compute_standings(box_scores: DataFrame) -> DataFrame:
    """Compute team standings per season, ranked by wins. Tied teams share a rank."""
    scored = F.col("scored")
    conceded = F.col("conceded")
    team_totals = (
        compute_game_results(box_scores)
        .groupBy("season", "team_id")
        .agg(
            F.count_if(scored > conceded).alias("wins"),
            F.count_if(scored == conceded).alias("draws"),
            F.count_if(scored < conceded).alias("losses"),
            F.sum(scored).alias("points_for"),
            F.sum(conceded).alias("points_against"),
        )
    )
    return with_rank(team_totals, "wins", within=["season"])


def _sum_or_zero(column: str) -> Column:
    return F.sum(F.zeroifnull(column))
