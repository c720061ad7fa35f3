"""Predict which team wins a match from its players' results on earlier days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.operators.joins import lookup_join
from snapmart.operators.learning import fit_classifier
from snapmart.sources.scratch import materialise, temporary_folder

# Smoothing pseudo-counts: the number of average games added to each player's history. Wins depend
# on teammates, so they are noisier than kills and deaths and need a stronger prior.
_PRIOR_GAMES = {"win_margin": 5, "kill_ratio": 1}


def compute_prior_form(appearances: DataFrame) -> DataFrame:
    """Compute smoothed form per player and day from all earlier days; 0 is average or unknown."""
    daily_stats = appearances.groupBy("player_gamertag", "played_on").agg(
        F.count("*").alias("games"),
        F.sum(F.col("won").cast("double") - 0.5).alias("win_margin"),
        F.sum(F.log1p("kills") - F.log1p("deaths")).alias("kill_ratio"),
    )
    player_window = Window.partitionBy("player_gamertag").orderBy("played_on")
    history_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
    form_columns = (
        F.zeroifnull(
            F.sum(name).over(history_window)
            / (F.sum("games").over(history_window) + prior)
        ).alias(name)
        for name, prior in _PRIOR_GAMES.items()
    )
    return daily_stats.select("player_gamertag", "played_on", *form_columns)


def build_team_features(appearances: DataFrame) -> DataFrame:
    """Build each team's ``won`` label and ``features``: its form and log size minus its opponent's."""
    join_keys = ["player_gamertag", "played_on"]
    team_stats = (
        lookup_join(appearances, compute_prior_form(appearances), join_keys, "inner")
        .groupBy("match_id", "team_id", "played_on", "won")
        .agg(
            *(F.avg(name).alias(name) for name in _PRIOR_GAMES),
            F.log(F.count("*")).alias("size"),
        )
    )

    def diff_from_opponent(name: str) -> Column:
        opponent_value = F.sum(name).over(Window.partitionBy("match_id")) - F.col(name)
        return F.col(name) - opponent_value

    features = F.array(*map(diff_from_opponent, [*_PRIOR_GAMES, "size"])).alias(
        "features"
    )
    return team_stats.select("match_id", "team_id", "played_on", "won", features)


def backtest_wins(appearances: DataFrame, cutoff_date: str) -> DataFrame:
    """Train on matches before ``cutoff_date`` and predict the rest.

    The win probabilities of opposing teams sum to 1.
    """
    with temporary_folder(appearances.sparkSession) as temp_dir:
        examples = materialise(build_team_features(materialise(appearances, temp_dir)))
    is_training = F.col("played_on") < cutoff_date
    model = fit_classifier(
        examples.filter(is_training), "features", F.col("won"), intercept=False
    )
    probability = model.probability("features").alias("win_probability")
    return examples.filter(~is_training).select(
        "match_id", "team_id", "won", probability
    )
