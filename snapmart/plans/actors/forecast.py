"""Forecast an actor's mean rating for a year from their earlier films."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.operators.learning import fit_regression
from snapmart.plans.actors.dimension import filter_valid_credits

_LOWEST_RATING, _HIGHEST_RATING = 1.0, 10.0
_RECENT_YEARS = 3

# Smoothing pseudo-count: add this many films at a prior rating that the model learns.
_PRIOR_FILMS = 2


def build_rating_features(credits_df: DataFrame) -> DataFrame:
    """Return the mean rating per actor and rated year, with features built from earlier years.

    Each actor's first rated year is excluded.
    """
    yearly_df = (
        filter_valid_credits(credits_df)
        .filter(F.isnotnull("rating"))
        .groupBy("actor", "year")
        .agg(F.sum("rating").alias("points"), F.count("*").alias("films"))
    )
    actor_window = Window.partitionBy("actor").orderBy("year")
    career_window = actor_window.rowsBetween(Window.unboundedPreceding, -1)
    career_rating = F.sum("points").over(career_window) / F.sum("films").over(
        career_window
    )
    features = [career_rating]
    for window in (career_window, actor_window.rowsBetween(-_RECENT_YEARS, -1)):
        smoothed_count = F.sum("films").over(window) + _PRIOR_FILMS
        features += [
            F.sum("points").over(window) / smoothed_count,
            _PRIOR_FILMS / smoothed_count,
        ]
    return yearly_df.select(
        "actor",
        "year",
        (F.col("points") / F.col("films")).alias("actual_rating"),
        career_rating.alias("career_rating"),
        F.array(*features).alias("features"),
    ).filter(F.isnotnull("career_rating"))


def backtest_ratings(credits_df: DataFrame, year: int) -> DataFrame:
    """Train on the years before ``year`` and return that year's actual and predicted ratings.

    The model predicts the residual from the career mean. With no training data, the prediction
    falls back to that mean.
    """
    features_df = build_rating_features(credits_df.filter(F.col("year") <= year))
    residual = F.col("actual_rating") - F.col("career_rating")
    model = fit_regression(
        features_df.filter(F.col("year") < year), "features", residual
    )
    prediction = F.col("career_rating") + model.value("features")
    clipped_prediction = F.least(
        F.greatest(prediction, F.lit(_LOWEST_RATING)), F.lit(_HIGHEST_RATING)
    )
    return features_df.filter(F.col("year") == year).select(
        "actor", "actual_rating", clipped_prediction.alias("predicted_rating")
    )
