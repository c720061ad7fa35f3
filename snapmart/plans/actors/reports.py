"""Reports on actor snapshots and SCD Type 2 history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.operators.history import START, flag_changes, join_history_as_of
from snapmart.plans.actors.history import ACTOR_HISTORY_SPEC


def count_class_transitions(snapshots: DataFrame) -> DataFrame:
    """Count actors per year by quality class transition and activity status."""
    was_active = F.col("previous_is_active")
    is_active = F.col("is_active")
    status = (
        F.when(was_active.isNull(), "new")
        .when(was_active & is_active, "continuing")
        .when(is_active, "returned")
        .when(was_active, "paused")
        .otherwise("idle")
    )
    return (
        flag_changes(snapshots, ACTOR_HISTORY_SPEC)
        .groupBy(
            "current_year",
            F.col("previous_quality_class").alias("from_class"),
            F.col("quality_class").alias("to_class"),
            status.alias("status"),
        )
        .agg(F.count("*").alias("actors"))
    )


def summarise_careers(snapshot: DataFrame) -> DataFrame:
    """Summarise each actor's career from a snapshot's ``films`` array, without a shuffle.

    The rating is weighted by votes. Ties for best film are broken by the lowest film ID.
    """
    years = F.col("films.year")
    voted_films = F.filter(
        "films", lambda film: film.rating.isNotNull() & (film.votes > 0)
    )
    weighted_ratings = F.transform(
        voted_films, lambda film: film.rating.cast("double") * film.votes
    )
    film_sort_keys = F.transform(
        F.filter(
            "films", lambda film: film.rating.isNotNull() & film.filmid.isNotNull()
        ),
        lambda film: F.struct(
            (-film.rating).alias("order"), film.filmid.alias("filmid")
        ),
    )
    return snapshot.select(
        "actor",
        F.array_min(years).alias("first_year"),
        F.array_max(years).alias("last_year"),
        F.size(F.array_distinct(years)).alias("active_years"),
        F.size("films").cast("long").alias("film_count"),
        F.try_divide(_array_sum(weighted_ratings), _array_sum(voted_films.votes)).alias(
            "weighted_rating"
        ),
        F.array_min(film_sort_keys).filmid.alias("best_filmid"),
    )


def with_prior_class(credits: DataFrame, history: DataFrame) -> DataFrame:
    """Add the actor's state in the year before each credit, avoiding leakage from that film."""
    joined = join_history_as_of(
        credits, history, ACTOR_HISTORY_SPEC, F.col("year") - 1, "prior"
    )
    return joined.select(
        *credits.columns,
        F.col("prior.quality_class").alias("prior_class"),
        F.col("prior.is_active").alias("prior_active"),
        F.col("prior")[START].alias("prior_since"),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
