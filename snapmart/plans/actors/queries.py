"""Entry points for the actor jobs and reports, which read the input tables in ``data_dir``.

Jobs that write tables use a new scratch warehouse and load their upstream tables first.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.operators.dimensions import classify_by_average, collect_records
from snapmart.operators.history import (
    assign_streaks,
    backfill_history,
    diff_histories,
    find_history_violations,
    legacy_increment_history,
)
from snapmart.plans.actors import forecast, history, network, reports
from snapmart.plans.actors.dimension import (
    ACTOR_DIMENSION,
    FIRST_YEAR,
    QUALITY_CLASSIFICATION,
    build_actors_load,
    restate_snapshots,
    build_snapshot_as_of,
    build_states_as_of,
    filter_valid_credits,
    with_restatement_outcome,
    build_yearly_states,
)
from snapmart.plans.actors.history import ACTOR_HISTORY_SPEC
from snapmart.sources.inputs import read_input
from snapmart.sources.scratch import materialise
from snapmart.sources.warehouse import Warehouse


def film_quality_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each credit with the actor's mean rating and quality class for that year."""
    credits = _read_credits(spark, data_dir).drop("loaded_on")
    return classify_by_average(
        credits, ["actor", "year"], QUALITY_CLASSIFICATION, "mean_rating"
    )


def actor_year_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect credits into one sorted array per actor and year."""
    credits = _read_credits(spark, data_dir).dropna(subset=["actor", "year"])
    return collect_records(
        credits, ["actor", "year"], ACTOR_DIMENSION.record_fields, "films"
    )


def actors_as_of(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Rebuild the cumulative snapshot for ``year`` without reading earlier snapshots."""
    return build_snapshot_as_of(_read_credits(spark, data_dir), year)


def actors_yearly_load(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Incrementally load ``year`` into the ``actors`` table and return the new snapshot."""
    actors_load = build_actors_load(
        Warehouse.scratch(spark), _read_credits(spark, data_dir)
    )
    actors_load.load(year - 1)
    return actors_load.load(year)


def actors_snapshot_restatement(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Restate all snapshots built at year end for late-arriving credits and report the changes."""
    warehouse = Warehouse.scratch(spark)
    credits = _read_credits(spark, data_dir)
    is_late = F.col("loaded_on") > date(year, 12, 31)
    actors_load = build_actors_load(warehouse, credits.filter(~is_late))
    before = actors_load.load(FIRST_YEAR, year)
    restate_snapshots(warehouse, credits.filter(is_late))
    outcomes = (
        with_restatement_outcome(df, before, buckets)
        for df, buckets in actors_load.table.read_each_load()
    )
    return reduce(DataFrame.unionByName, outcomes)


def actor_change_streaks(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Flag class or activity changes and assign a streak number for each actor and year."""
    return assign_streaks(
        build_yearly_states(_read_credits(spark, data_dir), year), ACTOR_HISTORY_SPEC
    )


def actors_history_backfill(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Write and return the SCD Type 2 history of class and activity through ``year``."""
    snapshots = build_yearly_states(_read_credits(spark, data_dir), year)
    return history.backfill_actor_history(Warehouse.scratch(spark), snapshots, year)


def actors_history_increment(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Merge one year's snapshot into the stored history, and return the merged history."""
    warehouse = Warehouse.scratch(spark)
    credits = _read_credits(spark, data_dir)
    history.backfill_actor_history(
        warehouse, build_yearly_states(credits, year - 1), year - 1
    )
    return history.increment_actor_history(
        warehouse, build_states_as_of(credits, year), year
    )


def actors_history_increment_compat(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Run the legacy increment for reconciliation. It drops new actors and some unrated ones."""
    credits = _read_credits(spark, data_dir)
    previous_history = _materialise_history(credits, year - 1)
    return legacy_increment_history(
        previous_history, build_states_as_of(credits, year), ACTOR_HISTORY_SPEC, year
    )


def actors_history_audit(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Find gaps, overlaps and missing open records in the legacy increment's output."""
    return find_history_violations(
        actors_history_increment_compat(spark, data_dir, year), ACTOR_HISTORY_SPEC, year
    )


def actors_history_reconciliation(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Return the records that differ between the legacy increment and the correct history."""
    legacy_history = actors_history_increment_compat(spark, data_dir, year)
    return diff_histories(
        legacy_history,
        _materialise_history(_read_credits(spark, data_dir), year),
        ACTOR_HISTORY_SPEC,
    )


def actors_history_restatement(
    spark: SparkSession, data_dir: str, year: int = 2020
) -> DataFrame:
    """Restate the year-end history for late-arriving credits and return the changed records."""
    warehouse = Warehouse.scratch(spark)
    credits = _read_credits(spark, data_dir)
    year_end = date(year, 12, 31)
    on_time_credits = credits.filter(F.col("loaded_on") <= year_end)
    history.backfill_actor_history(
        warehouse, build_yearly_states(on_time_credits, year), year
    )
    return history.restate_actor_history(
        warehouse, credits, year, loaded_after=year_end
    )


def credit_prior_class(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Join each credit through ``year`` to the history record valid the year before the credit."""
    credits = filter_valid_credits(_read_credits(spark, data_dir)).filter(
        F.col("year") <= year
    )
    actor_history = _build_history_as_of(credits, year)
    return reports.with_prior_class(
        credits.select("actor", "year", "filmid", "rating"), actor_history
    )


def actor_class_transitions(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Count actors per year by quality class transition and activity status."""
    return reports.count_class_transitions(
        build_yearly_states(_read_credits(spark, data_dir), year)
    )


def actor_career_summary(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Summarise each actor's career span, film count, rating and best film from one snapshot."""
    return reports.summarise_careers(
        build_snapshot_as_of(_read_credits(spark, data_dir), year)
    )


def costar_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the most prolific actor."""
    return network.compute_degrees_of_separation(_read_credits(spark, data_dir))


def actor_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank in the co-star graph."""
    return network.compute_actor_pagerank(_read_credits(spark, data_dir))


def actor_rating_forecast(
    spark: SparkSession, data_dir: str, year: int = 2021
) -> DataFrame:
    """Return each actor's mean rating in ``year`` alongside a forecast from earlier years."""
    return forecast.backtest_ratings(_read_credits(spark, data_dir), year)


def _read_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "actor_films")


def _build_history_as_of(credits: DataFrame, year: int) -> DataFrame:
    return backfill_history(
        build_yearly_states(credits, year), ACTOR_HISTORY_SPEC, year
    )


def _materialise_history(credits: DataFrame, year: int) -> DataFrame:
    """Materialise the history so that it is computed once, in separate tasks.

    Spark runs co-partitioned branches of a union in the same task, so merging or comparing lazy
    histories would hold all of their sort buffers and hash tables in memory at once.
    """
    return materialise(_build_history_as_of(credits, year))
