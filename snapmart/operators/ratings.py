"""Player Elo ratings from two-team match results, updated once per rating period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.operators.joins import Salting
from snapmart.sources.scratch import materialise, temporary_folder


def elo_ratings(
    appearances_df: DataFrame,
    initial_rating: float = 1500.0,
    k_factor: float = 32.0,
    scale: float = 400.0,
) -> DataFrame:
    """Compute each ``player``'s final Elo ``rating`` and number of ``appearances``.

    A team's rating is its players' mean rating before the period. Each player's update is
    proportional to the mean residual (actual minus expected score) of their teams.

    Periods depend on earlier ones, so they run sequentially, each as a distributed job; only the
    list of periods is collected. Each new rating is tagged with the player's next active period,
    so a period updates only its own players. Ratings and results are never broadcast, since that
    would collect all of them to the driver over the course of the run.

    Args:
        appearances_df: Rows of ``period``, ``match``, ``player`` and whether their team ``won``.
        initial_rating: Starting rating for every player.
        k_factor: Maximum rating change in one period.
        scale: Rating difference that corresponds to 10:1 odds.
    """
    won = F.col("won")
    rating = F.col("rating")
    residual = F.col("surprise")
    rating_diff = F.avg(F.when(won, rating)) - F.avg(F.when(~won, rating))
    winner_residual = (1 / (1 + F.pow(10.0, rating_diff / scale))).alias("surprise")
    mean_residual = F.coalesce(
        F.avg(F.when(won, residual).otherwise(-residual)), F.lit(0.0)
    )
    updated_rating = (F.max(rating) + k_factor * mean_residual).alias("rating")

    spark = appearances_df.sparkSession
    with temporary_folder(spark) as temp_dir:
        staged_df = materialise(appearances_df, temp_dir)
        periods = sorted(
            row.period for row in staged_df.select("period").distinct().collect()
        )
        player_salting, match_salting = (
            Salting.measure([staged_df], [key]) for key in ("player", "match")
        )
        player_periods_df = staged_df.select("player", "period").distinct()
        next_period = F.lead("period").over(
            Window.partitionBy("player").orderBy("period")
        )
        # Sort before writing so each period's scans can skip the Parquet pages of other periods.
        schedule_df = materialise(
            player_periods_df.withColumn("due", next_period).orderBy("period"), temp_dir
        )
        results_df = materialise(
            staged_df.orderBy("period", "match", "player"), temp_dir
        )

        def append_ratings(new_ratings_df: DataFrame) -> DataFrame:
            path = (temp_dir / "ratings").path
            new_ratings_df.sortWithinPartitions("due").write.parquet(
                path, mode="append"
            )
            return spark.read.schema(new_ratings_df.schema).parquet(path)

        grouped_by_player = staged_df.groupBy("player")
        initial_aggs = F.lit(float(initial_rating)).alias("rating"), F.min(
            "period"
        ).alias("due")
        rating_history_df = append_ratings(grouped_by_player.agg(*initial_aggs))
        for period in periods:
            is_current_period = F.col("period") == period
            period_results_df, ratings_df = results_df.filter(
                is_current_period
            ), rating_history_df.filter(F.col("due") == period)
            rated_results_df = player_salting.merge_join(period_results_df, ratings_df)
            residuals_df = rated_results_df.groupBy("match").agg(winner_residual)
            rating_history_df = append_ratings(
                ratings_df.drop("due")
                .unionByName(
                    match_salting.merge_join(period_results_df, residuals_df),
                    allowMissingColumns=True,
                )
                .unionByName(
                    schedule_df.filter(is_current_period), allowMissingColumns=True
                )
                .groupBy("player")
                .agg(updated_rating, F.max("due").alias("due"))
            )
        final_ratings_df = (
            rating_history_df.filter(F.isnull("due")).drop("due").hint("merge")
        )
        return materialise(
            final_ratings_df.join(
                grouped_by_player.agg(F.count("*").alias("appearances")), "player"
            )
        )
