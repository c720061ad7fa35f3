"""Map recommendations using item-to-item collaborative filtering.

Two maps are similar when the same players play them (cosine similarity). A map's score for a player
is its rating-weighted similarity to the maps they have played. Implicit ratings are vectors indexed
by map, so both steps are vector sums and need no pairwise comparison of players.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.operators.joins import broadcast_join, lookup_join
from snapmart.sources.scratch import materialise

_PLAYER_COLUMN = "player_gamertag"


def recommend_maps(
    details: DataFrame,
    matches: DataFrame,
    maps: DataFrame,
    cutoff_date: str,
    top: int = 5,
) -> DataFrame:
    """Rank each player's ``top`` maps among those played only by others before ``cutoff_date``."""
    ratings = materialise(
        _compute_implicit_ratings(details, matches, maps, cutoff_date)
    )
    # The aggregation leaves one row per map, so the unpartitioned window is cheap.
    map_index = materialise(
        ratings.groupBy("mapid")
        .agg(F.sqrt(F.sum(F.col("taste") ** 2)).alias("norm"))
        .withColumn("slot", F.row_number().over(Window.orderBy("mapid")) - 1)
    )
    indexed_ratings = broadcast_join(ratings, map_index, "mapid")
    similarities = materialise(
        _compute_map_similarities(indexed_ratings, map_index.count())
    )
    player_scores = (
        broadcast_join(indexed_ratings, similarities, "slot")
        .groupBy(_PLAYER_COLUMN)
        .agg(
            vector_to_array(Summarizer.sum(F.col("similar"), F.col("taste"))).alias(
                "scores"
            ),
            F.collect_set("slot").alias("played"),
        )
    )
    ranked_maps = F.sort_array(
        F.transform(
            "scores", lambda score, index: F.struct(-score, index.alias("slot"))
        )
    )
    top_unplayed = F.slice(F.array_except(ranked_maps["slot"], "played"), 1, top)
    recommendations = player_scores.select(
        _PLAYER_COLUMN, F.posexplode(top_unplayed).alias("position", "slot")
    )
    rank = (F.col("position") + 1).alias("place")
    return broadcast_join(recommendations, map_index, "slot").select(
        _PLAYER_COLUMN, rank, "mapid"
    )


def _compute_implicit_ratings(
    details: DataFrame, matches: DataFrame, maps: DataFrame, cutoff_date: str
) -> DataFrame:
    """Compute an implicit rating (``taste``) per player and map as log1p of the distinct plays."""
    training_matches = matches.filter(
        F.isnotnull("match_id") & (F.col("completion_date") < cutoff_date)
    )
    match_plays = broadcast_join(training_matches, maps.select("mapid"), "mapid")
    match_plays = match_plays.groupBy("match_id", "mapid").agg(
        F.count_distinct("completion_date").alias("plays")
    )
    players = details.select("match_id", _PLAYER_COLUMN).dropna().distinct()
    return (
        lookup_join(players, match_plays, ["match_id"], "inner")
        .groupBy(_PLAYER_COLUMN, "mapid")
        .agg(F.log1p(F.sum("plays")).alias("taste"))
    )


def _compute_map_similarities(indexed_ratings: DataFrame, num_maps: int) -> DataFrame:
    """Compute the cosine similarity matrix, with one row vector per map index (``slot``)."""
    entry = F.struct("slot", F.col("taste") / F.col("norm"))
    normalised_ratings = indexed_ratings.groupBy(_PLAYER_COLUMN).agg(
        F.map_from_entries(F.collect_list(entry)).alias("shares")
    )
    dense_ratings = F.transform(
        F.array_repeat(F.lit(0.0), num_maps),
        lambda zero, index: F.coalesce(F.try_element_at("shares", index), zero),
    )
    return (
        normalised_ratings.withColumn("vector", array_to_vector(dense_ratings))
        .select("vector", F.explode("shares").alias("slot", "share"))
        .groupBy("slot")
        .agg(Summarizer.sum(F.col("vector"), F.col("share")).alias("similar"))
    )
