"""Graph metrics for the co-star network, in which actors are connected by shared films."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.graph import shortest_path_lengths, compute_pagerank
from snapmart.sources.scratch import materialise, temporary_folder


def compute_degrees_of_separation(credits_df: DataFrame) -> DataFrame:
    """Compute each actor's degrees of separation from the actor with the most films.

    Ties for the most films are broken by actor name, ascending.
    """
    with temporary_folder(credits_df.sparkSession) as temp_dir:
        edges_df = materialise(_get_actor_film_edges(credits_df), temp_dir)
        source_actor_df = (
            edges_df.groupBy("actor").count().orderBy(F.desc("count"), "actor").limit(1)
        )
        return shortest_path_lengths(source_actor_df, edges_df, "actor", "filmid")


def compute_actor_pagerank(
    credits_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each actor's PageRank centrality over the actor-film graph."""
    with temporary_folder(credits_df.sparkSession) as temp_dir:
        edges_df = materialise(_get_actor_film_edges(credits_df), temp_dir)
        scores_df = compute_pagerank(edges_df, "actor", "filmid", iterations, damping)
    return scores_df.withColumnRenamed("groups", "film_count")


def _get_actor_film_edges(credits_df: DataFrame) -> DataFrame:
    return credits_df.select("actor", "filmid").dropna().distinct()
