"""Ranking operators that preserve ties and avoid sorting all rows in a single task.

The input is read twice, so scores must be deterministic. Counts, integer sums and their ratios are
safe; materialise floating-point sums first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def leaders(df: DataFrame, score_col: str) -> DataFrame:
    """Return the rows with the highest score, or no rows if every score is null."""
    return df.filter(F.col(score_col) == df.agg(F.max(score_col)).scalar())


def with_rank(
    df: DataFrame, score_col: str, within: Sequence[str] = (), top: int | None = None
) -> DataFrame:
    """Add the rank as ``place``: one plus the number of higher-scoring rows in the same group.

    Ranks are computed on each group's distinct scores and joined back, so no task sorts a whole
    group. If ``top`` is set, only ranks up to ``top`` are returned, and each task emits at most
    that many scores per group. Rows with a null score or a null ``within`` column are dropped.
    """
    rank_window = Window.partitionBy(*within).orderBy(F.desc(score_col))
    score_counts_df = (
        df.dropna(subset=[*within, score_col]).groupBy(*within, score_col).count()
    )
    if top is not None:
        score_counts_df = score_counts_df.withColumn(
            "_nth", F.rank().over(rank_window)
        ).filter(F.col("_nth") <= top)
    rank = F.sum("count").over(rank_window) - F.col("count") + 1
    ranks_df = score_counts_df.select(*within, score_col, rank.alias("place"))
    if top is not None:
        ranks_df = ranks_df.filter(F.col("place") <= top)
    can_broadcast = top is not None and not within
    joined_df = df.join(
        F.broadcast(ranks_df) if can_broadcast else ranks_df, [*within, score_col]
    )
    return joined_df.select(*df.columns, F.col("place").cast("int"))
