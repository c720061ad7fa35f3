"""Gap filling for sparse time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_with_zeros(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    end_period: Column | None = None,
) -> DataFrame:
    """Add a row of zeros for each missing period, from a key's first period through ``end_period``.

    ``df`` must have one row per key and period, so window size is bounded by the number of periods.
    All other columns must be numeric. By default, each key's series ends at its own last period.
    """
    next_period = F.lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    fill_end = F.coalesce(
        next_period - 1, F.col(period_col) if end_period is None else end_period
    )
    exploded_df = df.withColumn("_until", fill_end).withColumn(
        "_period", F.explode(F.sequence(period_col, "_until"))
    )
    is_original_row = F.col("_period") == F.col(period_col)
    filled_cols = {
        name: F.when(is_original_row, F.col(name)).otherwise(0)
        for name in df.columns
        if name not in (*keys, period_col)
    }
    return exploded_df.withColumns(filled_cols | {period_col: F.col("_period")}).select(
        *df.columns
    )
