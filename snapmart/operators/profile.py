"""Column profiling: cardinality and heavy-hitter detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.functions.sketches import build_hll_sketch


def cardinalities(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact ``distinct_count`` of non-null values per ``column_name`` in one scan."""
    counts_df = rows.agg(*(F.count_distinct(name).alias(name) for name in columns))
    return counts_df.unpivot([], list(columns), "column_name", "distinct_count")


def estimated_cardinalities(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute a HyperLogLog ``distinct_estimate`` per ``column_name``.

    Each task shuffles only one small sketch per column.
    """
    estimates_df = rows.agg(
        *(F.hll_sketch_estimate(build_hll_sketch(name)).alias(name) for name in columns)
    )
    return estimates_df.unpivot([], list(columns), "column_name", "distinct_estimate")


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find each column's values that occur in at least a ``min_support`` fraction of the rows.

    Returns one row per ``column_name`` and ``key_value`` (cast to string, nulls included).

    The first pass keeps ``2 / min_support`` counters per column, which rules out false negatives.
    The second counts only those candidates, so memory is bounded and ``row_count`` is exact.
    """
    strings_df = rows.select(*(F.col(name).cast("string") for name in columns))
    candidates = dict(
        zip(columns, strings_df.freqItems(list(columns), min_support / 2).first())
    )

    def build_candidate_entry(name: str) -> Column:
        values = [value for value in candidates[name] if value is not None]
        entry = F.struct(
            F.lit(name).alias("column_name"), F.col(name).alias("key_value")
        )
        return F.when(F.isnull(name) | F.col(name).isin(values), entry)

    counts_df = (
        strings_df.select(F.inline(F.array(*map(build_candidate_entry, columns))))
        .dropna(subset=["column_name"])
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.filter(
        F.col("row_count") / rows.agg(F.count("*")).scalar() >= min_support
    )
