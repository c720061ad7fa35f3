"""Deduplication to one complete row per key. Null is treated as a regular key value.

Both operators reduce each key to one row per input partition before the shuffle, so a hot key
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(
    df: DataFrame, keys: Sequence[str], prefer: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row for each key, ordered by ``prefer``.

    Ties are broken by the non-key columns, ascending with nulls last. The result is therefore
    deterministic regardless of input order or task retries.
    """
    tie_breakers = [
        F.col(name).asc_nulls_last() for name in df.columns if name not in keys
    ]
    if not tie_breakers:
        return df.distinct()
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*prefer, *tie_breakers)
    )
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") == 1)
        .drop("_position")
    )


def deduplicate_with_counts(
    df: DataFrame, keys: Sequence[str], count_col: str = "copies"
) -> DataFrame:
    """Keep the row that sorts first per key, like :func:`deduplicate`, with the key's row count."""
    value_cols = [name for name in df.columns if name not in keys]
    sort_key = F.struct(
        *(
            expr
            for name in value_cols
            for expr in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
        )
    )
    grouped = df.groupBy(*keys).agg(
        F.min(sort_key).alias("_least"), F.count("*").alias(count_col)
    )
    flattened = grouped.withColumns(
        {name: F.col("_least")[name] for name in value_cols}
    )
    return flattened.select(*df.columns, count_col)
