"""Upsert operators for merging a source batch into a target table.

Target rows are joined against the source keys only. As long as those keys are small enough to
broadcast, unmatched target rows pass through without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.operators.dedup import deduplicate
from snapmart.operators.joins import fits_broadcast, lookup_join


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other_df``. Null keys never match."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_semi").select(
        *df.columns
    )


def exclude_matching_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df`` (left anti join)."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti").select(
        *df.columns
    )


def get_new_records(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one source row for each key missing from the target. Key comparison is null-safe."""
    key_struct = F.struct(*keys).alias("_key")
    target_keys_df = target_df.select(key_struct)
    source_keys_df = source_df.select(key_struct)
    if not fits_broadcast(target_keys_df) and fits_broadcast(source_keys_df):
        # An anti join cannot broadcast its left side, so it would shuffle every target key.
        target_keys_df = target_keys_df.join(
            F.broadcast(source_keys_df), "_key", "left_semi"
        )
    flagged_df = source_df.withColumn("_is_new", F.lit(True))
    combined_df = flagged_df.unionByName(
        target_keys_df.select("_key.*"), allowMissingColumns=True
    )
    deduplicated_df = deduplicate(
        combined_df, keys, prefer=[F.asc_nulls_first("_is_new")]
    )
    return deduplicated_df.filter("_is_new").drop("_is_new")


def overwrite_keys(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop all target rows whose key exists in the source, then append the source rows."""
    return exclude_matching_keys(target_df, source_df, keys).unionByName(source_df)


def upsert_by_priority(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
) -> DataFrame:
    """Upsert into a table with one row per key, keeping the first row according to ``order_by``.

    Source and target rows are ranked together, so batches can arrive in any order.
    """
    source_keys_df = source_df.select(*keys).distinct()
    unmatched_df = target_df.join(source_keys_df, list(keys), "left_anti").select(
        *target_df.columns
    )
    candidates_df = source_df.unionByName(
        target_df.join(source_keys_df, list(keys), "left_semi")
    )
    return unmatched_df.unionByName(deduplicate(candidates_df, keys, order_by))


def with_merge_outcome(
    merged_df: DataFrame,
    previous_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Add ``outcome`` to a merged table: whether a row's key was kept, updated or inserted."""
    source_keys_df = source_df.select(*keys, F.lit(False).alias("_existed"))
    matched_keys_df = semi_join(previous_df, source_df, keys).select(
        *keys, F.lit(True).alias("_existed")
    )
    outcomes_df = (
        source_keys_df.union(matched_keys_df)
        .groupBy(*keys)
        .agg(
            F.when(F.bool_or("_existed"), "updated")
            .otherwise("inserted")
            .alias("outcome")
        )
    )
    outcome = F.coalesce("outcome", F.lit("kept")).alias("outcome")
    return lookup_join(merged_df, outcomes_df, keys).select(*merged_df.columns, outcome)
