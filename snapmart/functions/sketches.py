"""Mergeable, bounded-size sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH_LG_K = 14
"""2^14 buckets give a standard error of 0.8%. Small sets take far less space and are near exact."""


def build_hll_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch of at most 16 KB.

    Values are hashed first because the sketch supports few input types and ignores empty strings.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_LG_K
    )


def build_theta_sketch(column: str) -> Column:
    """Build a theta sketch of at most 256 KB. Unlike HyperLogLog, it supports intersection."""
    return F.theta_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_LG_K
    )
