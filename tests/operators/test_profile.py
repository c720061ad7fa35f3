from pyspark.sql import functions as F

from snapmart.operators import profile
from tests.support import assert_rows


def test_cardinality_counts_empty_strings_and_ignores_nulls(frame):
    df = frame("a string, b int", [("",), ("x",), ("x",), ("X",), (None,)])
    assert_rows(profile.cardinalities(df, ["a", "b"]), [("a", 3), ("b", 0)])
    assert_rows(profile.estimated_cardinalities(df, ["a", "b"]), [("a", 3), ("b", 0)])


def test_high_cardinality_estimate_is_within_three_percent(spark):
    estimate = profile.estimated_cardinalities(spark.range(300_000), ["id"]).first()
    assert abs(estimate.distinct_estimate / 300_000 - 1) < 0.03


def test_finds_heavy_hitters_at_exact_threshold_among_rare_values(spark):
    remainder = F.col("id") % 100
    value = (
        F.when(remainder == 0, -1)
        .when(remainder == 1, None)
        .when(F.col("id") < 202, -2)
    )
    df = spark.range(0, 20_000, 1, 7).select(value.otherwise(F.col("id")).alias("key"))
    assert_rows(
        profile.find_heavy_hitters(df, ["key"], 0.01),
        [("key", "-1", 200), ("key", None, 200)],
    )
