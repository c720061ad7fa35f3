from pyspark.sql import functions as F

from snapmart.functions.tiers import assign_tier
from snapmart.plans.actors.dimension import QUALITY_CLASSIFICATION
from tests.support import assert_rows


def test_quality_tier_boundaries(frame):
    expected = [
        (8.000001, "star"),
        (8.0, "good"),
        (7.0, "good"),
        (6.999999, "average"),
        (6.0, "average"),
        (5.75, "bad"),
        (None, None),
    ]
    means_df = frame("mean double", expected)
    assert_rows(
        means_df.select(
            "mean", assign_tier(F.col("mean"), QUALITY_CLASSIFICATION.tiers)
        ),
        expected,
    )
