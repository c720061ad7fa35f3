from pyspark.sql import functions as F

from snapmart.operators.series import fill_with_zeros
from tests.support import assert_rows


def test_gaps_are_zero_filled_from_first_period_per_key(frame):
    rows = [("a", 1, 5), ("a", 3, 7), ("b", 2, 9)]
    totals_df = frame("key string, week int, total int", rows)
    assert_rows(fill_with_zeros(totals_df, ["key"], "week"), [*rows, ("a", 2, 0)])
    assert_rows(
        fill_with_zeros(totals_df, ["key"], "week", F.lit(3)),
        [*rows, ("a", 2, 0), ("b", 3, 0)],
    )
