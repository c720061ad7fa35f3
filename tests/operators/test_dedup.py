from pyspark.sql import functions as F

from snapmart.operators.dedup import deduplicate_with_counts, deduplicate
from tests.support import assert_rows, get_final_plan

SCHEMA = "key int, a int, b string"
ROWS = [
    (1, 7, "a"),
    (1, None, "a"),
    (1, 3, None),
    (1, 3, "z"),
    (None, 1, "x"),
    (None, 1, "x"),
]


def test_keeps_smallest_row_per_key_regardless_of_input_order(frame):
    for df in (frame(SCHEMA, ROWS), frame(SCHEMA, ROWS[::-1]).repartition(3)):
        assert_rows(deduplicate(df, ["key"]), [(1, 3, "z"), (None, 1, "x")])
        assert_rows(
            deduplicate_with_counts(df, ["key"]), [(1, 3, "z", 4), (None, 1, "x", 2)]
        )


def test_preferred_ordering_takes_precedence_over_tiebreaker(frame):
    deduplicated = deduplicate(frame(SCHEMA, ROWS), ["key"], prefer=[F.desc("a")])
    assert_rows(deduplicated, [(1, 7, "a"), (None, 1, "x")])


def test_deduplicates_rows_with_only_key_columns(frame):
    df = frame("key int", ROWS)
    assert_rows(deduplicate(df, ["key"]), [(1,), (None,)])
    assert_rows(deduplicate_with_counts(df, ["key"]), [(1, 4), (None, 2)])


def test_drops_duplicates_before_shuffle(frame):
    pre_shuffle_plan = get_final_plan(deduplicate(frame(SCHEMA, ROWS), ["key"])).split(
        "Exchange"
    )[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan
