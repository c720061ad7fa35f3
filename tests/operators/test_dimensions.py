from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapmart.functions.tiers import Tier
from snapmart.operators.dimensions import (
    Classification,
    DimensionSpec,
    advance_dimension,
    attribute_snapshots,
    attributes_as_of,
    classify_by_average,
    dimension_as_of,
)
from tests.support import assert_rows, jan, count_shuffles

SIZE_CLASSIFICATION = Classification(
    "size", "amount", (Tier("large", 5), Tier("small"))
)
SHOPS_SPEC = DimensionSpec(
    ("shop",), "period", ("amount",), "sales", "as_of", (SIZE_CLASSIFICATION,)
)
SALES_SCHEMA = "shop string, period int, amount int"

sales_rows = st.lists(
    st.tuples(
        st.sampled_from([None, "a", "b"]),
        st.integers(1, 4),
        st.sampled_from([None, 1, 9]),
    ),
    min_size=4,
)


def test_classification_carries_forward_over_inactive_and_unrated_periods(frame):
    facts = frame(
        SALES_SCHEMA,
        [("a", 1, 9), ("a", 3, None), ("a", 4, 1), ("a", 5, 9), (None, 1, 1)],
    )
    snapshots = advance_dimension(None, facts, SHOPS_SPEC, 1, 4)
    assert_rows(
        snapshots.select("as_of", "size", "is_active", F.size("sales")),
        [
            (1, "large", True, 1),
            (2, "large", False, 1),
            (3, "large", True, 2),
            (4, "small", True, 3),
        ],
    )


def test_incremental_load_reads_history_only_from_previous_snapshot(frame):
    previous = dimension_as_of(frame(SALES_SCHEMA, [("a", 1, 9)]), SHOPS_SPEC, 1)
    facts = frame(
        SALES_SCHEMA, [("ignored", 1, 1), ("b", 2, 1), ("b", 2, None), ("b", 2, 1)]
    )
    assert_rows(
        advance_dimension(previous, facts, SHOPS_SPEC, 2, 2),
        [
            ("a", "large", [(1, 9)], False, 2),
            ("b", "small", [(2, None), (2, 1), (2, 1)], True, 2),
        ],
    )


@given(rows=sales_rows)
def test_incremental_loads_match_full_rebuild(frame, rows):
    facts, snapshot, incremental_rows = frame(SALES_SCHEMA, rows), None, []
    for period in range(1, 5):
        next_snapshot = advance_dimension(snapshot, facts, SHOPS_SPEC, period, period)
        snapshot = next_snapshot.checkpoint()
        incremental_rows += snapshot.collect()
    assert_rows(advance_dimension(None, facts, SHOPS_SPEC, 1, 4), incremental_rows)
    states = [
        (row.shop, row.as_of, row.size, row.is_active) for row in incremental_rows
    ]
    assert_rows(attribute_snapshots(facts, SHOPS_SPEC, 4), states)
    assert_rows(
        attributes_as_of(facts, SHOPS_SPEC, 3),
        [state for state in states if state[1] == 3],
    )


def test_supports_daily_periods(frame):
    facts = frame(
        "shop string, period date, amount int", [("a", jan(1), 9), ("a", jan(3), 1)]
    )
    expected = [
        (jan(1), "large", True),
        (jan(2), "large", False),
        (jan(3), "small", True),
    ]
    for snapshots in (
        advance_dimension(None, facts, SHOPS_SPEC, jan(1), jan(3)),
        attribute_snapshots(facts, SHOPS_SPEC, jan(3)),
    ):
        assert_rows(snapshots.select("as_of", "size", "is_active"), expected)


def test_full_rebuild_shuffles_once(frame):
    assert (
        count_shuffles(
            dimension_as_of(
                frame(SALES_SCHEMA, [("a", 1, 9), ("b", 2, 1)]), SHOPS_SPEC, 2
            )
        )
        == 1
    )


def test_null_keys_are_classified_as_a_group(frame):
    sales_df = frame(
        SALES_SCHEMA, [(None, 1, 2), (None, 1, 8), (None, 1, None), ("", 1, None)]
    )
    classified_df = classify_by_average(
        sales_df, ["shop", "period"], SIZE_CLASSIFICATION, "mean"
    )
    assert_rows(
        classified_df.select("shop", "mean", "size"),
        [(None, 5.0, "large")] * 3 + [("", None, None)],
    )
