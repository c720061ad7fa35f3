import pytest
from pyspark.sql import functions as F

from snapmart.operators import joins
from snapmart.session import settings
from snapmart.sources.scratch import materialise
from tests.support import assert_rows, get_final_plan, largest_task_share


@pytest.fixture
def sixteen_tasks(spark, as_if_large):
    conf_overrides = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf_overrides):
        yield


def make_skewed_facts(spark, hot_key, payload):
    """Return 2,000 fact rows, 75% of which have `hot_key` as their join key."""
    key = F.when(F.col("id") % 4 == 0, F.col("id")).otherwise(F.lit(hot_key))
    return spark.range(0, 2000, 1, 40).select(
        key.alias("key"), F.expr(payload).alias("payload")
    )


def labels(spark):
    return spark.range(1000).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("label")
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, as_if_large, how):
    facts = (
        make_skewed_facts(spark, 1, "id")
        .union(make_skewed_facts(spark, -1, "id"))
        .coalesce(4)
    )
    joined_df = joins.lookup_join(facts, labels(spark), ["key"], how)
    assert_rows(joined_df, facts.join(labels(spark), "key", how))
    assert "_salt" in get_final_plan(joined_df)


@pytest.mark.parametrize(
    ("hot_key", "payload"),
    [(1, "id"), (None, "id"), (1, "0"), (1, "map(id, id)")],
    ids=["key", "null", "copies", "maps"],
)
def test_lookup_join_distributes_hot_key_across_tasks(
    spark, sixteen_tasks, hot_key, payload
):
    facts = make_skewed_facts(spark, hot_key, payload)
    assert largest_task_share(facts.join(labels(spark), "key", "left")) > 0.75
    assert largest_task_share(joins.lookup_join(facts, labels(spark), ["key"])) < 0.3


def test_lookup_join_is_correct_when_hot_keys_exceed_limit(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    facts = spark.range(500).select((F.col("id") % 5).alias("key"), "id")
    assert_rows(
        joins.lookup_join(facts, labels(spark), ["key"]),
        facts.join(labels(spark), "key"),
    )


def test_measuring_skew_on_another_dataframe_does_not_change_result(spark, as_if_large):
    facts = make_skewed_facts(spark, 1, "id").coalesce(2)
    other_facts = make_skewed_facts(spark, 4, "id").coalesce(2)
    joined_df = joins.lookup_join(facts, labels(spark), ["key"], measure_on=other_facts)
    assert_rows(joined_df, facts.join(labels(spark), "key", "left"))


def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, as_if_large, monkeypatch
):
    facts = make_skewed_facts(spark, 1, "id").coalesce(2)
    lookup_df = materialise(labels(spark))
    assert "SortMergeJoin" not in get_final_plan(
        joins.broadcast_join(facts, lookup_df, "key")
    )
    monkeypatch.setattr(joins, "CATALOGUE_BYTES", 100)
    assert "SortMergeJoin" in get_final_plan(
        joins.broadcast_join(facts, lookup_df, "key")
    )


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(labels(spark), labels(spark), ["key"], "full")


def test_many_to_many_join_distributes_hot_keys_from_different_inputs(
    frame, sixteen_tasks
):
    def make_input(column, key_counts):
        rows = [(key, n) for key, count in key_counts.items() for n in range(count)]
        return frame(f"key int, {column} int", rows)

    a = make_input("a", {1: 2, 2: 1, 3: 1, 4: 99, None: 3})
    b = make_input("b", {1: 200, 2: 3, 3: 2, None: 3})
    c = make_input("c", {1: 3, 2: 150, 3: 2, 4: 99, None: 3})
    joined_df = joins.many_to_many_join([a, b, c], ["key"])
    assert_rows(joined_df, a.join(b, "key").join(c, "key"))
    assert largest_task_share(joined_df) < 0.3


def test_many_to_many_join_distributes_duplicates_from_single_partition(
    spark, sixteen_tasks
):
    duplicates_df = spark.range(0, 900, 1, 1).selectExpr("id % 1 AS key", "id % 1 AS a")
    right_df = spark.range(3).selectExpr("id % 1 AS key", "id AS b")
    joined_df = joins.many_to_many_join([duplicates_df, right_df], ["key"])
    assert_rows(joined_df, [(0, 0, b) for b in range(3)] * 900)
    assert "Sort [xxhash64" in get_final_plan(joined_df)
    assert largest_task_share(joined_df) < 0.3


def test_many_to_many_join_distributes_hot_key_across_requested_tasks(
    spark, as_if_large
):
    a, b = (
        spark.range(n).selectExpr("id % 1 AS key", f"id AS n{n}") for n in (2000, 3)
    )
    joined_df = joins.many_to_many_join([a, b], ["key"], tasks=50)
    assert_rows(joined_df, a.join(b, "key"))
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 40


@pytest.mark.parametrize("evenly", [False, True])
def test_salting_is_deterministic_when_retry_reorders_rows(frame, as_if_large, evenly):
    rows = [(1, n % 30) for n in range(100)]
    original_df, retry_df = (
        frame("key int, n int", ordering).coalesce(1) for ordering in (rows, rows[::-1])
    )
    salting = joins.Salting.measure([original_df], ["key"])
    assert salting.hot_keys is not None
    assert_rows(
        salting.salted(retry_df, 0, evenly), salting.salted(original_df, 0, evenly)
    )
