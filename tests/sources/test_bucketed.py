import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from snapmart.operators.joins import many_to_many_join
from snapmart.session import settings
from snapmart.sources.bucketed import BucketedTableSpec
from tests.support import assert_rows, get_final_plan


def store(warehouse, name, df, buckets=4):
    table = warehouse.bucketed(
        BucketedTableSpec(name, f"key bigint, {name} bigint", "key")
    )
    table.replace(df.toDF("key", name), buckets)
    return table


def make_keyed_rows(spark, num_rows=200):
    return spark.range(0, num_rows, 1, 3).select(F.col("id") * 7 % 50, "id")


def test_writes_one_sorted_file_per_bucket(spark, warehouse):
    files = store(warehouse, "a", make_keyed_rows(spark)).read().inputFiles()
    assert len(files) == 4
    for path in files:
        keys = pq.ParquetFile(path.removeprefix("file://")).read()["key"].to_pylist()
        assert keys == sorted(keys)


def test_skewed_bucket_is_written_by_multiple_tasks(spark, warehouse):
    skewed_df = spark.range(0, 20_000, 1, 8).select(
        F.greatest(F.col("id") - 19_990, F.lit(0)), "id"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}):
        stored_df = store(warehouse, "a", skewed_df).read()
    assert (
        stored_df.filter("key = 0").select("_metadata.file_name").distinct().count() > 2
    )


def join_stored_tables(tables):
    splittable_dfs, bucketed_dfs = zip(
        *((table.read_splittable(), table.read()) for table in tables)
    )
    return many_to_many_join(splittable_dfs, ["key"], bucketed_dfs)


def test_bucketed_tables_join_without_shuffle(spark, warehouse):
    joined_df = join_stored_tables(
        [store(warehouse, name, make_keyed_rows(spark)) for name in "abc"]
    )
    assert "Exchange" not in get_final_plan(joined_df)
    assert joined_df.count() == 50 * 4**3


def test_hot_key_is_filtered_from_bucket_and_joined_separately(
    spark, warehouse, as_if_large
):
    skewed_df = (
        make_keyed_rows(spark)
        .union(spark.range(500).select(F.lit(7), "id"))
        .toDF("key", "a")
    )
    uniform_df = make_keyed_rows(spark).toDF("key", "b")
    joined_df = join_stored_tables(
        [store(warehouse, "a", skewed_df), store(warehouse, "b", uniform_df)]
    )
    assert "Not(EqualTo(key,7))" in get_final_plan(joined_df)
    assert_rows(joined_df, skewed_df.join(uniform_df, "key"))


def test_rerun_replaces_table_without_persistent_catalog_entry(spark, warehouse):
    store(warehouse, "rerun", make_keyed_rows(spark))
    table = store(warehouse, "rerun", make_keyed_rows(spark, 2), buckets=2)
    assert all(entry.isTemporary for entry in spark.catalog.listTables())
    assert_rows(table.read(), [(0, 0), (7, 1)])
    assert "Exchange" not in get_final_plan(table.read().groupBy("key").count())


def test_read_before_initial_load_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.bucketed(BucketedTableSpec("a", "key int", "key")).read()
