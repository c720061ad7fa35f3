"""Published tables expose their current rows and bucketing to other sessions via the catalog."""

from unittest import mock

import pytest

from snapmart.session import settings
from snapmart.sources import catalog
from snapmart.sources.bucketed import BucketedTableSpec
from snapmart.sources.tables import TableSpec
from tests.support import (
    LARGE_INPUT_SETTINGS,
    Stopped,
    assert_rows,
    get_final_plan,
    jan,
    recorded_work,
    crash_before_commit,
)

SALES_SPEC = TableSpec("sales", "day date, amount int", partition="day")
JOIN_SQL = "SELECT * FROM first JOIN second USING (key) JOIN third USING (key)"


def test_published_table_reflects_latest_committed_writes(spark, warehouse, frame):
    table = warehouse.table(SALES_SPEC)
    reader = spark.newSession()
    warehouse.publish("shop")
    assert reader.table("shop.sales").dtypes == [("day", "date"), ("amount", "int")]
    assert reader.table("shop.sales").count() == 0

    table.replace(frame(SALES_SPEC.schema, [(jan(1), 1), (jan(2), 2)]))
    assert reader.table("shop.sales").count() == 2
    warehouse.table(SALES_SPEC).replace(frame(SALES_SPEC.schema, [(jan(2), 3)]))
    table.append(frame(SALES_SPEC.schema, [(jan(1), 4)]))
    with pytest.raises(Stopped), crash_before_commit("day=*"):
        table.replace(frame(SALES_SPEC.schema, [(jan(1), 5)]))
    for _ in range(2):
        assert_rows(reader.table("shop.sales"), [(jan(1), 1), (jan(2), 3), (jan(1), 4)])
        warehouse.publish("shop")

    with recorded_work(spark) as metrics:
        reader.sql("SELECT amount FROM shop.sales WHERE day = '2023-01-02'").collect()
    assert metrics.rows_read() == 1


def test_published_table_recovers_from_crash_before_catalog_update(
    spark, warehouse, frame
):
    table = warehouse.table(SALES_SPEC)
    warehouse.publish("stopped")
    with pytest.raises(Stopped), mock.patch.object(
        catalog, "publish_folders", side_effect=Stopped
    ):
        table.replace(frame(SALES_SPEC.schema, [(jan(1), 1)]))
    warehouse.table(SALES_SPEC)
    assert_rows(spark.table("stopped.sales"), [(jan(1), 1)])


def test_sql_joins_bucketed_tables_without_shuffle(spark, warehouse):
    for num_rows, num_buckets in [(30, 4), (20, 4), (10, 16)]:
        for name in ("first", "second", "third"):
            table = warehouse.bucketed(
                BucketedTableSpec(name, f"key bigint, {name} bigint", "key")
            )
            table.replace(
                spark.range(num_rows).selectExpr("id AS key", f"id AS {name}"),
                num_buckets,
            )
        if num_rows == 30:
            warehouse.publish("joined")
        with settings(spark, LARGE_INPUT_SETTINGS):
            for result_df in (
                catalog.query_database(spark, "joined", JOIN_SQL),
                warehouse.sql(JOIN_SQL),
            ):
                assert "Exchange" not in get_final_plan(result_df)
                assert result_df.count() == num_rows


def test_publish_does_not_overwrite_unrelated_table_or_view(spark, warehouse):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.theirs")
    warehouse.bucketed(BucketedTableSpec("theirs", "id bigint", "id")).replace(
        spark.range(1), 2
    )
    with pytest.raises(ValueError, match="another table"):
        warehouse.publish("taken")
    assert spark.table("taken.theirs").count() == 3

    spark.sql("CREATE VIEW taken.sales AS SELECT 1 AS theirs")
    warehouse.table(SALES_SPEC)
    with pytest.raises(ValueError, match="another table"):
        warehouse.publish("taken", [SALES_SPEC.name])


def test_bucketed_table_can_be_published_before_initial_load(spark, warehouse):
    table = warehouse.bucketed(BucketedTableSpec("ids", "id bigint", "id"))
    warehouse.publish("early")
    assert spark.table("early.ids").count() == 0
    table.replace(spark.range(3), 2)
    assert [column.isBucket for column in spark.catalog.listColumns("early.ids")] == [
        True
    ]
    assert spark.table("early.ids").count() == 3
