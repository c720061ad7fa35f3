"""Build the actor and web tables and publish them to the catalog for downstream jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapmart.functions.calendar import shift_period
from snapmart.plans.actors import history
from snapmart.plans.actors.dimension import FIRST_YEAR, build_actors_load
from snapmart.plans.web import daily_loads, event_log
from snapmart.session import run_concurrently
from snapmart.sources import catalog
from snapmart.sources.inputs import read_input
from snapmart.sources.warehouse import Warehouse


def warehouse_catalog_publish(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    year: int = 2021,
    day: date = date(2023, 1, 31),
) -> DataFrame:
    """Load and publish five tables, reload their last periods, and count rows via the catalog."""
    warehouse = Warehouse.scratch(spark)
    events = event_log.initialise_event_log(
        warehouse, read_input(spark, data_dir, "web_events")
    )
    actors_load = build_actors_load(
        warehouse, read_input(spark, data_dir, "actor_films")
    )
    web_loads = daily_loads.build_daily_loads(
        warehouse, events, read_input(spark, data_dir, "devices")
    )
    load_ranges = {actors_load: (FIRST_YEAR, year)} | {
        load: (shift_period(day, -1), day) for load in web_loads
    }
    table_names = [
        history.ACTORS_HISTORY.name,
        *(load.table.spec.name for load in load_ranges),
    ]

    run_concurrently(spark, lambda load: load.load(*load_ranges[load]), load_ranges)
    history.backfill_actor_history(warehouse, actors_load.table.read(), year)
    database = warehouse.publish(database, table_names)
    run_concurrently(spark, lambda load: load.load(load_ranges[load][-1]), load_ranges)
    history.backfill_actor_history(warehouse, actors_load.table.read(), year)

    count_queries = (
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for name in table_names
    )
    return catalog.query_database(spark, database, " UNION ALL ".join(count_queries))
