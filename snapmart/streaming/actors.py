"""A streaming job over film credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.dimensions import forward_fill_periods
from snapmart.operators.history import collapse_runs
from snapmart.plans.actors.dimension import (
    ACTOR_DIMENSION,
    QUALITY_CLASSIFICATION,
    filter_valid_credits,
)
from snapmart.plans.actors.history import ACTOR_HISTORY_SPEC
from snapmart.sources.warehouse import Warehouse
from snapmart.streaming.jobs import StreamJob
from snapmart.streaming.sinks import DEFAULT_PARTS, UpsertTable


class ActorsHistory(StreamJob):
    """Maintains the SCD Type 2 actor history through ``last_year`` as credits arrive in any order.

    The streaming state is one running average per actor and year. Each micro-batch rebuilds the
    history of the affected actors from their yearly quality classes and replaces their old rows.
    """

    inputs = ("actor_films",)

    def __init__(
        self, warehouse: Warehouse, last_year: int, parts: int = DEFAULT_PARTS
    ) -> None:
        super().__init__(warehouse)
        self.name = f"live_actors_history_{last_year}"
        self.last_year = last_year
        classes_schema = "actor string, year int, quality_class string"
        history_schema = "actor string, quality_class string, is_active boolean, start_date int, end_date int"
        self.classes = UpsertTable(
            warehouse, f"{self.name}_classes", classes_schema, ["actor", "year"], parts
        )
        self.runs = UpsertTable(warehouse, self.name, history_schema, ["actor"], parts)

    def prepare(self, credits_df: DataFrame) -> DataFrame:
        eligible_df = filter_valid_credits(credits_df).filter(
            F.col("year") <= self.last_year
        )
        return eligible_df.groupBy("actor", "year").agg(
            QUALITY_CLASSIFICATION.of_group()
        )

    def store(self, batch_df: DataFrame, tag: str) -> None:
        self.classes.upsert(batch_df, tag)
        snapshots_df = forward_fill_periods(
            self.classes.read_touched(tag), ACTOR_DIMENSION, self.last_year
        )
        self.runs.upsert(collapse_runs(snapshots_df, ACTOR_HISTORY_SPEC), tag)

    def result(self) -> DataFrame:
        return self.runs.read()
