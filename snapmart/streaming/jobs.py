"""Base class for streaming jobs, providing checkpointing and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snapmart.sources.loads import LOAD
from snapmart.sources.warehouse import Warehouse


class StreamJob(ABC):
    """A streaming job that writes its micro-batches to warehouse tables.

    Spark replays an interrupted batch on restart. Every write uses the batch tag as an idempotency
    key, so tables that already committed the batch skip it and the others catch up. The checkpoint
    is stored in the warehouse, alongside the job's tables.

    Attributes:
        name: The prefix of the job's table names.
        inputs: The names of the input tables, in the order their streams are passed.
    """

    name: str
    inputs: tuple[str, ...]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with ``every`` as its trigger interval, or ``availableNow`` by default."""
        checkpoint_dir = self.warehouse.root / "_streams" / self.name
        if not checkpoint_dir.glob("*") and self.warehouse.root.glob(
            f"{self.name}*/{LOAD}=*"
        ):
            # Batch IDs would restart from 0, so batches would be skipped or double-counted.
            raise RuntimeError(
                f"{self.name} has stored rows but no progress in {checkpoint_dir.path}"
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir.path)
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: self.store(batch_df, f"batch{batch_id}")
            )
            .start()
        )

    def run(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def store(self, batch_df: DataFrame, tag: str) -> None:
        """Write one micro-batch, passing ``tag`` to every write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the output table as of the last committed batch."""
