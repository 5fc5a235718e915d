"""Base class for streaming jobs, covering startup, checkpoint recovery and backlog processing."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import (
    SHUFFLE_PARTITIONS_KEY,
    choose_shuffle_partitions,
    settings,
)
from tallyhouse.sources.batched import BatchedTable
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.store import Store


class StreamJob(ABC):
    """A streaming job that reads raw tables in `input_dir` and updates one table in `output_dir`.

    The checkpoint is stored next to the table, so a job restarted on the same directories resumes
    where it stopped. Spark replays an incomplete micro-batch with the same batch ID, and writes
    are idempotent per batch ID, so no row is lost or duplicated.
    """

    state_partitions: int | None = None

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        max_files: int | None = None,
    ) -> None:
        self.raw = RawTables(spark, input_dir)
        self.store = Store(spark, output_dir)
        self.max_files = max_files
        self.table = self.open_table()

    @abstractmethod
    def open_table(self) -> BatchedTable:
        """Return the job's output table."""

    @abstractmethod
    def stream(self) -> DataFrame:
        """Build the streaming input to `absorb`. Aggregations emit only the updated groups."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output table."""

    def source(self, table: str) -> DataFrame:
        """Read a raw table as a stream."""
        return self.raw.stream(table, self.max_files)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. "1 minute"), or else availableNow."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.stream()
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", self.store.path(f"_checkpoints/{self.table.name}")
            )
            .foreachBatch(self.absorb)
            .trigger(**trigger)
        )
        spark = self.raw.spark
        num_partitions = self.state_partitions or choose_shuffle_partitions(
            spark, self.raw.batch_bytes
        )
        # A query copies the session config at start, so the override outlasts this block.
        with settings(spark, {SHUFFLE_PARTITIONS_KEY: str(num_partitions)}):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available files, stop the query and return the output table."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.table.read()
