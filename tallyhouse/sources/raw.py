"""Batch and streaming readers for the raw tables in the landing directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import RAW_SCHEMAS

# Maximum input size per micro-batch when a stream processes a backlog.
MAX_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class RawTables:
    """A landing directory with one Parquet file or directory, `<table>.parquet`, per raw table."""

    spark: SparkSession
    root: str

    def read(self, table: str) -> DataFrame:
        """Read the full table with its declared schema."""
        return self.spark.read.schema(RAW_SCHEMAS[table]).parquet(
            f"{self.root}/{table}.parquet"
        )

    def batch_bytes(self) -> int:
        """Return an upper bound on micro-batch input size, based on the files currently present."""
        return min(Folder(self.spark, self.root).size(), MAX_BATCH_BYTES)

    def stream(self, table: str, max_files: int | None = None) -> DataFrame:
        """Read the table as a file stream, with at most `max_files` files per micro-batch."""
        reader = self.spark.readStream.schema(RAW_SCHEMAS[table])
        if max_files is None:
            reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        else:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.root}/{{{table}.parquet}}")
