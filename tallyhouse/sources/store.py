"""Read and write the tables in a job's output directory."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import Folder
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.threads import run_concurrently

OWNER_MARKER_FILE = "_TALLYHOUSE"

log = logging.getLogger(__name__)


class Store:
    """An output directory with one Parquet table per subdirectory.

    A new or empty directory is initialised with an ownership marker file. Non-empty directories
    without the marker are rejected, so a mistyped path cannot overwrite unrelated data.
    """

    def __init__(self, spark: SparkSession, root: str, create: bool = True) -> None:
        self.spark = spark
        self.root = root
        folder = Folder(spark, root)
        if not folder.find(OWNER_MARKER_FILE):
            if not create:
                raise ValueError(f"{root} is not the output folder of any job")
            if folder.find("*"):
                raise ValueError(
                    f"{root} holds other data; name a new or empty output folder"
                )
            folder.touch(OWNER_MARKER_FILE)

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Store":
        """Create a scratch store in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, purpose))

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame:
        """Read a table written by `replace`."""
        return self.spark.read.parquet(self.path(table))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written files."""
        df.write.mode("overwrite").parquet(self.path(table))
        log.info("wrote %s", self.path(table))
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        written_dfs = run_concurrently(
            *[partial(self.replace, *item) for item in tables.items()]
        )
        return dict(zip(tables, written_dfs))
