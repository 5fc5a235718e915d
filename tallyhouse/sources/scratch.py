"""Cache intermediate data, or write it to shared storage so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local_mode, settings
from tallyhouse.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Upstream shuffle files are unused once the output is written, so executors can free the disk.
FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
# Columnar compression costs more than it saves when cached data is read only a few times.
PLAIN_COLUMNS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be left unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory, for runs with no explicit output path."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


@contextmanager
def cached(
    df: DataFrame,
    level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
    eager: bool = True,
) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a `with` block. Lost partitions are recomputed.

    If `eager` is false, the cache is populated by the first action that reads it.
    """
    try:
        df.persist(level)
        if eager:
            df.count()
        yield df
    finally:
        df.unpersist()


@contextmanager
def kept_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but persist lazily to local disk, so the data need not fit in memory."""
    with settings(df.sparkSession, PLAIN_COLUMNS), cached(
        df, StorageLevel.DISK_ONLY, eager=False
    ):
        yield df


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to a new Parquet table in the checkpoint directory and read it back.

    Unlike a checkpoint, the table gives Spark accurate size statistics and allows column pruning.
    """
    return _write_and_read(df, new_scratch_path(df.sparkSession, purpose))


@contextmanager
def temporary_table(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialise`, but delete the table on exit. It must not be read after the block."""
    folder = Folder(df.sparkSession, new_scratch_path(df.sparkSession, purpose))
    materialised_df = _write_and_read(df, folder.path)
    try:
        yield materialised_df
    finally:
        folder.remove()


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    with settings(df.sparkSession, FREE_SHUFFLE_FILES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
