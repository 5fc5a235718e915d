"""SparkSession setup and tuning for these jobs. None of the settings affect results."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings, which must be set before Spark starts.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Defaults, applied only when not already set by the cluster or `spark-submit`.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A hot key's rows compress several times better than others, so partition sizes understate skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# Parquet data expands several times when read, so this much input roughly fills a task's memory.
INPUT_BYTES_PER_PARTITION = 64 * 2**20
MAX_SHUFFLE_PARTITIONS = 100_000


def get_session(
    app_name: str = "tallyhouse", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `overrides` take precedence over all other settings."""
    startup_conf = {**STARTUP_SETTINGS, **(overrides or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def choose_shuffle_partitions(
    spark: SparkSession, get_input_bytes: Callable[[], int]
) -> int:
    """Return the configured shuffle partition count or, if unset, derive one from the input size.

    Spark's default of 200 is too many for one machine, yet a large input would put hundreds of
    gigabytes in each partition. On a cluster the default is used as a lower bound, since executors
    may still be registering.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_KEY, None) is not None:
        return get_shuffle_partitions(spark)
    min_partitions = 1 if is_local_mode(spark) else get_shuffle_partitions(spark)
    target_partitions = min(
        get_input_bytes() // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    return max(target_partitions, min_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
