"""DataFrame size estimation for broadcast and partitioning decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 10 * 2**20
MIN_PARTITION_BYTES = 8 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's estimate without a job. Close for scans, far too high for joins."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= max(threshold, 1)


def choose_num_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or fewer if most would be nearly empty."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = max(parallelism, estimate_size_bytes(df) // MIN_PARTITION_BYTES)
    return min(target_partitions, get_shuffle_partitions(df.sparkSession))


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure `df` and add a broadcast hint if it is at most `max_bytes`.

    Intended for join outputs. Spark greatly overestimates their size and only gets runtime
    statistics after it has already shuffled the other side.
    """
    [size_bytes] = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df
