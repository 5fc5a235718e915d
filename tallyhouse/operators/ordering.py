"""Global sorting and row numbering without moving all rows to a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.sizing import choose_num_partitions
from tallyhouse.sources.scratch import truncate_lineage


def sort_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Sort globally by `columns`, spreading skewed sort keys across partitions.

    The partition count is explicit because duplicate rows compress so well that adaptive query
    execution would otherwise coalesce their partitions.
    """
    partitioned = df.repartitionByRange(
        choose_num_partitions(df), *columns, F.spark_partition_id()
    )
    return partitioned.sortWithinPartitions(*columns)


def add_row_ids(df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Prepend a consecutive id column, ordering rows by all columns from left to right.

    Duplicate rows are interchangeable, so the result is deterministic. The sorted rows are
    checkpointed with their position in the partition. Each id is that position plus the row count
    of the preceding partitions, so ids are stable across task retries.
    """
    indexed = truncate_lineage(
        sort_rows(df, *df.columns).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_sizes = indexed.groupBy("_partition").agg(
        F.count("*").alias("size"), F.min("_place").alias("first_place")
    )
    # `partition_sizes` has one row per partition, which bounds both the window and the broadcast.
    rows_before = F.sum("size").over(Window.orderBy("_partition")) - F.col("size")
    offsets = partition_sizes.select(
        "_partition", (rows_before - F.col("first_place")).alias("_shift")
    )
    return indexed.join(F.broadcast(offsets), "_partition").select(
        (F.col("_place") + F.col("_shift") + start).alias(id_col), *df.columns
    )
