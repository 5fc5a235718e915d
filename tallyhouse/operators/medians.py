"""Exact medians of groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, resolution: int = 1_000
) -> DataFrame:
    """Return the `value_count` and exact `median` of a numeric column per group, ignoring nulls.

    Spark's built-in `median` holds all of a group's distinct values in one task's memory. This
    counts values in log-scale buckets with a relative width of 1 / `resolution`, then ranks only
    the values in the buckets containing the median. For integers, a task therefore sees at most
    88 * `resolution` buckets and about median / `resolution` values per group, at any row count.
    """
    value = F.col("value")
    bucket = F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * resolution
    )
    # A non-nullable bucket stops the join from adding a filter, so both branches reuse one shuffle.
    counts = (
        df.groupBy(F.struct(*keys).alias("group"), F.col(column).alias("value"))
        .agg(F.count("*").alias("rows"))
        .filter(value.isNotNull())
        .withColumn("band", F.coalesce(bucket, F.lit(0)))
    )
    group_window = Window.partitionBy("group")
    median_buckets = (
        counts.groupBy("group", "band")
        .agg(F.sum("rows").alias("rows"))
        .withColumns(
            {
                "size": F.sum("rows").over(group_window),
                "rank": _cumulative_count(["group"], "band"),
            }
        )
        .withColumn("below", F.col("rank") - F.col("rows"))
        .filter(F.col("size").between(2 * F.col("below"), 2 * F.col("rank")))
        .select("group", "band", "size", "below")
    )
    ranked = lookup(counts, median_buckets, ["group", "band"]).withColumn(
        "rank", F.col("below") + _cumulative_count(["group", "band"], "value")
    )
    lower_median = F.min(F.when(2 * F.col("rank") >= F.col("size"), value)).cast(
        "double"
    )
    upper_median = F.min(F.when(2 * F.col("rank") > F.col("size"), value)).cast(
        "double"
    )
    medians = ranked.groupBy("group").agg(
        F.max("size").alias("value_count"),
        ((lower_median + upper_median) / 2).alias("median"),
    )
    return medians.select("group.*", "value_count", "median")


def _cumulative_count(partition_cols: Sequence[str], order: str) -> Column:
    return F.sum("rows").over(Window.partitionBy(*partition_cols).orderBy(order))
