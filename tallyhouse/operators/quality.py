"""Data quality profiling, and assertions that fail a job on invalid data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_by_name


def profile_quality(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count `violations` per `rule` in a single pass. Each condition matches the invalid rows."""
    counts = df.agg(
        *[F.count_if(condition).alias(rule) for rule, condition in rules.items()]
    )
    return counts.unpivot([], list(rules), "rule", "violations")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their number of `occurrences`. Nulls compare equal."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("occurrences"))
    return counts.filter(F.col("occurrences") > 1)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each value with its `value_count`, rarest first. Null is listed with a count of 0."""
    counts = df.groupBy(column).agg(F.count(column).alias("value_count"))
    return counts.orderBy("value_count", column)


def checksum(*dfs: DataFrame) -> str:
    """Return a checksum of the rows in each DataFrame, independent of row order."""
    hashes = union_by_name(
        df.select(F.xxhash64(F.lit(i), "*", *map(F.isnull, df.columns)).alias("hash"))
        for i, df in enumerate(dfs)
    )
    row_count, hash_sum = hashes.agg(
        F.count("*"), F.sum(F.col("hash").cast("decimal(38)"))
    ).first()
    return f"{row_count} rows, hash total {hash_sum}"


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a lazy assertion that fails the job if a key is duplicated.

    Intended to follow an aggregation on `keys`, so it can reuse that partitioning and sort order.
    """
    key_count = F.count("*").over(Window.partitionBy(*keys))
    assertion = F.assert_true(
        F.col("_copies") == 1, f"key ({', '.join(keys)}) is not unique"
    )
    return (
        df.withColumn("_copies", key_count).filter(assertion.isNull()).drop("_copies")
    )


def require_present(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy assertion that fails the job when a null is read from any of `columns`."""
    return df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"{name} must not be null"))
            for name in columns
        }
    )
