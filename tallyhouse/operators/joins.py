"""Skew-tolerant join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import quoted


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed `rows` to a lookup table with few rows per key.

    Spark broadcasts the table if it is small at runtime, and otherwise splits skewed partitions
    across tasks. However, it skips this for a join that shares its partitioning with an adjacent
    aggregate, and lookup tables are usually aggregated on the join keys. A redundant condition on
    `least(key, key)` for the first key gives the join its own partitioning without changing the
    result. Use `salted_lookup` for rows that are not pre-aggregated.
    """
    key_aliases = {quoted(key): f"_key{i}" for i, key in enumerate(keys)}
    conditions = [
        f"{left_key} = {right_key}" for left_key, right_key in key_aliases.items()
    ]
    conditions.append("least({0}, {0}) = least(_key0, _key0)".format(quoted(keys[0])))
    renamed = table.withColumnsRenamed(dict(zip(keys, key_aliases.values())))
    return rows.join(renamed, F.expr(" AND ".join(conditions)), how).drop(
        *key_aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_all(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(dfs)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])
