"""Salted joins that detect hot keys by row count.

Adaptive query execution measures skew in compressed bytes and only acts above a fixed threshold.
A hot key's rows compress well, especially exact duplicates, so they can all end up in one task.

A key is hot if its workload exceeds that of an average partition, so there are fewer hot keys than
partitions. This bounds the hot key list, which is inlined in the plan and broadcast. Hot keys are
identified by hash: a collision changes where a key's rows are joined, but never the result.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_not_null, quoted
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.operators.sizing import is_broadcastable
from tallyhouse.session import get_shuffle_partitions

# Fraction of rows sampled to detect hot keys in a lookup.
SAMPLE_FRACTION = 0.01
# Salts hash to arbitrary partitions, so each one holds only a fraction of a partition's rows.
SALTS_PER_PARTITION = 4
# Below this many row pairs, task startup costs more than the join itself.
MIN_HOT_PAIRS = 1_000


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup`, salting each hot key in proportion to its row count.

    A key's rows from one input partition share a salt, since a lookup does not fan out. Unless
    either side is small enough to broadcast, detecting hot keys takes an extra pass over `rows`.
    If `rows` is expensive to compute, set `like` to a cheap DataFrame with a similar key
    distribution, such as the raw source table.
    """
    sample_source = rows if like is None else like
    if is_broadcastable(sample_source) or is_broadcastable(table):
        return lookup(rows, table, keys, how)
    key_hash = _key_hash(rows, keys)
    counts = (
        sample_source.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash)
        .agg(F.count("*").alias("work"))
    )
    hot_keys = _collect_hot_keys(_find_hot_keys(counts).select("_hot_key", "_pieces"))
    if hot_keys is None:
        return lookup(rows, table, keys, how)
    num_salts = _salt_count("_pieces")
    rows = _add_salt_columns(
        rows, hot_keys, key_hash, _salt=F.spark_partition_id() % num_salts
    )
    table = _add_salt_columns(
        table, hot_keys, key_hash, _salt=_explode_salts(num_salts)
    )
    return lookup(rows, table, [*keys, "_salt"], how).drop("_salt")


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *lookup_tables: DataFrame
) -> DataFrame:
    """Run a salted many-to-many inner join of `left` and `right`, then join any `lookup_tables`.

    A key's workload is the product of its row counts on both sides. This needs exact counts, since
    a sample can miss a few rows with a large fan-out. Each hot key is split over a 2D salt grid:
    left rows are replicated across one grid row and right rows down one grid column, so each pair
    matches exactly once.
    """
    left, right = left.filter(all_not_null(keys)), right.filter(all_not_null(keys))
    key_hash = _key_hash(left, keys)
    hot_keys = _collect_hot_keys(_plan_salt_grids(left, right, key_hash))
    if hot_keys is None:
        return reduce(partial(lookup, keys=keys), [left, right, *lookup_tables])

    grid_rows = _salt_count("_down")
    grid_cols = _salt_count("_across")
    round_robin_id = F.monotonically_increasing_id() + F.spark_partition_id()
    salted_dfs = [
        _add_salt_columns(
            _sort_deterministically(left, keys),
            hot_keys,
            key_hash,
            _salt0=round_robin_id % grid_rows,
            _salt1=_explode_salts(grid_cols),
        ),
        _add_salt_columns(
            _sort_deterministically(right, keys),
            hot_keys,
            key_hash,
            _salt1=round_robin_id % grid_cols,
            _salt0=_explode_salts(grid_rows),
        ),
        *[
            _add_salt_columns(
                table,
                hot_keys,
                key_hash,
                _salt0=_explode_salts(grid_rows),
                _salt1=_explode_salts(grid_cols),
            )
            for table in lookup_tables
        ],
    ]
    join_keys = [*keys, "_salt0", "_salt1"]
    # Fix the partition count, or Spark would coalesce the salted partitions: their input is small.
    repartitioned_dfs = [
        df.repartition(get_shuffle_partitions(left.sparkSession), *join_keys)
        for df in salted_dfs
    ]
    columns = dict.fromkeys(
        name for df in (left, right, *lookup_tables) for name in df.columns
    )
    return reduce(lambda acc, df: acc.join(df, join_keys), repartitioned_dfs).select(
        *columns
    )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys, casting to their types in `rows` so that hashes match across DataFrames."""
    key_cols = [F.col(quoted(key)).try_cast(rows.schema[key].dataType) for key in keys]
    return F.xxhash64(*key_cols).alias("_hot_key")


def _find_hot_keys(counts: DataFrame) -> DataFrame:
    """Return the keys whose `work` exceeds an average partition, with a salt count in `_pieces`."""
    work_fraction = F.col("work") / counts.agg(F.sum("work")).scalar()
    key_loads = counts.withColumn(
        "fills", work_fraction * get_shuffle_partitions(counts.sparkSession)
    )
    num_salts = F.ceil(F.col("fills") * SALTS_PER_PARTITION)
    return key_loads.filter(F.col("fills") > 1).withColumn("_pieces", num_salts)


def _plan_salt_grids(left: DataFrame, right: DataFrame, key_hash: Column) -> DataFrame:
    """Return the join's hot keys with the salt grid dimensions that minimise row replication."""
    tagged_keys = union_by_name(
        [
            left.select(key_hash, F.lit(1).alias("l")),
            right.select(key_hash, F.lit(1).alias("r")),
        ]
    )
    left_count = F.count("l").cast("double")
    right_count = F.count("r")
    counts = tagged_keys.groupBy("_hot_key").agg(
        (left_count * right_count + left_count + right_count).alias("work"),
        (F.greatest(left_count, F.lit(1)) / F.greatest(right_count, F.lit(1))).alias(
            "ratio"
        ),
    )
    grid_rows = F.least(
        F.ceil(F.sqrt(F.col("_pieces") * F.col("ratio"))), F.col("_pieces")
    )
    grid_cols = F.ceil(F.col("_pieces") / grid_rows)
    hot_keys = _find_hot_keys(counts).filter(F.col("work") >= MIN_HOT_PAIRS)
    return hot_keys.select(
        "_hot_key", grid_rows.alias("_down"), grid_cols.alias("_across")
    )


def _collect_hot_keys(hot_keys: DataFrame) -> DataFrame | None:
    """Inline hot keys as a literal so both join sides and all retries agree, or None if empty."""
    [hot_keys_json] = hot_keys.agg(F.to_json(F.collect_list(F.struct("*")))).first()
    if hot_keys_json == "[]":
        return None
    rows = F.from_json(F.lit(hot_keys_json), f"array<{hot_keys.schema.simpleString()}>")
    return hot_keys.sparkSession.range(1, numPartitions=1).select(F.inline(rows))


def _sort_deterministically(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort within partitions so that a retried task assigns the same round-robin salts."""
    return df.sortWithinPartitions(*map(quoted, dict.fromkeys([*keys, *df.columns])))


def _salt_count(count_col: str) -> Column:
    return F.coalesce(count_col, F.lit(1))


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _add_salt_columns(
    df: DataFrame, hot_keys: DataFrame, key_hash: Column, **salt_exprs: Column
) -> DataFrame:
    """Add the salt columns in the given order. Each may reference the columns of `hot_keys`."""
    salted = df.join(F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left")
    for name, salt_expr in salt_exprs.items():
        salted = salted.withColumn(name, salt_expr)
    return salted.drop(*hot_keys.columns)
