"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_not_null, quoted
from tallyhouse.operators.quality import require_unique


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    inherit: Sequence[str] = (),
) -> DataFrame:
    """Return the first row per key by `order`, ascending with nulls last. Null keys compare equal.

    The remaining columns break ties, so the result is independent of input order. Using an
    aggregate instead of a ranking window lets each task deduplicate its rows before the shuffle.
    The `inherit` columns are excluded from tie-breaking and take their minimum value per key.
    """
    key_level_cols = (*keys, *inherit)
    sort_fields = [f"{name} IS NULL, {name}" for name in map(quoted, order)]
    sort_fields += [
        quoted(name) for name in df.columns if name not in (*key_level_cols, *order)
    ]
    first_rows = df.groupBy(*keys).agg(
        F.expr(f"min(struct({', '.join(sort_fields)})) AS _first"),
        *[F.min(quoted(name)).alias(name) for name in inherit],
    )
    return first_rows.selectExpr(
        *[
            quoted(name) if name in key_level_cols else f"_first.{quoted(name)}"
            for name in df.columns
        ]
    )


def dedupe_earliest(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreakers: Sequence[str] = (),
    verify: bool = False,
    inherit: Sequence[str] = (),
) -> DataFrame:
    """Keep the earliest event per key, breaking ties by `tiebreakers`, ascending with nulls last.

    Rows with a null key column cannot be identified as duplicates, so all are kept. With `verify`,
    the job fails if a non-null key is still duplicated. See `first_per_key` for `inherit`.

    The input is read once. Rows with a null key column are distinguished by their position, so a
    retried task must see them in the same order, as it does with a file scan.
    """
    null_key_row_id = F.when(~all_not_null(keys), F.monotonically_increasing_id())
    dedupe_keys = [*keys, "_place"]
    earliest = first_per_key(
        df.withColumn("_place", null_key_row_id),
        dedupe_keys,
        [time_col, *tiebreakers],
        inherit,
    )
    if verify:
        earliest = require_unique(earliest, dedupe_keys)
    return earliest.drop("_place")


def dedupe_earliest_strict(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Deduplicate like `dedupe_earliest`, but keep the earliest event only if it is unambiguous.

    All timestamped rows of a key are dropped if two tie for earliest or if the key also has a row
    with a null timestamp. Rows with a null timestamp or a null key column are always kept.
    """
    value_cols = [name for name in df.columns if name not in (*keys, time_col)]
    per_timestamp = (
        df.filter(all_not_null(keys))
        .groupBy(*keys, time_col)
        .agg(
            F.count("*").alias("_rows"),
            *[F.first(name).alias(name) for name in value_cols],
        )
        .withColumn("_timed", F.col(time_col).isNotNull())
    )
    first_rows = first_per_key(per_timestamp, keys, ["_timed", time_col])
    unambiguous = first_rows.filter(F.col("_timed") & (F.col("_rows") == 1)).select(
        *df.columns
    )
    return unambiguous.unionByName(df.filter(~all_not_null([*keys, time_col])))
