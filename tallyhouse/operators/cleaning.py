"""Data cleaning and column transformation operators."""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import any_of
from tallyhouse.functions.text import NULL_MARKERS, null_if_missing, recode
from tallyhouse.functions.times import parse_time
from tallyhouse.operators.quality import require_present
from tallyhouse.operators.salting import salted_lookup


def drop_invalid_rows(df: DataFrame, rules: Iterable[str]) -> DataFrame:
    """Drop rows that match any of the SQL predicates. A null result does not count as a match."""
    return df.filter(~any_of(rules))


def enforce_types(
    df: DataFrame, types: Mapping[str, str], required: Sequence[str] = ()
) -> DataFrame:
    """Cast columns to `types`. Invalid values become null, or fail the job in required columns."""
    current_types = dict(df.dtypes)

    def cast_column(name: str, target: str) -> Column:
        if (current_types[name], target) == ("string", "timestamp_ntz"):
            return parse_time(F.col(name))
        return F.col(name).try_cast(target)

    typed_df = df.withColumns(
        {name: cast_column(name, target) for name, target in types.items()}
    )
    return require_present(typed_df, required)


def normalize_nulls(
    df: DataFrame, columns: Sequence[str], null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Replace missing-value markers in the given columns with null."""
    return df.withColumns(
        {name: null_if_missing(F.col(name), null_markers) for name in columns}
    )


def recode_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace a column's values using `mapping`, ignoring case and trailing spaces."""
    return df.withColumn(column, recode(F.col(column), mapping))


def standardize_date(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add a `target` date column derived from the `source` timestamp column."""
    return df.withColumn(target, F.col(source).cast("date"))


def fill_nulls_by_key(df: DataFrame, key: str, column: str) -> DataFrame:
    """Fill nulls in a column with the minimum value among rows with the same non-null key.

    Only rows with a null value are joined; all others pass through without a shuffle.
    """
    is_null = F.col(column).isNull()
    fill_values = df.filter(~is_null).groupBy(key).agg(F.min(column).alias(column))
    filled_df = salted_lookup(
        df.filter(is_null).drop(column), fill_values, [key], "left"
    )
    return df.filter(~is_null).unionByName(filled_df)


def split_at_first(
    df: DataFrame,
    column: str,
    names: tuple[str, str],
    separator: str = ",",
    trim: bool = True,
) -> DataFrame:
    """Split a column at the first separator into two new columns.

    If there is no separator, the first column gets the whole string and the second is null.
    """
    parts = F.split(column, re.escape(separator), 2)
    return _with_split_columns(df, parts, dict(zip(names, (1, 2))), trim)


def split_from_right(
    df: DataFrame,
    column: str,
    names: Sequence[str],
    separator: str = ",",
    trim: bool = True,
) -> DataFrame:
    """Split a delimited column and add its last `len(names)` parts, in order, as new columns.

    If there are too few parts, the leading columns are null.
    """
    parts = F.split(column, re.escape(separator))
    return _with_split_columns(df, parts, dict(zip(names, range(-len(names), 0))), trim)


def _with_split_columns(
    df: DataFrame, parts: Column, indexes: Mapping[str, int], trim: bool
) -> DataFrame:
    new_columns = {
        name: F.try_element_at(parts, F.lit(index)) for name, index in indexes.items()
    }
    return df.withColumns(
        {name: F.trim(text) if trim else text for name, text in new_columns.items()}
    )
