"""Shared helpers for document tables, which must have an integer `doc_id` and a `text` column.

Null text is treated as empty. Ids may be duplicated or null: a document is identified by its id
and text together, and null ids sort last. Extra columns can have any name, but are overwritten if
they collide with an operator's output columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import quoted

# Word delimiters: ASCII whitespace, the same characters that `bytes.split` splits on.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SMALLEST_LONG, LARGEST_LONG = -(2**63), 2**63 - 1


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text().cast("binary")


def document_key() -> Column:
    """Build a 16-byte document key that sorts by id: the id followed by a hash of the text."""
    sortable_id = F.coalesce(
        F.col("doc_id").cast("long"), F.lit(LARGEST_LONG)
    ).bitwiseXOR(SMALLEST_LONG)
    return F.unhex(
        F.concat(
            *[
                F.lpad(F.hex(part), 16, "0")
                for part in (sortable_id, F.xxhash64(text()))
            ]
        )
    )


def join_by_key(docs_df: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join documents to a table with at most one row per document `key`, then drop the join key."""
    join_key = "_" * max(map(len, docs_df.columns)) + "key"
    renamed_df = results_df.withColumnRenamed("key", join_key)
    keyed_df = docs_df.drop(*renamed_df.columns).withColumn(join_key, document_key())
    return keyed_df.join(renamed_df, join_key, how).drop(join_key)


def pack_row(docs_df: DataFrame, *output_cols: str) -> Column:
    """Pack all columns except `output_cols` into a `row` struct to avoid column name collisions."""
    return F.struct(*map(quoted, docs_df.drop(*output_cols).columns)).alias("row")


def hash_uniform(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / 2.0**52
