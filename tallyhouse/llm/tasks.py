"""Helpers for running Python in Spark tasks, exchanging rows with the JVM as Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, starmap
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Limits how many rows are held as Python objects, which use far more memory than Arrow data.
DEFAULT_BATCH_ROWS = 256

Item = TypeVar("Item")


def batched_udf(func: Callable[..., Any], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to each row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = _batch_by_count(
            starmap(func, _iter_rows(columns)), DEFAULT_BATCH_ROWS
        )
        chunks = [pa.array(batch, arrow_type) for batch in results]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(apply, spark_type)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> DataFrame:
    """Stream each partition's rows as tuples through `func`, which yields rows matching `schema`."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in _iter_rows(batch.columns))
        for results in _batch_by_count(func(rows), batch_rows):
            yield pa.record_batch(list(map(list, zip(*results))), schema=arrow_schema)

    return df.mapInArrow(apply, spark_schema)


def batch_by_size(
    items: Iterable[Item], limit: int, size_func: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Batch consecutive items, flushing each batch once its total size reaches or exceeds `limit`."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_func(item)
        if total_size >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def _iter_rows(columns: Iterable[pa.Array]) -> Iterator[tuple]:
    return zip(*[(value.as_py() for value in column) for column in columns])


def _batch_by_count(items: Iterable[Item], batch_size: int) -> Iterator[list[Item]]:
    iterator = iter(items)
    while batch := list(islice(iterator, batch_size)):
        yield batch
