"""Test helpers for building raw tables and comparing results."""

import inspect
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.delivery import queries as delivery
from tallyhouse.plans.housing import queries as housing
from tallyhouse.plans.loyalty import queries as loyalty
from tallyhouse.plans.outbreak import queries as outbreak
from tallyhouse.plans.publishing import queries as publishing
from tallyhouse.plans.telemetry import queries as telemetry
from tallyhouse.sources.batched import BatchedTable
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tallyhouse.streaming import queries as streams

QUERIES: list[Callable[[SparkSession, str], DataFrame]] = [
    function
    for module in (telemetry, loyalty, delivery, outbreak, housing, publishing, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
# An average speed exactly halfway between two rounded values may be rounded up or down.
ABSOLUTE_TOLERANCES = {"avg_speed": 0.0100001}

parse_ts = datetime.fromisoformat


def make_arrow_table(
    schema: str, rows: Sequence[tuple | Mapping[str, object]]
) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Columns missing from a mapping are null."""
    column_types = dict(column.split() for column in schema.split(","))
    records = [
        row if isinstance(row, Mapping) else dict(zip(column_types, row))
        for row in rows
    ]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in column_types.items()]
    )
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple | Mapping]
) -> DataFrame:
    """Create a DataFrame, where `schema` is a DDL string or the name of a raw table."""
    schema = RAW_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Sequence[tuple | Mapping]) -> str:
    """Append a Parquet file to each given raw table, and create any other missing ones as empty."""
    for name, schema in RAW_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = make_arrow_table(schema, tables.get(name, []))
            pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_rows_equal(df: DataFrame, expected: Sequence[tuple]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, ignoring order."""
    assert Counter(collect_rows(df)) == Counter(expected)


def assert_results_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point rounding."""
    actual_table = actual.toArrow()
    expected_table = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    fields = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields]
    actual_table = actual_table.sort_by(sort_keys)
    expected_table = expected_table.sort_by(sort_keys)
    for field in fields:
        values = expected_table[field.name].to_pylist()
        if pa.types.is_floating(field.type):
            tolerance = ABSOLUTE_TOLERANCES.get(field.name, 1e-9)
            values = [
                None if x is None else pytest.approx(x, rel=1e-9, abs=tolerance)
                for x in values
            ]
        assert actual_table[field.name].to_pylist() == values, field.name


@contextmanager
def failing_commit(table: str, batch: int) -> Iterator[None]:
    """Simulate and expect a crash after a batch's files are written but before it is committed."""
    original_commit = BatchedTable._commit

    def commit_or_fail(self: BatchedTable, number: int, replace: bool) -> None:
        if (self.name, number) == (table, batch):
            raise OSError("simulated crash")
        original_commit(self, number, replace)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(BatchedTable, "_commit", commit_or_fail)
        yield


@contextmanager
def counting_reads(spark: SparkSession, table: str) -> Iterator[Accumulator]:
    """Yield an accumulator of the rows read from a raw table in the block, summed over all scans."""
    rows_read = spark.sparkContext.accumulator(0)
    original_read = RawTables.read
    count_row = F.udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()

    def read_and_count(raw: RawTables, name: str) -> DataFrame:
        return (
            original_read(raw, name).filter(count_row())
            if name == table
            else original_read(raw, name)
        )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(RawTables, "read", read_and_count)
        yield rows_read


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when their executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in java_context.getPersistentRDDs().values():
        rdd.unpersist(True)


def count_parquet_rows(directory: Path) -> int:
    """Count the rows in all Parquet part files under a directory, including superseded ones."""
    return sum(
        pq.read_metadata(file).num_rows for file in directory.rglob("part-*.parquet")
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once `df` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()
