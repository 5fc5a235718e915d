"""Publish stored tables and views to the Spark catalog, where any session or tool can query them.

With a metastore they are permanent; otherwise they last until the application ends.
"""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.conditions import quoted
from tallyhouse.sources.batched import BatchedTable
from tallyhouse.sources.scratch import new_scratch_path


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a database in shared scratch storage for a run that specifies none; return its name."""
    database = f"{prefix}_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {_quote_sql_string(new_scratch_path(spark, 'database'))}"
    )
    return database


def new_session_for_database(spark: SparkSession, database: str) -> SparkSession:
    """Return a new session with the same settings that uses `database`, creating it if needed."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    session.catalog.setCurrentDatabase(database)
    return session


def count_rows(
    spark: SparkSession, object_kinds: Mapping[str, str], database: str | None
) -> DataFrame:
    """Return the `object_name`, `object_kind` and `row_count` of each named catalog object."""
    quoted_db = quoted(database or spark.catalog.currentDatabase())
    queries = [
        f"SELECT '{name}', '{object_kinds[name]}', count(*) FROM {quoted_db}.{name}"
        for name in object_kinds
    ]
    return spark.sql(" UNION ALL ".join(queries)).toDF(
        "object_name", "object_kind", "row_count"
    )


def count_rows_by_group(
    spark: SparkSession, groups: Iterable[Mapping[str, str]], database: str | None
) -> DataFrame:
    """Like `count_rows`, but evaluated eagerly with one query per group of objects.

    A query starts all of its scans at once, and each scan uses driver memory.
    """
    count_dfs = [count_rows(spark, object_kinds, database) for object_kinds in groups]
    rows = [
        f"('{name}', '{kind}', {n}L)"
        for df in count_dfs
        for name, kind, n in df.collect()
    ]
    return spark.sql(f"VALUES {', '.join(rows)}").toDF(*count_dfs[0].columns)


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or update a catalog view, dropping any temporary view that would shadow it."""
    spark.catalog.dropTempView(name)
    # CREATE OR REPLACE drops the view first, so a concurrent reader could find it missing.
    command = "ALTER" if spark.catalog.tableExists(quoted(name)) else "CREATE"
    spark.sql(f"{command} VIEW {quoted(name)} AS {query}")


def publish_table(table: BatchedTable) -> None:
    """Publish an append-only table as a view with the same name."""
    query = f"SELECT * EXCEPT (batch_number) FROM {register_external_table(table)}"
    publish_view(table.spark, table.name, query)


def register_external_table(table: BatchedTable) -> str:
    """Register a table's folders as external table `<name>_files`; return a live-rows subquery.

    The subquery pins the folders of the latest commit. A view over it therefore never sees
    superseded or uncommitted folders, and switches to a later batch atomically when replaced.
    """
    spark = table.spark
    external_name = f"{table.name}_files"
    live_folders = table.live_folders()
    description = (
        f"All batches in {table.folder.path}; read the view {table.name} instead."
    )
    existing_table = (
        spark.catalog.getTable(external_name)
        if spark.catalog.tableExists(external_name)
        else None
    )
    if existing_table is None or existing_table.description != description:
        # Dropping an external table deletes no files. Any other object of this name makes CREATE fail.
        if existing_table is not None and existing_table.tableType == "EXTERNAL":
            spark.sql(f"DROP TABLE {external_name}")
        spark.sql(
            f"CREATE TABLE {external_name} ({table.file_schema}) USING parquet "
            f"PARTITIONED BY ({', '.join(['batch', *table.partition_by])}) "
            f"LOCATION {_quote_sql_string(table.folder.qualified())} COMMENT {_quote_sql_string(description)}"
        )
    partition_glob = "".join(f"/{column}=*" for column in table.partition_by)
    if partitions := [
        path
        for folder in live_folders
        for path in table.folder.find(folder + partition_glob)
    ]:
        spark.sql(
            f"ALTER TABLE {external_name} ADD IF NOT EXISTS {' '.join(map(_partition, partitions))}"
        )
    batch_values = (
        ", ".join(
            _quote_sql_string(folder.removeprefix("batch=")) for folder in live_folders
        )
        or "NULL"
    )
    return f"(SELECT * EXCEPT (batch) FROM {external_name} WHERE batch IN ({batch_values}))"


def _partition(folders: list[str]) -> str:
    partition_spec = (folder.split("=", 1) for folder in folders)
    return f"PARTITION ({', '.join(f'{name} = {_quote_sql_string(value)}' for name, value in partition_spec)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
