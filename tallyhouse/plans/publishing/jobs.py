"""Job entry point that loads and publishes the shared database."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.loyalty.membership import enrich_sales
from tallyhouse.plans.loyalty.scheme import LoyaltyInputs
from tallyhouse.plans.outbreak.coverage import COVERAGE_SQL
from tallyhouse.plans.telemetry.jobs import deliveries, read_once
from tallyhouse.plans.telemetry.views import SESSION_DAY_VIEWS
from tallyhouse.plans.telemetry.warehouse import Warehouse
from tallyhouse.sources.batched import BatchedTable
from tallyhouse.sources.catalog import (
    count_rows_by_group,
    publish_table,
    publish_view,
    new_session_for_database,
)
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.store import Store
from tallyhouse.threads import run_concurrently

COUNTS_SCHEMA = "object_name string, object_kind string, row_count bigint"
SALES_TABLE = "enriched_sales"
COVERAGE_VIEW = "percent_population_vaccinated"


def publish_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    database: str,
    cuts: Sequence[date] = (),
) -> DataFrame:
    """Publish the warehouse, the enriched sales and the vaccination coverage in one database.

    Telemetry is loaded incrementally in arrival order, with a new batch starting at each date in
    `cuts`. After each batch, a new session that shares only the catalog and storage queries every
    object by name for its row count. These counts are saved and returned. Reruns are idempotent:
    they replace the definitions without duplicating rows.
    """
    writer_session = new_session_for_database(spark, database)
    raw_tables = RawTables(writer_session, input_dir)
    store = Store(writer_session, output_dir)
    _publish_sales_and_coverage(raw_tables, store)

    warehouse = Warehouse(store)
    counts_table = BatchedTable(Store(spark, output_dir), "rows_seen", COUNTS_SCHEMA)
    for batch_id, read_feed in enumerate(deliveries(raw_tables, cuts), start=1):
        with read_once(read_feed) as read_cached:
            warehouse.load(batch_id, read_cached)
        objects = {**warehouse.publish(), SALES_TABLE: "table", COVERAGE_VIEW: "view"}
        reader_session = new_session_for_database(spark, database)
        if not counts_table.has(batch_id):
            counts_table.write(
                batch_id,
                count_rows_by_group(
                    reader_session, _group_objects_for_counting(objects), database
                ),
            )
    counts = counts_table.read_with_batch()
    return counts.select(
        F.col("batch").alias("load_number"), *counts.drop("batch").columns
    )


def _group_objects_for_counting(objects: Mapping[str, str]) -> list[dict[str, str]]:
    """Group catalog objects into tables, session-day views, the coverage view and other views."""
    groups = defaultdict(dict)
    for name, kind in objects.items():
        groups[kind, name in SESSION_DAY_VIEWS, name == COVERAGE_VIEW][name] = kind
    return list(groups.values())


def _publish_sales_and_coverage(raw_tables: RawTables, store: Store) -> None:
    def overwrite_table(name: str, df: DataFrame) -> BatchedTable:
        table = BatchedTable(store, name, ", ".join(map(" ".join, df.dtypes)))
        table.write(table.next_batch(), df, replace=True)
        return table

    loyalty = LoyaltyInputs(raw_tables)
    dfs_by_table = {
        SALES_TABLE: enrich_sales(loyalty.sales, loyalty.menu, loyalty.members),
        "case_reports": raw_tables.read("deaths"),
        "dose_reports": raw_tables.read("vaccinations"),
    }
    for table in run_concurrently(
        *[partial(overwrite_table, *item) for item in dfs_by_table.items()]
    ):
        publish_table(table)
    publish_view(raw_tables.spark, COVERAGE_VIEW, COVERAGE_SQL)
