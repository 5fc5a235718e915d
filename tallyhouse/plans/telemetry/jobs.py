"""Entry points for loading the telemetry warehouse.

Each job publishes the warehouse to the `publish_in` database, or to the current one by default.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.telemetry import audit
from tallyhouse.plans.telemetry.feeds import FEEDS
from tallyhouse.plans.telemetry.warehouse import Warehouse
from tallyhouse.sources.catalog import count_rows, new_session_for_database
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.scratch import kept_on_disk
from tallyhouse.sources.store import Store
from tallyhouse.threads import run_concurrently

log = logging.getLogger(__name__)


def build_warehouse(
    spark: SparkSession, input_dir: str, output_dir: str, publish_in: str | None = None
) -> DataFrame:
    """Audit the raw feeds, fully reload the star schema and publish its tables and views.

    Returns the name, kind and row count of each table and view. A rerun produces the same result as
    a first run on the same feeds, except that steps still present keep their existing ids. The load
    only starts once both audit tables have been written.
    """
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    run_concurrently(
        lambda: store.replace("audit_bad_values", audit.profile_quality(raw)),
        lambda: store.replace("audit_repeated_keys", audit.find_duplicate_keys(raw)),
    )
    warehouse = Warehouse(store)
    batch = warehouse.rebuild(raw.read)
    log.info(
        "built %s as batch %d; number the next delivery %d",
        output_dir,
        batch,
        batch + 1,
    )
    return count_rows(
        spark, _publish_warehouse(spark, output_dir, publish_in), publish_in
    )


def load_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    batch: int,
    publish_in: str | None = None,
) -> DataFrame:
    """Merge one batch of the four feeds into the warehouse, then publish the warehouse.

    Returns the batch's loaded, rejected and retracted row counts per table. Fails if the batch
    number was already used for different data.
    """
    warehouse = Warehouse(Store(spark, output_dir))
    warehouse.load(batch, RawTables(spark, input_dir).read)
    _publish_warehouse(spark, output_dir, publish_in)
    return warehouse.changes(batch)


def backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cuts: Sequence[date],
    publish_in: str | None = None,
) -> DataFrame:
    """Load the raw feeds in `received_at` order, starting a new batch at each date in `cuts`.

    Returns the warehouse's users with their row counts. Batches are numbered from 1, so a rerun
    resumes only if the feeds and cutoff dates produce the same batches, and fails otherwise.
    """
    warehouse = Warehouse(Store(spark, output_dir))
    for batch, read_feed in enumerate(
        deliveries(RawTables(spark, input_dir), cuts), start=1
    ):
        with read_once(read_feed) as read_cached_feed:
            warehouse.load(batch, read_cached_feed)
    _publish_warehouse(spark, output_dir, publish_in)
    return warehouse.user_inventory()


def query_warehouse(
    spark: SparkSession, warehouse_dir: str, statement: str
) -> DataFrame:
    """Run Spark SQL against a loaded warehouse's tables, views and `rejected_<feed>` rows.

    The warehouse is published first, so this also works without a persistent metastore.
    """
    _publish_warehouse(spark, warehouse_dir, database=None)
    return spark.sql(statement)


def deliveries(
    raw: RawTables, cuts: Sequence[date]
) -> list[Callable[[str], DataFrame]]:
    """Return one feed reader per batch, splitting on `received_at` at each date in `cuts`."""
    date_ranges = pairwise([None, *sorted(cuts), None])
    return [
        partial(_filter_by_received_at, raw, start, end) for start, end in date_ranges
    ]


@contextmanager
def read_once(
    read_feed: Callable[[str], DataFrame],
) -> Iterator[Callable[[str], DataFrame]]:
    """Yield a feed reader that caches the batch on executor disks until the context exits.

    A load reads its batch several times. Without caching, a batch filtered from larger feeds would
    trigger a full scan of those feeds on every read.
    """
    feed_dfs = {feed.name: read_feed(feed.name) for feed in FEEDS}
    with ExitStack() as stack:
        for df in feed_dfs.values():
            stack.enter_context(kept_on_disk(df))
        yield lambda name: feed_dfs[name]


def _publish_warehouse(
    spark: SparkSession, warehouse_dir: str, database: str | None
) -> dict[str, str]:
    session = new_session_for_database(spark, database) if database else spark
    return Warehouse(Store(session, warehouse_dir, create=False)).publish()


def _filter_by_received_at(
    raw: RawTables, start: date | None, end: date | None, feed: str
) -> DataFrame:
    df = raw.read(feed)
    if start is not None:
        df = df.filter(F.col("received_at") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.filter(F.col("received_at") < F.lit(end).cast("timestamp_ntz"))
    return df
