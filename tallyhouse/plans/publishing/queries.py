"""Run the publishing job on a directory of raw tables, using a new scratch store and database."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.publishing import jobs
from tallyhouse.sources.catalog import create_scratch_database
from tallyhouse.sources.scratch import new_scratch_path

SECOND_LOAD_START = date(2024, 3, 1)


def catalog_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish 18 objects in two loads and return their row counts as read from a new session."""
    output_dir = new_scratch_path(spark, "published")
    database = create_scratch_database(spark, "published")
    return jobs.publish_catalog(
        spark, data_dir, output_dir, database, [SECOND_LOAD_START]
    )
