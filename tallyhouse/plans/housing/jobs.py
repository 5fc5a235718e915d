"""Entry point for the property sales cleaning job."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.housing.cleaning import clean_sales
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.store import Store


def write_clean_sales(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the `property_sales` table with the cleaned sales and return the stored table."""
    housing = RawTables(spark, input_dir).read("housing")
    return Store(spark, output_dir).replace("property_sales", clean_sales(housing))
