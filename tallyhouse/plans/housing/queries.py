"""Housing queries over a directory of raw tables. Queries that write use a new scratch store."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.housing import cleaning, jobs, market
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.scratch import new_scratch_path


def housing_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned property sales and read them back."""
    return jobs.write_clean_sales(spark, data_dir, new_scratch_path(spark, "housing"))


def filled_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with a null address and its fill value from the parcel's other sales."""
    return cleaning.filled_addresses(_read_housing(spark, data_dir))


def vacant_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct `sold_as_vacant` value with its recoded value and count."""
    return cleaning.vacant_value_counts(_read_housing(spark, data_dir))


def duplicate_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicates that cleaning drops, each with the retained record's ID."""
    return cleaning.duplicate_sale_records(_read_housing(spark, data_dir))


def city_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count, median price and year-over-year ratio per city and year."""
    return market.city_price_trend(cleaning.clean_sales(_read_housing(spark, data_dir)))


def repeat_sale_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median annualized price growth of resold parcels, by resale year."""
    return market.repeat_sale_trend(
        cleaning.clean_sales(_read_housing(spark, data_dir))
    )


def linked_parcel_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of parcels linked by shared deeds."""
    return market.linked_parcel_groups(_read_housing(spark, data_dir))


def _read_housing(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).read("housing")
