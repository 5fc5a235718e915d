"""Property sales cleaning, and audit reports on the changes it makes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import recode
from tallyhouse.operators.cleaning import (
    fill_nulls_by_key,
    recode_values,
    split_at_first,
    split_from_right,
    standardize_date,
)
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.quality import value_counts
from tallyhouse.operators.salting import salted_lookup

# Deduplication key for sales, applied after missing addresses are filled.
SALE_KEY = (
    "parcel_id",
    "property_address",
    "sale_price",
    "sale_date",
    "legal_reference",
)
# Maps abbreviated `sold_as_vacant` values to their full forms.
VACANT_FLAG_MAPPING = {"Y": "Yes", "N": "No"}
PROPERTY_ADDRESS_COLUMNS = ("property_split_address", "property_split_city")
OWNER_ADDRESS_COLUMNS = ("owner_split_address", "owner_split_city", "owner_split_state")


def _fill_missing_addresses(housing: DataFrame) -> DataFrame:
    return fill_nulls_by_key(housing, key="parcel_id", column="property_address")


def clean_sales(housing: DataFrame) -> DataFrame:
    """Deduplicate sales, standardize the date, split addresses and normalize the vacancy flag.

    Addresses are filled first so that duplicates entered without an address are still detected.
    """
    return (
        _fill_missing_addresses(housing)
        .drop("tax_district")
        .transform(first_per_key, SALE_KEY, order=["unique_id"])
        .transform(standardize_date, "sale_date", "sale_date_converted")
        .transform(split_at_first, "property_address", PROPERTY_ADDRESS_COLUMNS)
        .transform(split_from_right, "owner_address", OWNER_ADDRESS_COLUMNS)
        .transform(recode_values, "sold_as_vacant", VACANT_FLAG_MAPPING)
        .drop("sale_date", "property_address", "owner_address")
    )


def filled_addresses(housing: DataFrame) -> DataFrame:
    """Return the fill value and number of candidate addresses for each record with no address."""
    parcel_addresses = housing.groupBy("parcel_id").agg(
        F.min("property_address").alias("filled_address"),
        F.count_distinct("property_address").alias("candidates"),
    )
    missing_addresses = housing.filter(F.col("property_address").isNull()).select(
        "unique_id", "parcel_id"
    )
    candidate_count = F.coalesce("candidates", F.lit(0)).alias("candidate_addresses")
    filled = salted_lookup(missing_addresses, parcel_addresses, ["parcel_id"], "left")
    return filled.select("unique_id", "parcel_id", "filled_address", candidate_count)


def vacant_value_counts(housing: DataFrame) -> DataFrame:
    """Return each distinct `sold_as_vacant` value with its recoded value and count."""
    recoded = recode(F.col("sold_as_vacant"), VACANT_FLAG_MAPPING).alias("recoded")
    return value_counts(housing, "sold_as_vacant").select(
        "sold_as_vacant", recoded, "value_count"
    )


def duplicate_sale_records(housing: DataFrame) -> DataFrame:
    """Return each duplicate that cleaning drops, with the retained record's ID and group size."""
    records = _fill_missing_addresses(housing).select(
        "unique_id", F.struct(*SALE_KEY).alias("sale")
    )
    duplicate_groups = (
        records.groupBy("sale")
        .agg(
            F.min("unique_id").alias("kept_unique_id"), F.count("*").alias("group_size")
        )
        .filter(F.col("group_size") > 1)
    )
    duplicates = salted_lookup(records, duplicate_groups, ["sale"])
    return duplicates.filter(F.col("unique_id") != F.col("kept_unique_id")).drop("sale")
