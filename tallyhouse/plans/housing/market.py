"""Price trends and parcel groupings derived from property sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.medians import exact_median
from tallyhouse.operators.salting import salted_lookup

DAYS_PER_YEAR = 365
# Deeds at or below this price are gifts or transfers within a family or firm, not market sales.
MAX_NOMINAL_PRICE = 1_000


def city_price_trend(clean_sales: DataFrame) -> DataFrame:
    """Return the priced sale count, exact median and year-over-year ratio per city and year."""
    sales = clean_sales.select(
        F.upper("property_split_city").alias("city"),
        F.year("sale_date_converted").alias("sale_year"),
        "sale_price",
    ).filter(
        (F.col("city") != "")
        & F.col("sale_year").isNotNull()
        & (F.col("sale_price") > 0)
    )
    prior_year_window = (
        Window.partitionBy("city").orderBy("sale_year").rangeBetween(-1, -1)
    )
    return exact_median(sales, ["city", "sale_year"], "sale_price").select(
        "city",
        "sale_year",
        F.col("value_count").alias("sale_count"),
        F.col("median").alias("median_price"),
        (F.col("median") / F.max("median").over(prior_year_window)).alias(
            "price_ratio"
        ),
    )


def repeat_sale_trend(
    clean_sales: DataFrame, max_nominal_price: int = MAX_NOMINAL_PRICE
) -> DataFrame:
    """Return the resale count and median annualized price growth per year.

    Only resales at least a year after the previous sale count. Unlike a city median, this compares
    prices of the same parcel. Multi-parcel deeds are excluded because their price cannot be
    attributed to one parcel. If a parcel has several prices on one date, the highest is used.
    Sales at or below `max_nominal_price` are non-market transfers: they are counted in
    `nominal_sales` and skipped when pairing consecutive sales.
    """
    sales = clean_sales.withColumnRenamed("sale_date_converted", "sold").filter(
        all_not_null(["parcel_id", "sold"]) & (F.col("sale_price") > 0)
    )
    prices = (
        lookup(
            sales,
            _find_multi_parcel_deeds(clean_sales),
            ["legal_reference"],
            "left_anti",
        )
        .groupBy("parcel_id", "sold")
        .agg(F.max("sale_price").alias("price"))
    )
    parcel_window = Window.partitionBy("parcel_id").orderBy("sold")
    is_nominal = F.col("price") <= max_nominal_price
    market_sales = prices.filter(~is_nominal)
    resales = market_sales.select(
        F.year("sold").alias("resale_year"),
        (F.datediff("sold", F.lag("sold").over(parcel_window)) / DAYS_PER_YEAR).alias(
            "years"
        ),
        (F.col("price") / F.lag("price").over(parcel_window)).alias("ratio"),
    ).filter(F.col("years") >= 1)
    growth = resales.withColumn(
        "growth", 100 * (F.pow("ratio", 1 / F.col("years")) - 1)
    )
    medians = exact_median(growth, ["resale_year"], "growth")
    nominal_counts = (
        prices.filter(is_nominal).groupBy(F.year("sold").alias("resale_year")).count()
    )
    return (
        medians.join(nominal_counts, "resale_year", "full")
        .toDF("resale_year", "resales", "median_growth_pct", "nominal_sales")
        .fillna(0, subset=["resales", "nominal_sales"])
    )


def _find_multi_parcel_deeds(records: DataFrame) -> DataFrame:
    """Return multi-parcel deeds with their smallest parcel ID as `first`, ignoring blank deeds."""
    return (
        records.filter(F.trim("legal_reference") != "")
        .groupBy("legal_reference")
        .agg(F.min("parcel_id").alias("first"), F.max("parcel_id").alias("last"))
        .filter(F.col("first") < F.col("last"))
    )


def linked_parcel_groups(housing: DataFrame) -> DataFrame:
    """Return every parcel with the smallest parcel ID and the size of its connected component.

    Parcels are connected if shared deeds link them, directly or transitively. Each parcel on a deed
    gets an edge to the deed's smallest parcel ID, which connects them all with one edge per parcel.
    """
    records = housing.select("parcel_id", "legal_reference").filter(
        F.col("parcel_id").isNotNull()
    )
    edges = salted_lookup(
        records, _find_multi_parcel_deeds(records), ["legal_reference"]
    )
    components = connected_components(edges.select("parcel_id", "first")).toDF(
        "parcel_id", "component"
    )
    component_stats = components.groupBy("component").agg(
        F.min("parcel_id").alias("smallest"), F.count("*").alias("parcels")
    )
    return (
        records.select("parcel_id")
        .distinct()
        .join(lookup(components, component_stats, ["component"]), "parcel_id", "left")
        .select(
            "parcel_id",
            F.coalesce("smallest", "parcel_id").alias("group_parcel_id"),
            F.coalesce("parcels", F.lit(1)).alias("group_size"),
        )
    )
