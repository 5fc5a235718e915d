"""Purchase reports for all customers, regardless of membership.

Reports take sales enriched with `product_name` and `price`, both null for a product that is not
on the menu. Sales with a null `customer_id` are grouped as a single customer.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent
from tallyhouse.plans.loyalty.scheme import STANDARD_SCHEME, PointsScheme


def customer_spend(enriched_sales: DataFrame) -> DataFrame:
    """Return each customer's `total_spent`."""
    return enriched_sales.groupBy("customer_id").agg(
        F.sum("price").alias("total_spent")
    )


def visit_days(sales: DataFrame) -> DataFrame:
    """Return each customer's number of distinct purchase dates as `countdays`."""
    return sales.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("countdays")
    )


def loyalty_points(
    enriched_sales: DataFrame, scheme: PointsScheme = STANDARD_SCHEME
) -> DataFrame:
    """Return `total_point` for each customer with a priced sale, excluding the welcome bonus."""
    priced_sales = enriched_sales.filter(F.col("price").isNotNull())
    return priced_sales.groupBy("customer_id").agg(
        F.sum(scheme.everyday_points()).alias("total_point")
    )


def customer_totals(
    enriched_sales: DataFrame, scheme: PointsScheme = STANDARD_SCHEME
) -> DataFrame:
    """Compute each customer's spend, visit days and points in a single pass."""
    return enriched_sales.groupBy("customer_id").agg(
        F.sum("price").alias("total_spent"),
        F.count_distinct("order_date").alias("countdays"),
        F.sum(scheme.everyday_points()).alias("total_point"),
    )


def first_purchases(enriched_sales: DataFrame, per_customer: bool = True) -> DataFrame:
    """Return the distinct products that each customer bought on their first purchase date.

    If `per_customer` is false, the earliest date across all sales is used, so customers who first
    bought later are omitted.
    """
    first_purchase_dates = enriched_sales.groupBy("customer_id", "product_name").agg(
        F.min("order_date").alias("first_bought")
    )
    if per_customer:
        first_day = F.min("first_bought").over(Window.partitionBy("customer_id"))
    else:
        first_day = enriched_sales.agg(F.min("order_date")).scalar()
    return (
        first_purchase_dates.withColumn("first_day", first_day)
        .filter(F.col("first_bought") == F.col("first_day"))
        .select("customer_id", "product_name")
    )


def top_product(enriched_sales: DataFrame, n: int = 1) -> DataFrame:
    """Return the top `n` products by count of sales with a non-null date, breaking ties by name."""
    return (
        enriched_sales.groupBy(F.col("product_name").alias("most_purchased_item"))
        .agg(F.count("order_date").alias("purchased_time"))
        .orderBy(F.desc("purchased_time"), F.asc_nulls_last("most_purchased_item"))
        .limit(n)
    )


def favourite_products(enriched_sales: DataFrame) -> DataFrame:
    """Return each customer's most purchased products, including ties. Null names count as zero."""
    return (
        enriched_sales.groupBy("customer_id", "product_name")
        .agg(F.count("product_name").alias("number_order"))
        .withColumn(
            "most", F.max("number_order").over(Window.partitionBy("customer_id"))
        )
        .filter(F.col("number_order") == F.col("most"))
        .drop("most")
    )


def repeat_purchase_cohorts(sales: DataFrame) -> DataFrame:
    """Return monthly active customers and retention rate for each first-purchase-month cohort.

    Null customer IDs are excluded. Month 0 contains the whole cohort; months in which the cohort
    made no purchases are omitted.
    """
    customer_months = (
        sales.dropna(subset=["customer_id", "order_date"])
        .select("customer_id", F.trunc("order_date", "month").alias("month"))
        .distinct()
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_age = (
        F.months_between("month", "first_month").cast("int").alias("months_since_first")
    )
    cohort_size = F.max("customers").over(Window.partitionBy("first_month"))
    return (
        customer_months.groupBy("first_month", cohort_age)
        .agg(F.count("*").alias("customers"))
        .withColumn("share_pct", percent(F.col("customers"), cohort_size))
    )
