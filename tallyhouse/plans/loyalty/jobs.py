"""Entry point for the job that writes all loyalty reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.loyalty import customers, membership
from tallyhouse.plans.loyalty.scheme import LoyaltyInputs
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.store import Store


def write_reports(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the enriched sales and nine reports, overwriting any existing output.

    Returns the stored customer totals: each customer's spend, visit days and points.
    """
    inputs = LoyaltyInputs(RawTables(spark, input_dir))
    tables = (inputs.sales, inputs.menu, inputs.members)
    store = Store(spark, output_dir)
    enriched_sales = store.replace("enriched_sales", membership.enrich_sales(*tables))
    reports = {
        "customer_totals": customers.customer_totals(inputs.named_sales),
        "first_purchases": customers.first_purchases(enriched_sales),
        "top_product": customers.top_product(enriched_sales),
        "favourite_products": customers.favourite_products(enriched_sales),
        "first_purchase_after_joining": membership.first_purchase_after_joining(
            *tables
        ),
        "purchase_before_joining": membership.purchase_before_joining(*tables),
        "pre_membership_totals": membership.pre_membership_totals(*tables),
        "promo_points": membership.promo_points(*tables),
        "member_purchase_ranking": membership.member_purchase_ranking(*tables),
    }
    return store.replace_all(reports)["customer_totals"]
