"""Loyalty queries over a directory of raw tables. Queries that write use a new scratch store."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.loyalty import customers, jobs, membership
from tallyhouse.plans.loyalty.scheme import LoyaltyInputs
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.store import Store


def loyalty_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all loyalty reports, and return each customer's spend, visit days and points."""
    return jobs.write_reports(spark, data_dir, new_scratch_path(spark, "loyalty"))


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every sale with its product name, price and membership status, and read it back."""
    enriched_sales = membership.enrich_sales(*_load_sales_menu_members(spark, data_dir))
    return Store.scratch(spark, "loyalty").replace("enriched_sales", enriched_sales)


def customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's total spend."""
    return customers.customer_spend(_load_inputs(spark, data_dir).named_sales)


def visit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's number of distinct purchase dates."""
    return customers.visit_days(_load_inputs(spark, data_dir).sales)


def loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's points, excluding the welcome bonus."""
    return customers.loyalty_points(_load_inputs(spark, data_dir).named_sales)


def first_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that each customer bought on their first purchase date."""
    return customers.first_purchases(_load_inputs(spark, data_dir).named_sales)


def top_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling product and its purchase count."""
    return customers.top_product(_load_inputs(spark, data_dir).named_sales)


def favourite_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most purchased products."""
    return customers.favourite_products(_load_inputs(spark, data_dir).named_sales)


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each first-purchase-month cohort."""
    return customers.repeat_purchase_cohorts(_load_inputs(spark, data_dir).sales)


def first_purchase_after_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that each member bought on their first purchase date as a member."""
    return membership.first_purchase_after_joining(
        *_load_sales_menu_members(spark, data_dir)
    )


def purchase_before_joining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items that each member bought on their last purchase date before joining."""
    return membership.purchase_before_joining(
        *_load_sales_menu_members(spark, data_dir)
    )


def pre_membership_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's item count and total spend before joining."""
    return membership.pre_membership_totals(*_load_sales_menu_members(spark, data_dir))


def promo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's points at the end of the promo month, including the welcome bonus."""
    return membership.promo_points(*_load_sales_menu_members(spark, data_dir))


def member_purchase_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every priced sale with its rank among the customer's member purchases."""
    return membership.member_purchase_ranking(
        *_load_sales_menu_members(spark, data_dir)
    )


def membership_spend_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return members' spend and visits in the 30 days before and after joining, by join month."""
    return membership.membership_spend_change(
        *_load_sales_menu_members(spark, data_dir)
    )


def _load_inputs(spark: SparkSession, data_dir: str) -> LoyaltyInputs:
    return LoyaltyInputs(RawTables(spark, data_dir))


def _load_sales_menu_members(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ...]:
    inputs = _load_inputs(spark, data_dir)
    return inputs.sales, inputs.menu, inputs.members
