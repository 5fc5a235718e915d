"""Purchases before and after joining the scheme. Those on the join date count as member purchases.

Per-customer calculations run on sales pre-aggregated to one row per customer and date to avoid
skew: a shared counter account with a third of all sales costs no more than a daily customer.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.salting import salted_lookup
from tallyhouse.plans.loyalty.scheme import (
    STANDARD_SCHEME,
    PointsScheme,
    join_menu_prices,
)

PROMO_MONTH = date(2021, 1, 1)


def _is_member_purchase() -> Column:
    return F.col("order_date") >= F.col("join_date")


def _yes_no_flag(condition: Column) -> Column:
    return F.when(condition, "Y").otherwise("N")


def _aggregate_visits(priced_sales: DataFrame) -> DataFrame:
    return priced_sales.groupBy("customer_id", "order_date").agg(
        F.count("*").alias("items"), F.sum("price").alias("spend")
    )


def enrich_sales(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Enrich every sale with its product name, price and a Y/N `member` flag."""
    with_members = salted_lookup(sales, members, ["customer_id"], "left")
    return join_menu_prices(with_members, menu, keep_unknown=True).select(
        "customer_id",
        "order_date",
        "product_name",
        "price",
        _yes_no_flag(_is_member_purchase()).alias("member"),
    )


def first_purchase_after_joining(
    sales: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the items that each member bought on their first purchase date as a member."""
    return _products_bought_on_day(
        sales, menu, members, _is_member_purchase(), F.min("order_date")
    )


def purchase_before_joining(
    sales: DataFrame, menu: DataFrame, members: DataFrame, latest: bool = True
) -> DataFrame:
    """Return each member's items from their last (if `latest`) or first pre-membership visit."""
    date_agg = F.max("order_date") if latest else F.min("order_date")
    return _products_bought_on_day(
        sales, menu, members, ~_is_member_purchase(), date_agg
    )


def _products_bought_on_day(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    condition: Column,
    date_agg: Column,
) -> DataFrame:
    target_dates = (
        _aggregate_visits(join_menu_prices(sales, menu))
        .join(members, "customer_id")
        .filter(condition)
        .groupBy("customer_id")
        .agg(date_agg.alias("order_date"))
    )
    matched_sales = salted_lookup(
        sales, target_dates, ["customer_id", "order_date"], "left_semi"
    )
    return join_menu_prices(matched_sales, menu).select("customer_id", "product_name")


def pre_membership_totals(
    sales: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each member's item count and total spend before joining."""
    return (
        _aggregate_visits(join_menu_prices(sales, menu))
        .join(members, "customer_id")
        .filter(~_is_member_purchase())
        .groupBy("customer_id")
        .agg(
            F.sum("items").alias("total_item"),
            F.sum("spend").alias("total_amount_spent"),
        )
    )


def promo_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    month: date = PROMO_MONTH,
    scheme: PointsScheme = STANDARD_SCHEME,
) -> DataFrame:
    """Return each member's points as of the end of `month`, including pre-membership sales."""
    eligible_sales = join_menu_prices(sales, menu).filter(
        F.col("order_date") <= F.last_day(F.lit(month))
    )
    member_points = scheme.earnings(eligible_sales, members, members_only=True)
    return member_points.select("customer_id", F.col("points").alias("total_points"))


def member_purchase_ranking(
    sales: DataFrame, menu: DataFrame, members: DataFrame
) -> DataFrame:
    """Return every priced sale, ranked by date among its customer's member purchases.

    Sales on the same date share a rank and leave a gap, as with SQL `RANK`. Non-member purchases
    have a null rank.
    """
    running_total = F.sum("items").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    ranks = (
        _aggregate_visits(join_menu_prices(sales, menu))
        .join(members, "customer_id")
        .filter(_is_member_purchase())
        .select(
            "customer_id",
            "order_date",
            (running_total - F.col("items") + 1).alias("ranking"),
        )
    )
    ranked_sales = salted_lookup(sales, ranks, ["customer_id", "order_date"], "left")
    return join_menu_prices(ranked_sales, menu).select(
        "customer_id",
        "order_date",
        "product_name",
        "price",
        _yes_no_flag(F.col("ranking").isNotNull()).alias("member"),
        "ranking",
    )


def membership_spend_change(
    sales: DataFrame, menu: DataFrame, members: DataFrame, days: int = 30
) -> DataFrame:
    """Count members per join month, with spend and visits in the `days` before/after joining."""
    days_since_join = F.datediff("order_date", "join_date")
    periods = {
        "before": days_since_join.between(-days, -1),
        "after": days_since_join.between(0, days - 1),
    }
    agg_exprs = {
        f"{metric}_{period}": F.sum(F.when(in_period, amount).otherwise(0))
        for metric, amount in {
            "spend": F.coalesce("spend", F.lit(0)),
            "visits": 1,
        }.items()
        for period, in_period in periods.items()
    }
    return (
        members.filter(F.col("join_date").isNotNull())
        .join(
            _aggregate_visits(join_menu_prices(sales, menu, keep_unknown=True)),
            "customer_id",
            "left",
        )
        .groupBy("customer_id", F.trunc("join_date", "month").alias("join_month"))
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .groupBy("join_month")
        .agg(
            F.count("*").alias("members"),
            *[F.sum(name).alias(name) for name in agg_exprs],
        )
    )
