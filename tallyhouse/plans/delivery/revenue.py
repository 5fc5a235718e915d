"""Revenue and profit from delivered orders. Items that are not on the menu are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import id_list
from tallyhouse.plans.delivery.orders import deliveries_per_order

FEE_PER_EXTRA = 1
PAY_PER_KM = 0.3


def _revenue_per_order(priced_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each delivered order's revenue (`takings`): its total `price` times its deliveries."""
    order_totals = priced_lines.groupBy("order_id").agg(F.sum("price").alias("value"))
    delivered = order_totals.join(deliveries_per_order(runs), "order_id")
    return delivered.withColumn("takings", F.col("value") * F.col("deliveries"))


def base_revenue(lines: DataFrame, runs: DataFrame, menu: DataFrame) -> DataFrame:
    """Return total revenue at menu prices, with no charge for extras."""
    order_revenue = _revenue_per_order(lines.join(menu, "product_id"), runs)
    return order_revenue.agg(F.sum("takings").alias("total_revenue"))


def revenue_with_extras(
    lines: DataFrame,
    runs: DataFrame,
    menu: DataFrame,
    fee: int = FEE_PER_EXTRA,
    by_length: bool = False,
) -> DataFrame:
    """Return total revenue, charging `fee` for each id in a line's extras.

    With `by_length`, the number of extras is inferred from the string length instead of parsing
    the list: one for a single byte, and two for anything longer.
    """
    if by_length:
        length = F.octet_length("extras")
        extra_count = F.when(length == 1, 1).when(length > 1, 2).otherwise(0)
    else:
        extra_count = F.size(id_list("extras"))
    price = F.col("price") + extra_count.cast("bigint") * fee
    order_revenue = _revenue_per_order(
        lines.join(menu, "product_id").withColumn("price", price), runs
    )
    return order_revenue.agg(F.sum("takings").alias("total_earn"))


def delivery_profit(
    lines: DataFrame, runs: DataFrame, menu: DataFrame, pay_per_km: float = PAY_PER_KM
) -> DataFrame:
    """Return revenue at menu prices, distance-based runner pay, and the resulting profit."""
    revenue = F.sum("takings")
    cost = F.sum("total_distance") * pay_per_km
    return _revenue_per_order(lines.join(menu, "product_id"), runs).agg(
        revenue.alias("revenue"),
        cost.alias("total_cost"),
        (revenue - cost).alias("profit"),
    )
