"""Input tables and points rules for the loyalty scheme."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.raw import RawTables


def extract_sales(orders: DataFrame) -> DataFrame:
    """Return `customer_id`, `order_date` and `product_id` per order line, even if cancelled."""
    return orders.select(
        "customer_id", F.to_date("order_time").alias("order_date"), "product_id"
    )


def extract_members(signups: DataFrame) -> DataFrame:
    """Return one row per member: `customer_id` and the earliest `join_date` (null if unknown)."""
    return (
        signups.filter(
            (F.col("account_kind") == "member") & F.col("account_id").isNotNull()
        )
        .groupBy(F.col("account_id").alias("customer_id"))
        .agg(F.min("signup_date").alias("join_date"))
    )


def join_menu_prices(
    sales: DataFrame, menu: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Add `product_name` and `price` from the menu. Drop unmatched sales unless `keep_unknown`."""
    products = menu.select("product_id", "product_name", "price")
    return sales.join(products, "product_id", "left" if keep_unknown else "inner")


@dataclass(frozen=True)
class LoyaltyInputs:
    """Sales, menu and member DataFrames, loaded lazily from a directory of raw tables."""

    raw: RawTables

    @cached_property
    def sales(self) -> DataFrame:
        return extract_sales(self.raw.read("customer_orders"))

    @cached_property
    def menu(self) -> DataFrame:
        return self.raw.read("menu")

    @cached_property
    def members(self) -> DataFrame:
        return extract_members(self.raw.read("signups"))

    @cached_property
    def named_sales(self) -> DataFrame:
        """All sales, left-joined to the menu for product name and price."""
        return join_menu_prices(self.sales, self.menu, keep_unknown=True)


@dataclass(frozen=True)
class PointsScheme:
    """Rules for earning points, with rates in points per unit of price.

    The bonus rate applies to the bonus product, and to all products during a member's first
    `welcome_days` days. The two bonuses do not stack.
    """

    rate: int = 10
    bonus_rate: int = 20
    bonus_product: int = 1
    welcome_days: int = 7

    def everyday_points(self) -> Column:
        """Return the points that a priced sale earns outside the welcome period."""
        rate = F.when(F.col("product_id") == self.bonus_product, self.bonus_rate)
        return F.col("price").cast("bigint") * rate.otherwise(self.rate)

    def earnings(
        self, priced_sales: DataFrame, members: DataFrame, members_only: bool = False
    ) -> DataFrame:
        """Return each customer's `sale_count` and `points`, including the welcome bonus."""
        daily_totals = priced_sales.groupBy("customer_id", "order_date").agg(
            F.count("*").alias("sales"),
            F.sum(self.everyday_points()).alias("everyday"),
            (F.sum("price") * self.bonus_rate).alias("welcome"),
        )
        in_welcome_period = F.datediff("order_date", "join_date").between(
            0, self.welcome_days - 1
        )
        points = F.when(in_welcome_period, F.col("welcome")).otherwise(
            F.col("everyday")
        )
        return (
            daily_totals.join(
                members, "customer_id", "inner" if members_only else "left"
            )
            .groupBy("customer_id")
            .agg(F.sum("sales").alias("sale_count"), F.sum(points).alias("points"))
        )


STANDARD_SCHEME = PointsScheme()
