"""Streaming jobs for shop orders and deliveries."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.functions.evaluation import prevent_inlining
from tallyhouse.functions.times import SECONDS_PER_HOUR, elapsed_seconds, period_index
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.salting import salted_join
from tallyhouse.plans.delivery.cleaning import clean_runs, is_delivered
from tallyhouse.plans.loyalty.scheme import (
    STANDARD_SCHEME,
    extract_members,
    join_menu_prices,
    extract_sales,
)
from tallyhouse.sources.batched import BatchedTable, UpsertTable
from tallyhouse.sources.scratch import cached
from tallyhouse.streaming.history import HourlyHistory
from tallyhouse.streaming.job import StreamJob

MAX_WAIT_HOURS = 3


class OrderPickups(StreamJob):
    """Join order lines to the delivered runs that picked up the order within three hours.

    Either side may arrive first, with any delay. Each match is written exactly once, by the batch
    that contains the later-arriving row.
    """

    @cached_property
    def history(self) -> HourlyHistory:
        schema = (
            "order_id bigint, customer_id bigint, product_id bigint, order_time timestamp_ntz, "
            "runner_id bigint, pickup_time timestamp_ntz"
        )
        return HourlyHistory(self.store, "order_events_seen", schema)

    def open_table(self) -> BatchedTable:
        schema = (
            "order_id bigint, customer_id bigint, product_id bigint, runner_id bigint, "
            "order_time timestamp_ntz, pickup_time timestamp_ntz, wait_seconds bigint"
        )
        return BatchedTable(self.store, "order_pickups", schema)

    def stream(self) -> DataFrame:
        order_lines_df = self.source("customer_orders").drop("exclusions", "extras")
        runs_df = clean_runs(self.source("runner_orders")).filter(is_delivered())
        pickup_time = prevent_inlining(F.col("pickup_time")).alias("pickup_time")
        events_df = union_by_name(
            [order_lines_df, runs_df.select("order_id", "runner_id", pickup_time)]
        )
        hour = period_index(F.coalesce("order_time", "pickup_time"), SECONDS_PER_HOUR)
        return events_df.withColumn("hour", hour).filter(
            all_not_null(["order_id", "hour"])
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.history.add(batch_id, batch_df)
        history_df = self.history.near(batch_id, new_df, hours=MAX_WAIT_HOURS)
        self.table.write(
            batch_id,
            union_by_name(
                [
                    _join_lines_to_runs(new_df, union_by_name([history_df, new_df])),
                    _join_lines_to_runs(history_df, new_df),
                ]
            ),
        )


def _join_lines_to_runs(
    line_events_df: DataFrame, run_events_df: DataFrame
) -> DataFrame:
    """Join on order ID and time bucket, so a reused order ID only matches rows close in time."""
    time_bucket = F.floor(F.col("hour") / MAX_WAIT_HOURS)
    order_lines_df = line_events_df.filter(F.col("order_time").isNotNull()).select(
        "order_id", "customer_id", "product_id", "order_time", time_bucket.alias("slot")
    )
    runs_df = run_events_df.filter(F.col("pickup_time").isNotNull()).select(
        "order_id",
        "runner_id",
        "pickup_time",
        F.explode(F.array(time_bucket - 1, time_bucket)).alias("slot"),
    )
    order_time = F.col("order_time")
    pickup_time = F.col("pickup_time")
    return (
        salted_join(order_lines_df, runs_df, ["order_id", "slot"])
        .filter(
            pickup_time.between(
                order_time, order_time + F.expr(f"INTERVAL {MAX_WAIT_HOURS} HOURS")
            )
        )
        .select(
            "order_id",
            "customer_id",
            "product_id",
            "runner_id",
            order_time,
            pickup_time,
            elapsed_seconds(order_time, pickup_time).alias("wait_seconds"),
        )
    )


class LoyaltyPoints(StreamJob):
    """Maintain each customer's sale count and loyalty points balance.

    Each batch reloads the menu and the sign-ups of the customers in that batch. Earned points are
    added to the balances as of the previous batch, so replays are idempotent.
    """

    def open_table(self) -> UpsertTable:
        schema = "customer_id bigint, sale_count bigint, points bigint"
        return UpsertTable(self.store, "loyalty_balances", schema, ["customer_id"])

    def stream(self) -> DataFrame:
        return extract_sales(self.source("customer_orders")).filter(
            F.col("customer_id").isNotNull()
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        menu_df = self.raw.read("menu")
        signups_df = self.raw.read("signups")
        with cached(batch_df.select("customer_id").distinct()) as customers_df:
            batch_signups_df = signups_df.join(
                customers_df.toDF("account_id"), "account_id", "left_semi"
            )
            earnings_df = STANDARD_SCHEME.earnings(
                join_menu_prices(batch_df, menu_df), extract_members(batch_signups_df)
            )
            balances_df = (
                earnings_df.unionByName(
                    self.table.read_keys(customers_df, before=batch_id)
                )
                .groupBy("customer_id")
                .agg(
                    F.sum("sale_count").alias("sale_count"),
                    F.sum("points").alias("points"),
                )
            )
            self.table.write(batch_id, balances_df)
