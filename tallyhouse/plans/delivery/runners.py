"""Runner performance metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent, integer_divide
from tallyhouse.functions.times import (
    SECONDS_PER_MINUTE,
    calendar_week,
    elapsed_seconds,
)
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.plans.delivery.cleaning import RATING_RANGE, is_delivered
from tallyhouse.plans.delivery.orders import delivered_items, counts_per_order

MINUTES_PER_HOUR = 60
POOR_RATING_THRESHOLD = 2


def _valid_rating() -> Column:
    return F.when(F.col("rating").between(*RATING_RANGE), F.col("rating"))


def _mean_speed() -> Column:
    """Return mean km/h to two decimal places, over runs with a distance and a positive duration."""
    speed = F.try_divide("distance", "duration") * MINUTES_PER_HOUR
    return F.round(F.avg(speed), 2).alias("avg_speed")


def signups_by_week(signups: DataFrame, anchor: date | None = None) -> DataFrame:
    """Count signups per calendar week across all years, or per seven-day period from `anchor`."""
    signup_date = F.col("signup_date")
    if anchor is None:
        week = calendar_week(signup_date)
    else:
        week = (F.floor(F.datediff(signup_date, F.lit(anchor)) / 7) + 1).cast("int")
    return signups.groupBy(week.alias("week")).agg(
        F.count("account_id").alias("runner_count")
    )


def deliveries_per_courier(runs: DataFrame) -> DataFrame:
    """Count delivered runs for each runner who has any. A null runner id has a count of 0."""
    delivered = runs.filter(is_delivered())
    return delivered.groupBy("runner_id").agg(
        F.count("runner_id").alias("successful_orders")
    )


def courier_success_rate(runs: DataFrame) -> DataFrame:
    """Return each runner's delivered run count and success rate as a truncated percentage."""
    success_pct = integer_divide(100 * F.count_if(is_delivered()), F.count("*"))
    return runs.groupBy("runner_id").agg(
        F.count(F.when(is_delivered(), F.col("runner_id"))).alias("successful_orders"),
        success_pct.cast("int").alias("success_perc"),
    )


def runner_ratings(runs: DataFrame) -> DataFrame:
    """Return delivered and rated run counts, mean rating and poor-rating percentage per runner.

    Ratings outside `RATING_RANGE` are ignored.
    """
    rating = _valid_rating()
    return (
        runs.filter(is_delivered() & F.col("runner_id").isNotNull())
        .groupBy("runner_id")
        .agg(
            F.count("*").alias("delivered_runs"),
            F.count(rating).alias("rated_runs"),
            F.avg(rating).alias("avg_rating"),
            percent(F.count_if(rating <= POOR_RATING_THRESHOLD), F.count(rating)).alias(
                "poor_pct"
            ),
        )
    )


def delivery_time_spread(runs: DataFrame) -> DataFrame:
    """Return the maximum, minimum and range of delivery durations in minutes."""
    max_duration = F.max("duration")
    min_duration = F.min("duration")
    return runs.filter(is_delivered()).agg(
        max_duration.alias("longest"),
        min_duration.alias("shortest"),
        (max_duration - min_duration).alias("dif_longest_shortest"),
    )


def delivery_speed(runs: DataFrame) -> DataFrame:
    """Return the mean speed per runner and delivered order."""
    return (
        runs.filter(is_delivered()).groupBy("runner_id", "order_id").agg(_mean_speed())
    )


def avg_distance_per_customer(
    lines: DataFrame, runs: DataFrame, per_order: bool = False
) -> DataFrame:
    """Return each customer's mean delivery distance, weighted by item count unless `per_order`."""
    weight = F.lit(1) if per_order else F.col("lines")
    total, count = (
        F.sum(F.col(name) * weight) for name in ("total_distance", "known_distances")
    )
    return (
        delivered_items(lines, runs, "customer_id")
        .groupBy("customer_id")
        .agg(F.try_divide(total, count).alias("average_distance"))
    )


def delivery_report(
    lines: DataFrame, runs: DataFrame, wrap_hour: bool = False
) -> DataFrame:
    """Join each order to its delivered runs, with rating, wait time, speed and item count.

    Orders with no runs are included; orders with only cancelled runs are not. The wait time is in
    whole minutes, modulo 60 if `wrap_hour` is set.
    """
    item_counts = lines.groupBy("order_id", "customer_id", "order_time").agg(
        F.count("product_id").alias("items")
    )
    rating = _valid_rating().alias("rating")
    deliveries = (
        runs.filter(is_delivered() & F.isnotnull("order_id"))
        .groupBy("order_id", "runner_id", rating, "pickup_time", "duration")
        .agg(F.count("*").alias("runs"), _mean_speed())
    )
    # Add a placeholder run for orders that have none so an inner join can be used. Unlike an outer
    # join, it allows skewed partitions to be split on either side.
    # The struct makes the join key null-safe, so lines with a null id also match their placeholder.
    placeholders = counts_per_order(lines, runs).filter(
        "run_count = 0 OR order_id IS NULL"
    )
    join_key = F.struct("order_id")
    padded_runs = (
        union_by_name([deliveries, placeholders.select("order_id")])
        .withColumn("order", join_key)
        .drop("order_id")
    )
    joined = lookup(item_counts.withColumn("order", join_key), padded_runs, ["order"])

    wait_seconds = elapsed_seconds(F.col("order_time"), F.col("pickup_time"))
    wait_minutes = integer_divide(wait_seconds, F.lit(SECONDS_PER_MINUTE))
    return joined.select(
        "customer_id",
        "order_id",
        "runner_id",
        "rating",
        "order_time",
        "pickup_time",
        (wait_minutes % MINUTES_PER_HOUR if wrap_hour else wait_minutes).alias(
            "time_order_pickup"
        ),
        "duration",
        "avg_speed",
        (F.col("items") * F.coalesce("runs", F.lit(1))).alias("pizza_count"),
    )
