"""Pickup wait time statistics for orders.

A wait is the number of minute boundaries between an order time and a pickup time of the same
order: 10:00:50 to 10:02:10 is 2. An order may have many of each. Over all pairs, the mean wait is
the difference of the two sides' means and its variance is the sum of their variances, so each side
is aggregated separately to avoid a many-to-many join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import SECONDS_PER_MINUTE, period_index
from tallyhouse.operators.joins import lookup
from tallyhouse.plans.delivery.cleaning import is_delivered


def _summarize_times(time_col: str) -> Column:
    """Aggregate a timestamp column, truncated to minutes, into a struct of summary statistics."""
    minute = period_index(F.col(time_col), SECONDS_PER_MINUTE)
    min_minute = F.min(minute)
    return F.struct(
        F.count(minute).alias("count"),
        min_minute.alias("first"),
        F.max(minute).alias("last"),
        # Store the mean as an offset from `first` to avoid losing floating-point precision.
        F.try_divide(
            F.sum(minute) - min_minute * F.count(minute), F.count(minute)
        ).alias("offset"),
        F.var_pop(minute).alias("variance"),
    )


def _compute_wait_stats(order_stats: DataFrame, pickup_stats: DataFrame) -> DataFrame:
    """Join order and pickup time summaries on `order_id` and compute wait statistics."""
    start, end = F.col("placed"), F.col("picked")
    return lookup(pickup_stats, order_stats, ["order_id"]).withColumns(
        {
            "waits": start["count"] * end["count"],
            "mean_wait": (end["first"] - start["first"])
            + (end["offset"] - start["offset"]),
            "wait_variance": start["variance"] + end["variance"],
            "least_wait": end["first"] - start["last"],
            "most_wait": end["last"] - start["first"],
        }
    )


def _weighted_mean(value: Column) -> Column:
    """Return the mean of `value`, weighted by each row's `waits` count."""
    return F.try_divide(F.sum(value * F.col("waits")), F.sum("waits"))


def avg_pickup_minutes(order_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each runner's mean wait on delivered orders, ignoring duplicate rows."""
    order_stats = (
        order_lines.select("order_id", "order_time")
        .distinct()
        .groupBy("order_id")
        .agg(_summarize_times("order_time").alias("placed"))
    )
    pickup_stats = (
        runs.filter(is_delivered())
        .select("order_id", "runner_id", "pickup_time")
        .distinct()
        .groupBy("order_id", "runner_id")
        .agg(_summarize_times("pickup_time").alias("picked"))
    )
    avg_wait = _weighted_mean(F.col("mean_wait")).alias("average_time")
    return (
        _compute_wait_stats(order_stats, pickup_stats)
        .groupBy("runner_id")
        .agg(avg_wait)
    )


def _compute_batch_waits(order_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute batch wait statistics by order and batch `size`.

    A batch is the delivered items that share an order, an order time and a pickup time.
    """
    order_stats = (
        order_lines.groupBy("order_id", "order_time")
        .agg(F.count("*").alias("lines"))
        .groupBy("order_id", "lines")
        .agg(_summarize_times("order_time").alias("placed"))
    )
    pickup_stats = (
        runs.filter(is_delivered())
        .groupBy("order_id", "pickup_time")
        .agg(F.count("*").alias("runs"))
        .groupBy("order_id", "runs")
        .agg(_summarize_times("pickup_time").alias("picked"))
    )
    return _compute_wait_stats(order_stats, pickup_stats).withColumn(
        "size", F.col("lines") * F.col("runs")
    )


def prep_time_by_order_size(order_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the mean wait for each batch size, per batch and per item."""
    return (
        _compute_batch_waits(order_lines, runs)
        .groupBy(F.col("size").alias("pizza_order"))
        .agg(_weighted_mean(F.col("mean_wait")).alias("avg_time_per_order"))
        .withColumn(
            "avg_time_per_pizza", F.col("avg_time_per_order") / F.col("pizza_order")
        )
    )


def prep_time_regression(order_lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of wait time on batch size and compute their correlation.

    The coefficients and correlation are null unless sizes differ. The correlation is also null if
    all waits are equal.
    """
    size = F.col("size").cast("double")
    wait = F.col("mean_wait")
    size_variance = F.when(
        F.min(size) < F.max(size),
        _weighted_mean(size * size) - _weighted_mean(size) ** 2,
    )
    wait_variance = F.when(
        F.min("least_wait") < F.max("most_wait"),
        _weighted_mean(wait * wait + F.col("wait_variance"))
        - _weighted_mean(wait) ** 2,
    )
    covariance = _weighted_mean(size * wait) - _weighted_mean(size) * _weighted_mean(
        wait
    )
    slope = F.try_divide(covariance, size_variance)
    return (
        _compute_batch_waits(order_lines, runs)
        .filter(F.col("waits") > 0)
        .agg(
            F.coalesce(F.sum("waits"), F.lit(0)).alias("observations"),
            (_weighted_mean(wait) - slope * _weighted_mean(size)).alias("intercept"),
            slope.alias("minutes_per_item"),
            F.try_divide(covariance, F.sqrt(size_variance * wait_variance)).alias(
                "correlation"
            ),
        )
    )
