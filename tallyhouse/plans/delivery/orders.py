"""Order and delivery volume metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.functions.times import weekday_name
from tallyhouse.operators.joins import lookup, union_by_name
from tallyhouse.plans.delivery.cleaning import is_customised, is_delivered


def deliveries_per_order(runs: DataFrame) -> DataFrame:
    """Return the delivery count and the count and sum of non-null distances per order id."""
    return (
        runs.filter(is_delivered())
        .groupBy("order_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count("distance").alias("known_distances"),
            F.sum("distance").alias("total_distance"),
        )
    )


def delivered_items(
    lines: DataFrame, runs: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Count `lines`, `deliveries` and delivered `items` per delivered order and `group_cols`."""
    line_counts = lines.groupBy("order_id", *group_cols).agg(
        F.count("*").alias("lines")
    )
    delivered = lookup(line_counts, deliveries_per_order(runs), ["order_id"])
    return delivered.withColumn("items", F.col("lines") * F.col("deliveries"))


def counts_per_order(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Count lines, runs and delivered runs per order id. A null id has a line count of 0."""
    combined = union_by_name(
        [
            lines.select("order_id", F.col("order_id").isNotNull().alias("line")),
            runs.select("order_id", is_delivered().alias("delivered")),
        ]
    )
    return combined.groupBy("order_id").agg(
        F.count_if("line").alias("line_count"),
        F.count("delivered").alias("run_count"),
        F.count_if("delivered").alias("delivered_runs"),
    )


def _delivered_items_with_empty_orders(
    lines: DataFrame, runs: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Count delivered `items` per order and `group_cols`; orders without lines get nulls and 0.

    Equivalent to an outer join, which could not split the skewed partition of a very large order.
    Both union branches reuse the same two aggregates, so Spark scans and shuffles each table once.
    """
    # Wrap the id in a non-null struct; otherwise a null filter is pushed down into only one branch.
    struct_key = {"order_id": F.struct("order_id")}
    line_counts = (
        lines.dropna(subset="order_id")
        .groupBy("order_id", *group_cols)
        .count()
        .withColumns(struct_key)
    )
    deliveries = deliveries_per_order(runs).withColumns(struct_key)
    empty_orders = (
        union_by_name([line_counts, deliveries])
        .groupBy("order_id")
        .agg(F.sum("count").alias("count"), F.sum("deliveries").alias("deliveries"))
        .filter(F.isnull("count"))
    )
    item_count = F.coalesce("count", F.lit(0)) * F.col("deliveries")
    return union_by_name(
        [lookup(line_counts, deliveries, ["order_id"]), empty_orders]
    ).withColumn("items", item_count)


def items_ordered(lines: DataFrame) -> DataFrame:
    """Count ordered items, including cancelled ones."""
    return lines.agg(F.count("order_id").alias("total_pizza_ordered"))


def unique_orders(lines: DataFrame) -> DataFrame:
    """Count distinct orders."""
    return lines.agg(F.count_distinct("order_id").alias("unique_orders"))


def delivered_by_product(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Count delivered items per product.

    Deliveries with no lines or a null product id appear as a null product with a count of 0.
    """
    item_count = F.when(F.col("product_id").isNotNull(), F.col("items")).otherwise(0)
    return (
        _delivered_items_with_empty_orders(lines, runs, "product_id")
        .groupBy("product_id")
        .agg(F.sum(item_count).alias("amount_of_delivered_pizza"))
    )


def customer_product_mix(lines: DataFrame, menu: DataFrame) -> DataFrame:
    """Count ordered items per customer and product name, including cancelled ones."""
    with_product_names = lines.join(menu, "product_id")
    return with_product_names.groupBy("customer_id", "product_name").agg(
        F.count("*").alias("amount_pizza")
    )


def largest_delivered_order(lines: DataFrame, runs: DataFrame, n: int = 1) -> DataFrame:
    """Return the top `n` orders by delivered item count, breaking ties by lowest order id."""
    return (
        counts_per_order(lines, runs)
        .select(
            "order_id",
            (F.col("line_count") * F.col("delivered_runs")).alias("number_order"),
        )
        .filter(F.col("number_order") > 0)
        .orderBy(F.desc("number_order"), "order_id")
        .limit(n)
    )


def order_dispatch_audit(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return orders that have no run, have no lines, or were delivered more than once."""
    problem = (
        F.when(F.col("run_count") == 0, "no_run")
        .when(F.col("line_count") == 0, "no_lines")
        .when(F.col("delivered_runs") > 1, "delivered_twice")
    )
    return (
        counts_per_order(lines, runs)
        .filter(F.col("order_id").isNotNull() & problem.isNotNull())
        .select(
            "order_id",
            problem.alias("problem"),
            "line_count",
            "run_count",
            "delivered_runs",
        )
    )


def customisation_counts(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Count delivered items with and without customisations per customer.

    Deliveries with no lines appear as a single row with a null status and a count of 0.
    """
    status = F.when(is_customised(), "CHANGE").otherwise("NOT CHANGE").alias("status")
    return (
        _delivered_items_with_empty_orders(lines, runs, "customer_id", status)
        .groupBy("customer_id", "status")
        .agg(F.sum("items").alias("item_count"))
    )


def fully_customised_count(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Count delivered items that have both exclusions and extras."""
    fully_customised = delivered_items(
        lines.filter(all_not_null(["exclusions", "extras"])), runs
    )
    return fully_customised.agg(
        F.coalesce(F.sum("items"), F.lit(0)).alias("both_exclusions_extras")
    )


def volume_by_hour(lines: DataFrame) -> DataFrame:
    """Count ordered items per hour of the day."""
    hour = F.hour("order_time").alias("hour_of_day")
    return lines.groupBy(hour).agg(F.count("order_id").alias("pizza_count"))


def volume_by_weekday(lines: DataFrame) -> DataFrame:
    """Count ordered items per day of the week."""
    weekday = weekday_name(F.col("order_time")).alias("weekday")
    return lines.groupBy(weekday).agg(F.count("order_id").alias("pizza_count"))


def order_volume_by_time(lines: DataFrame) -> DataFrame:
    """Count ordered items per `grain` (hour or weekday) and `time_slot` in a single scan."""
    hour_weekday_counts = lines.groupBy(
        F.hour("order_time").cast("string").alias("hour"),
        weekday_name(F.col("order_time")).alias("weekday"),
    ).agg(F.count("order_id").alias("items"))
    unpivoted = hour_weekday_counts.unpivot(
        "items", ["hour", "weekday"], "grain", "time_slot"
    )
    return unpivoted.groupBy("grain", "time_slot").agg(
        F.sum("items").alias("pizza_count")
    )
