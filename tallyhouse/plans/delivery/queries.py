"""Delivery queries over a directory of raw tables. Queries that write use a new scratch store."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.delivery import (
    baskets,
    catalog,
    forecast,
    jobs,
    models,
    orders,
    recipes,
    revenue,
    runners,
    waits,
)
from tallyhouse.plans.delivery.cleaning import DeliveryInputs, build_rating_tables
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.store import Store


def delivery_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned tables and all delivery reports, and return the summary metrics."""
    return jobs.write_reports(spark, data_dir, new_scratch_path(spark, "delivery"))


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with a record id and missing values normalised to null."""
    return _load_inputs(spark, data_dir).numbered_lines


def clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all runs with pickup time, distance and duration parsed into typed columns."""
    return _load_inputs(spark, data_dir).runs.drop("rating")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid ratings, quarantine the invalid ones, and return the stored valid ratings."""
    tables = build_rating_tables(_load_inputs(spark, data_dir).runs)
    return Store.scratch(spark, "delivery").replace_all(tables)["ratings"]


def items_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered items."""
    return orders.items_ordered(_load_inputs(spark, data_dir).lines)


def unique_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders."""
    return orders.unique_orders(_load_inputs(spark, data_dir).lines)


def delivered_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered items per product."""
    inputs = _load_inputs(spark, data_dir)
    return orders.delivered_by_product(inputs.lines, inputs.runs)


def customer_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered items per customer and product."""
    inputs = _load_inputs(spark, data_dir)
    return orders.customer_product_mix(inputs.lines, inputs.menu)


def largest_delivered_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered order with the most items."""
    inputs = _load_inputs(spark, data_dir)
    return orders.largest_delivered_order(inputs.lines, inputs.runs)


def order_dispatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose lines and delivery runs do not reconcile."""
    inputs = _load_inputs(spark, data_dir)
    return orders.order_dispatch_audit(inputs.lines, inputs.runs)


def customisation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered items with and without customisations per customer."""
    inputs = _load_inputs(spark, data_dir)
    return orders.customisation_counts(inputs.lines, inputs.runs)


def fully_customised_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered items that have both exclusions and extras."""
    inputs = _load_inputs(spark, data_dir)
    return orders.fully_customised_count(inputs.lines, inputs.runs)


def volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered items per hour of the day."""
    return orders.volume_by_hour(_load_inputs(spark, data_dir).lines)


def volume_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered items per day of the week."""
    return orders.volume_by_weekday(_load_inputs(spark, data_dir).lines)


def order_volume_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered items per hour of the day and per weekday, in one table."""
    return orders.order_volume_by_time(_load_inputs(spark, data_dir).lines)


def signups_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runner signups per calendar week."""
    return runners.signups_by_week(_load_inputs(spark, data_dir).runner_signups)


def deliveries_per_courier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered runs per runner."""
    return runners.deliveries_per_courier(_load_inputs(spark, data_dir).runs)


def courier_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runner's delivered run count and success percentage."""
    return runners.courier_success_rate(_load_inputs(spark, data_dir).runs)


def runner_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise customer ratings of each runner's deliveries."""
    return runners.runner_ratings(_load_inputs(spark, data_dir).runs)


def delivery_time_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum, minimum and range of delivery durations."""
    return runners.delivery_time_spread(_load_inputs(spark, data_dir).runs)


def delivery_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed per runner and delivered order."""
    return runners.delivery_speed(_load_inputs(spark, data_dir).runs)


def avg_distance_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's mean delivery distance, weighted by delivered items."""
    inputs = _load_inputs(spark, data_dir)
    return runners.avg_distance_per_customer(inputs.lines, inputs.runs)


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runner, rating, wait time, duration, speed and item count per uncancelled order."""
    inputs = _load_inputs(spark, data_dir)
    return runners.delivery_report(inputs.lines, inputs.runs)


def avg_pickup_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runner's mean minutes from order to pickup."""
    inputs = _load_inputs(spark, data_dir)
    return waits.avg_pickup_minutes(inputs.lines, inputs.runs)


def prep_time_by_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean preparation time by the number of items prepared together."""
    inputs = _load_inputs(spark, data_dir)
    return waits.prep_time_by_order_size(inputs.lines, inputs.runs)


def prep_time_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of preparation time on item count."""
    inputs = _load_inputs(spark, data_dir)
    return waits.prep_time_regression(inputs.lines, inputs.runs)


def delivery_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration in minutes for each delivered run."""
    return models.estimate_durations(_load_inputs(spark, data_dir).runs)


def explode_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table from products to their toppings."""
    inputs = _load_inputs(spark, data_dir)
    return recipes.explode_recipes(inputs.menu, inputs.toppings)


def standard_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's topping names as a comma-separated string."""
    return recipes.standard_ingredients(explode_recipes(spark, data_dir))


def option_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each topping is added and how often it is excluded."""
    inputs = _load_inputs(spark, data_dir)
    return recipes.option_frequency(inputs.lines, inputs.toppings)


def explode_line_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bridge table from order lines to their extras and exclusions."""
    return recipes.explode_line_options(_load_inputs(spark, data_dir).numbered_lines)


def order_item_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a kitchen label for each order line."""
    inputs = _load_inputs(spark, data_dir)
    return recipes.order_item_labels(
        inputs.numbered_lines, inputs.menu, inputs.toppings
    )


def ingredient_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alphabetical ingredient list for each order line."""
    inputs = _load_inputs(spark, data_dir)
    bridge = recipes.explode_recipes(inputs.menu, inputs.toppings)
    return recipes.ingredient_lists(inputs.numbered_lines, inputs.menu, bridge)


def ingredient_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the portions of each topping used in delivered items, most used first."""
    inputs = _load_inputs(spark, data_dir)
    bridge = recipes.explode_recipes(inputs.menu, inputs.toppings)
    return recipes.ingredient_usage(inputs.lines, inputs.runs, bridge)


def off_recipe_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the portions of each topping added to delivered items whose recipe does not list it."""
    inputs = _load_inputs(spark, data_dir)
    return recipes.off_recipe_usage(
        inputs.lines, inputs.runs, inputs.menu, inputs.toppings
    )


def topping_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each topping's portions for the next two weeks, with a backtest on the last two."""
    inputs = _load_inputs(spark, data_dir)
    demand = forecast.daily_demand(
        inputs.lines, inputs.runs, inputs.menu, inputs.toppings
    )
    return forecast.forecast_demand(demand, inputs.toppings)


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for products that are ordered together."""
    inputs = _load_inputs(spark, data_dir)
    return baskets.basket_rules(inputs.lines, inputs.menu)


def extend_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue, add a product with every topping, and return the stored table."""
    inputs = _load_inputs(spark, data_dir)
    return catalog.extend_catalog(
        Store.scratch(spark, "delivery"), inputs.menu, inputs.toppings
    )


def base_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from delivered items at menu prices."""
    inputs = _load_inputs(spark, data_dir)
    return revenue.base_revenue(inputs.lines, inputs.runs, inputs.menu)


def revenue_with_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from delivered items, including a fee for each extra."""
    inputs = _load_inputs(spark, data_dir)
    return revenue.revenue_with_extras(inputs.lines, inputs.runs, inputs.menu)


def delivery_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue from delivered orders minus runner pay."""
    inputs = _load_inputs(spark, data_dir)
    return revenue.delivery_profit(inputs.lines, inputs.runs, inputs.menu)


def _load_inputs(spark: SparkSession, data_dir: str) -> DeliveryInputs:
    return DeliveryInputs(RawTables(spark, data_dir))
