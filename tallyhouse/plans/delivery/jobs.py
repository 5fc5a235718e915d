"""Entry point for writing all order and delivery reports."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import cross_join_all
from tallyhouse.plans.delivery import orders, recipes, revenue, runners, waits
from tallyhouse.plans.delivery.cleaning import DeliveryInputs, build_rating_tables
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.store import Store


def headline_figures(lines: DataFrame, runs: DataFrame, menu: DataFrame) -> DataFrame:
    """Return one row of KPIs: items, orders, fully customised items, delivery time spread, revenue."""
    return cross_join_all(
        orders.items_ordered(lines),
        orders.unique_orders(lines),
        orders.fully_customised_count(lines, runs),
        runners.delivery_time_spread(runs),
        revenue.base_revenue(lines, runs, menu),
    )


def write_reports(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the cleaned lines, runs and recipes, then every report derived from them.

    Returns the stored headline figures.
    """
    inputs = DeliveryInputs(RawTables(spark, input_dir))
    menu, toppings = inputs.menu, inputs.toppings
    store = Store(spark, output_dir)
    cleaned_tables = {
        "lines": inputs.numbered_lines,
        "runs": inputs.runs,
        "recipe_toppings": recipes.explode_recipes(menu, toppings),
    }
    lines, runs, recipe_toppings = store.replace_all(cleaned_tables).values()
    reports = {
        "headline_figures": headline_figures(lines, runs, menu),
        "line_options": recipes.explode_line_options(lines),
        **build_rating_tables(runs),
        "delivered_by_product": orders.delivered_by_product(lines, runs),
        "customer_product_mix": orders.customer_product_mix(lines, menu),
        "largest_delivered_order": orders.largest_delivered_order(lines, runs),
        "customisation_counts": orders.customisation_counts(lines, runs),
        "order_volume_by_time": orders.order_volume_by_time(lines),
        "courier_success_rate": runners.courier_success_rate(runs),
        "signups_by_week": runners.signups_by_week(inputs.runner_signups),
        "avg_distance_per_customer": runners.avg_distance_per_customer(lines, runs),
        "delivery_speed": runners.delivery_speed(runs),
        "delivery_report": runners.delivery_report(lines, runs),
        "avg_pickup_minutes": waits.avg_pickup_minutes(lines, runs),
        "prep_time_by_order_size": waits.prep_time_by_order_size(lines, runs),
        "standard_ingredients": recipes.standard_ingredients(recipe_toppings),
        "option_frequency": recipes.option_frequency(lines, toppings),
        "order_item_labels": recipes.order_item_labels(lines, menu, toppings),
        "ingredient_lists": recipes.ingredient_lists(lines, menu, recipe_toppings),
        "ingredient_usage": recipes.ingredient_usage(lines, runs, recipe_toppings),
        "revenue_with_extras": revenue.revenue_with_extras(lines, runs, menu),
        "delivery_profit": revenue.delivery_profit(lines, runs, menu),
    }
    return store.replace_all(reports)["headline_figures"]
