"""Recipe, customisation and ingredient usage transformations.

Recipes, extras and exclusions are all comma-separated lists of topping ids. Every list aggregated
in this module derives from one such string, so its size is bounded by a single input row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.evaluation import prevent_inlining
from tallyhouse.functions.text import id_list
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.plans.delivery.cleaning import is_customised
from tallyhouse.plans.delivery.orders import delivered_items

# Maps each option kind to the order line column that holds its topping ids.
OPTION_COLUMNS = {"exclusion": "exclusions", "extra": "extras"}
# Kitchen label prefix for each option kind, in display order.
OPTION_CAPTIONS = {"exclusion": "Exclude ", "extra": "Extra "}
DOUBLE_PORTION_PREFIX = "2x"


def explode_recipes(menu: DataFrame, toppings: DataFrame) -> DataFrame:
    """Build the product-to-topping bridge table, with one row per recipe entry of a known topping."""
    exploded = menu.select(
        "product_id", F.explode(id_list("toppings")).alias("topping_id")
    )
    return exploded.join(toppings, "topping_id").select(
        "product_id", "topping_id", "topping_name"
    )


def standard_ingredients(bridge: DataFrame) -> DataFrame:
    """Return each product's topping names as a comma-separated string, ordered by topping id."""
    topping_names = F.expr(
        "listagg(topping_name, ',') WITHIN GROUP (ORDER BY topping_id)"
    )
    return bridge.groupBy("product_id").agg(topping_names.alias("standard_toppings"))


def _explode_option_lists(lines: DataFrame) -> DataFrame:
    """Unpivot non-null option columns into one row per line and `option_kind`, with its `ids`."""
    id_cols = [name for name in lines.columns if name not in OPTION_COLUMNS.values()]
    value_cols = [F.col(column).alias(kind) for kind, column in OPTION_COLUMNS.items()]
    unpivoted = lines.unpivot(id_cols, value_cols, "option_kind", "ids")
    return unpivoted.filter(F.col("ids").isNotNull()).withColumn("ids", id_list("ids"))


def explode_line_options(numbered_lines: DataFrame) -> DataFrame:
    """Build the line-to-topping bridge table, with one row per extra or exclusion id."""
    return _explode_option_lists(numbered_lines).select(
        "record_id",
        "order_id",
        "product_id",
        "option_kind",
        F.explode("ids").alias("topping_id"),
    )


def option_frequency(lines: DataFrame, toppings: DataFrame) -> DataFrame:
    """Count exclusions and extras per known topping, most frequent first within each kind."""
    return (
        _explode_option_lists(lines)
        .select("option_kind", F.explode("ids").alias("topping_id"))
        .groupBy("option_kind", "topping_id")
        .agg(F.count("*").alias("times_requested"))
        .join(toppings, "topping_id")
        .select("option_kind", "topping_id", "topping_name", "times_requested")
        .orderBy("option_kind", F.desc("times_requested"), "topping_id")
    )


def order_item_labels(
    numbered_lines: DataFrame, menu: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Build a kitchen label for each line of a known product: `Name - Exclude a, b - Extra c`."""
    line_keys = ["record_id", "order_id", "product_id"]
    names_by_kind = [
        F.expr(
            f"listagg(if(option_kind = '{kind}', topping_name, NULL), ', ') "
            "WITHIN GROUP (ORDER BY place)"
        ).alias(kind)
        for kind in OPTION_CAPTIONS
    ]
    options = _explode_option_lists(numbered_lines).select(
        *line_keys,
        "option_kind",
        F.posexplode_outer("ids").alias("place", "topping_id"),
    )
    customised = (
        lookup(options, toppings, ["topping_id"], "left")
        .groupBy(line_keys)
        .agg(*names_by_kind)
    )
    # Most lines are not customised, so they bypass the explode and the shuffle to regroup them.
    uncustomised = numbered_lines.filter(~is_customised()).select(line_keys)

    option_labels = [
        F.concat(F.lit(caption), kind) for kind, caption in OPTION_CAPTIONS.items()
    ]
    label = F.concat_ws(" - ", "product_name", *option_labels).alias(
        "pizza_and_topping"
    )
    all_lines = customised.unionByName(uncustomised, allowMissingColumns=True)
    return all_lines.join(menu, "product_id").select("record_id", "order_id", label)


def _topping_portions(topping_id: Column) -> Column:
    """Return a recipe topping's portion count: 0 if in `excluded`, 2 if in `doubled`, else 1."""
    return (
        F.when(F.array_contains("excluded", topping_id), 0)
        .when(F.array_contains("doubled", topping_id), 2)
        .otherwise(1)
    )


def _with_option_ids(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {"excluded": id_list("exclusions"), "doubled": id_list("extras")}
    )


def ingredient_lists(
    numbered_lines: DataFrame, menu: DataFrame, bridge: DataFrame
) -> DataFrame:
    """List each line's toppings alphabetically, omitting exclusions and prefixing extras with `2x`.

    All candidate labels are sorted once per product, so each line only filters that array. Extras
    outside the recipe are ignored, and lines with no remaining toppings are dropped.
    """
    labels_by_portions = {
        1: F.col("topping_name"),
        2: F.concat(F.lit(DOUBLE_PORTION_PREFIX), "topping_name"),
    }
    entries = [
        F.struct(
            F.lower(label).alias("sort_key"),
            label.alias("label"),
            F.col("topping_id"),
            F.lit(portions).alias("portions"),
        )
        for portions, label in labels_by_portions.items()
    ]
    products = broadcast_if_small(
        bridge.groupBy("product_id")
        .agg(
            F.sort_array(F.flatten(F.collect_list(F.array(*entries)))).alias("entries")
        )
        .join(menu.select("product_id", "product_name"), "product_id")
        .withColumn(
            "standard",
            _format_ingredient_list(
                F.filter("entries", lambda entry: entry.portions == 1)
            ),
        )
    )
    lines = lookup(numbered_lines, products, ["product_id"])
    matching_entries = F.filter(
        "entries", lambda entry: entry.portions == _topping_portions(entry.topping_id)
    )
    customised = (
        _with_option_ids(lines.filter(is_customised()))
        .withColumn("picked", prevent_inlining(matching_entries))
        .filter(F.size("picked") > 0)
        .select(
            "record_id",
            "order_id",
            _format_ingredient_list(F.col("picked")).alias("ingredient_list"),
        )
    )
    return customised.union(
        lines.filter(~is_customised()).select("record_id", "order_id", "standard")
    )


def _format_ingredient_list(entries: Column) -> Column:
    return F.concat("product_name", F.lit(":"), F.array_join(entries["label"], ","))


def ingredient_usage(
    lines: DataFrame, runs: DataFrame, bridge: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Sum the portions used in delivered items per topping and `group_cols`, most used first.

    `group_cols` are columns of `lines`. Items are pre-aggregated per variant before the recipe
    join fans them out. Extras outside the recipe are counted by `off_recipe_usage`.
    """
    portions = _topping_portions(F.col("topping_id")) * F.col("items")
    return (
        lookup(_delivered_variants(lines, runs, group_cols), bridge, ["product_id"])
        .groupBy("topping_name", *group_cols)
        .agg(F.sum(portions).alias("times_used_topping"))
        .filter(F.col("times_used_topping") > 0)
        .orderBy(F.desc("times_used_topping"), "topping_name")
    )


def off_recipe_usage(
    lines: DataFrame,
    runs: DataFrame,
    menu: DataFrame,
    toppings: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Sum the portions of each topping added to delivered items whose recipe does not list it.

    Adding this to `ingredient_usage` gives the total stock consumption.
    """
    off_recipe_ids = F.array_except(
        "doubled", F.concat("excluded", id_list("toppings"))
    )
    return (
        _delivered_variants(lines, runs, group_cols)
        .join(menu, "product_id")
        .select(F.explode(off_recipe_ids).alias("topping_id"), "items", *group_cols)
        .join(toppings, "topping_id")
        .groupBy("topping_name", *group_cols)
        .agg(F.sum("items").alias("off_recipe_portions"))
    )


def _delivered_variants(
    lines: DataFrame, runs: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    variant_keys = ["product_id", *OPTION_COLUMNS.values(), *group_cols]
    item_counts = delivered_items(lines, runs, *variant_keys)
    return _with_option_ids(
        item_counts.groupBy(variant_keys).agg(F.sum("items").alias("items"))
    )
