"""Maintenance of the product catalogue table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import cross_join_all
from tallyhouse.sources.batched import BatchedTable
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tallyhouse.sources.store import Store


def build_all_toppings_product(
    menu: DataFrame, toppings: DataFrame, name: str, price: int
) -> DataFrame:
    """Build a menu row with the next product id and every topping, or no row if `name` exists."""
    menu_stats = menu.agg(
        F.coalesce(F.max("product_id") + 1, F.lit(1)).alias("product_id"),
        F.count_if(F.col("product_name") == name).alias("namesakes"),
    )
    recipe = toppings.agg(
        F.expr("listagg(topping_id, ',') WITHIN GROUP (ORDER BY topping_id)").alias(
            "toppings"
        )
    )
    return (
        cross_join_all(menu_stats, recipe)
        .filter(F.col("namesakes") == 0)
        .withColumns({"product_name": F.lit(name), "price": F.lit(price)})
        .select(menu.columns)
    )


def extend_catalog(
    store: Store,
    menu: DataFrame,
    toppings: DataFrame,
    name: str = "Supreme",
    price: int = 10,
) -> DataFrame:
    """Append a product with every topping to the catalogue and return the updated table.

    The catalogue is seeded from `menu` if it does not exist. This operation is idempotent.
    """
    catalog = BatchedTable(store, "catalog", RAW_SCHEMAS["menu"])
    catalog.write(1, menu)
    new_product = build_all_toppings_product(catalog.read(), toppings, name, price)
    if not new_product.isEmpty():
        catalog.write(catalog.next_batch(), new_product)
    return catalog.read()
