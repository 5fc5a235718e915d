"""Market basket analysis of products that are ordered together."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sizing import choose_num_partitions
from tallyhouse.sources.scratch import materialise, temporary_table

MIN_BASKETS = 5
MIN_SUPPORT = Fraction(2, 1000)


def basket_rules(
    lines: DataFrame,
    menu: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Return single-consequent association rules with their support, confidence and lift.

    A basket is the distinct menu products of one order, cancelled or not, so the menu bounds its
    size. Each itemset of two or more products that meets both `min_baskets` and `min_support`
    yields one rule per product. Itemsets are mined with parallel FP-growth, which avoids
    enumerating the subsets of a large basket.
    """
    baskets = (
        lines.filter(F.isnotnull("order_id"))
        .join(menu, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(F.collect_set("product_id").alias("items"))
    )
    with temporary_table(baskets.select("items"), "baskets") as stored_baskets:
        num_baskets = stored_baskets.count()
        itemsets = _find_frequent_itemsets(
            stored_baskets,
            num_baskets,
            max(min_baskets, ceil(min_support * num_baskets)),
        )
        itemsets = materialise(
            itemsets.withColumn("items", F.sort_array("items")), "frequent-sets"
        )

    exploded = itemsets.withColumn("consequent_id", F.explode("items"))
    rules = exploded.select(
        F.array_except("items", F.array("consequent_id")).alias("antecedent"),
        F.array("consequent_id").alias("consequent"),
        F.col("freq").alias("basket_count"),
    )
    confidence = F.col("basket_count") / F.col("with_antecedent")
    return (
        rules.join(itemsets.toDF("antecedent", "with_antecedent"), "antecedent")
        .join(
            itemsets.filter(F.size("items") == 1).toDF("consequent", "with_consequent"),
            "consequent",
        )
        .select(
            F.array_join(F.col("antecedent").cast("array<string>"), ",").alias(
                "antecedent_ids"
            ),
            F.col("consequent")[0].alias("consequent_id"),
            "basket_count",
            (F.col("basket_count") / num_baskets).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("with_consequent") / num_baskets)).alias("lift"),
        )
    )


def _find_frequent_itemsets(
    baskets: DataFrame, num_baskets: int, min_count: int
) -> DataFrame:
    """Return the itemsets (`items`) found in at least `min_count` baskets, with their `freq`."""
    if num_baskets < max(min_count, 1):
        return baskets.withColumn("freq", F.lit(0).cast("long")).limit(0)
    # FPGrowth rounds minSupport up to a count, so subtract 0.5 to absorb floating-point error.
    fp_growth = FPGrowth(
        minSupport=max(min_count - 0.5, 0) / num_baskets,
        numPartitions=choose_num_partitions(baskets),
    )
    return fp_growth.fit(baskets).freqItemsets
