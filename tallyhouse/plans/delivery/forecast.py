"""Daily demand forecasting for toppings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.plans.delivery import recipes
from tallyhouse.sources.scratch import truncate_lineage

HORIZON_DAYS = 14
HISTORY_WEEKS = 12
# Exponential decay factor per week of age, used when estimating a topping's demand level.
WEEKLY_DECAY = 0.5
# Prior strength: above this many portions, a topping's own seasonality outweighs the global one.
SEASONALITY_PRIOR_PORTIONS = 5_000


def daily_demand(
    lines: DataFrame, runs: DataFrame, menu: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Return delivered `portions` per topping and order date, including off-recipe usage."""
    dated_lines = lines.withColumn("demand_date", F.to_date("order_time")).dropna(
        subset="demand_date"
    )
    recipe_toppings = recipes.explode_recipes(menu, toppings)
    group_cols = ["demand_date"]
    return (
        recipes.ingredient_usage(dated_lines, runs, recipe_toppings, group_cols)
        .union(recipes.off_recipe_usage(dated_lines, runs, menu, toppings, group_cols))
        .groupBy("topping_name", "demand_date")
        .agg(F.sum("times_used_topping").alias("portions"))
    )


def forecast_demand(
    demand: DataFrame, toppings: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast portions per topping for the `horizon` days after the last date with demand.

    Each prediction is the topping's recent daily level times a day-of-week seasonal factor. As a
    backtest, the last `horizon` observed days are also predicted from the preceding history; those
    rows are flagged `holdout` and include the actual portions. Returns no rows if `demand` is empty.
    """
    demand = truncate_lineage(demand)
    first_date, last_date = (
        demand.agg(agg_fn("demand_date")).scalar() for agg_fn in (F.min, F.max)
    )
    days_ahead = F.col("ahead")
    is_holdout = F.col("holdout")
    is_history = (days_ahead <= 0) & (F.col("demand_date") >= first_date)
    # Each catalogue topping gets two fixed-length date ranges, which bounds every window below.
    date_spine = (
        toppings.select("topping_name")
        .distinct()
        .withColumn("holdout", F.explode(F.lit([True, False])))
        .withColumn(
            "ahead", F.explode(F.sequence(F.lit(1 - 7 * HISTORY_WEEKS), F.lit(horizon)))
        )
        .withColumn(
            "demand_date",
            F.date_add(last_date, days_ahead - horizon * is_holdout.cast("int")),
        )
        .dropna(subset="demand_date")
        .join(demand, ["topping_name", "demand_date"], "left")
        .fillna(0, subset="portions")
        .withColumn("known", F.when(is_history, F.col("portions")))
        .withColumn("weekday", F.weekday("demand_date"))
    )

    def window_sum(column: Column | str, *keys: str) -> Column:
        return F.sum(column).over(Window.partitionBy("holdout", *keys))

    weight = F.when(
        F.isnotnull("known"), F.pow(F.lit(WEEKLY_DECAY), F.floor(-days_ahead / 7))
    )
    level = window_sum(weight * F.col("known"), "topping_name") / window_sum(
        weight, "topping_name"
    )
    global_share = (window_sum("known", "weekday") + 1) / (window_sum("known") + 7)
    weekday_share = (
        window_sum("known", "topping_name", "weekday")
        + SEASONALITY_PRIOR_PORTIONS * global_share
    ) / (window_sum("known", "topping_name") + SEASONALITY_PRIOR_PORTIONS)
    predicted = F.coalesce(level * 7 * weekday_share, level, F.lit(0.0))
    return (
        date_spine.withColumn("predicted_portions", predicted)
        .filter(days_ahead > 0)
        .withColumn("actual_portions", F.when(is_holdout, F.col("portions")))
        .select(
            "topping_name",
            "demand_date",
            "holdout",
            "actual_portions",
            "predicted_portions",
        )
    )
