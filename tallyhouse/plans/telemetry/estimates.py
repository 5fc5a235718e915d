"""Approximate usage metrics from sketches, whose size does not grow with the number of users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.sketches import distinct_sketch, merge_and_estimate
from tallyhouse.operators.salting import salted_lookup

# Length of each trailing window, in days.
ACTIVITY_PERIODS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}
SESSION_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_active_users(valid_launches: DataFrame) -> DataFrame:
    """Estimate trailing daily, weekly and monthly active users for each date with a launch.

    Launches are scanned once to build a sketch per date; the sketches are reused across windows.
    """
    daily_sketches = valid_launches.groupBy(
        F.to_date("client_time").alias("seen_on")
    ).agg(distinct_sketch("usr_id").alias("users"))
    day_offsets = F.sequence(F.lit(0), F.lit(max(ACTIVITY_PERIODS.values()) - 1))
    estimates = [
        merge_and_estimate(F.when(F.col("age") < window_days, F.col("users"))).alias(
            name
        )
        for name, window_days in ACTIVITY_PERIODS.items()
    ]
    return (
        daily_sketches.withColumn("age", F.explode(day_offsets))
        .groupBy(F.date_add("seen_on", F.col("age")).alias("activity_date"))
        .agg(F.min("age").alias("days_idle"), *estimates)
        .filter(F.col("days_idle") == 0)
        .drop("days_idle")
    )


def approx_session_percentiles(
    users: DataFrame,
    sessions: DataFrame,
    accuracy: int = 2_000,
    like: DataFrame | None = None,
) -> DataFrame:
    """Estimate session length percentiles per platform, with rank error at most 1 / `accuracy`.

    Sessions are joined to users with `salted_lookup`, and `like` is passed through to it.
    """
    percentiles = F.percentile_approx(
        "time_spent", list(SESSION_QUANTILES.values()), accuracy
    )
    return (
        salted_lookup(sessions, users, ["usr_id"], like=like)
        .groupBy("platform")
        .agg(
            F.count("*").alias("session_count"),
            *[percentiles[i].alias(name) for i, name in enumerate(SESSION_QUANTILES)],
        )
    )
