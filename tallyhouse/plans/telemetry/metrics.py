"""Product metrics over the star schema.

A session's "day" is the number of calendar days since the user's install date. Facts are always
aggregated to one row per user, or per user and date, before being joined to the user dimension, so
an id shared by many devices does not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent, integer_divide
from tallyhouse.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    elapsed_micros,
    epoch_seconds,
)
from tallyhouse.operators.medians import exact_median
from tallyhouse.plans.telemetry.feeds import is_ftue_stage

RETENTION_DAYS = (1, 7, 14)


def _aggregate_session_days(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("usr_id", F.to_date("event_time").alias("event_date")).agg(
        F.count("*").alias("session_count"),
        F.sum("time_spent").alias("total_play_time"),
    )


def active_days(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return session totals per user and active date, with user columns and days since install."""
    user_days = _aggregate_session_days(sessions).join(users, "usr_id")
    return user_days.withColumn(
        "day_since_install", F.datediff("event_date", "install_date")
    )


def daily_sessions(
    users: DataFrame, sessions: DataFrame, max_day: int = 14
) -> DataFrame:
    """Return session count and play time per user and active day, from day 0 to `max_day`."""
    return (
        active_days(users, sessions)
        .filter(F.col("day_since_install").between(0, max_day))
        .select("usr_id", "day_since_install", "session_count", "total_play_time")
    )


def week1_activity(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return `daily_sessions` for the first week (days 0 to 6)."""
    return daily_sessions(users, sessions, max_day=6)


def daily_activity(
    users: DataFrame, sessions: DataFrame, max_day: int = 14
) -> DataFrame:
    """Return `daily_sessions` with each day's average session length added."""
    return daily_sessions(users, sessions, max_day).withColumn(
        "avg_session_length", F.col("total_play_time") / F.col("session_count")
    )


def avg_session_length(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the average session length per user and active day."""
    return daily_activity(users, sessions).drop("session_count", "total_play_time")


def cohort_retention(
    users: DataFrame,
    sessions: DataFrame,
    days: Sequence[int] = RETENTION_DAYS,
    whole_cohort: bool = True,
) -> DataFrame:
    """Compute retained users and retention rate per install-date cohort for each of `days`.

    A user counts as retained if they have a session on exactly that day. If `whole_cohort` is
    False, the denominator includes only retained users, so every rate is 100%.
    """
    retention = (
        active_days(users, sessions)
        .filter(F.col("day_since_install").isin(*days))
        .groupBy("install_date", "day_since_install")
        .agg(F.count("*").alias("retained_users"))
    )
    if whole_cohort:
        cohort_sizes = users.groupBy("install_date").agg(
            F.count("*").alias("total_users")
        )
        retention = retention.join(cohort_sizes, "install_date")
    else:
        retention = retention.withColumn("total_users", F.col("retained_users"))
    retention_pct = percent(F.col("retained_users"), F.col("total_users"))
    return retention.withColumn("retention_pct", F.round(retention_pct, 2))


def step_progress(onboarding: DataFrame) -> DataFrame:
    """Return the earliest start and latest finish time per user and onboarding step."""
    return onboarding.groupBy("usr_id", "ftue_steps").agg(
        F.min(F.when(is_ftue_stage("start"), F.col("event_time"))).alias("start_time"),
        F.max(F.when(is_ftue_stage("finish"), F.col("event_time"))).alias(
            "finish_time"
        ),
    )


def step_dropoff(progress: DataFrame) -> DataFrame:
    """Aggregate `step_progress` into user counts, drop-off rate and median duration per step."""
    micros = elapsed_micros(F.col("start_time"), F.col("finish_time"))
    durations = progress.select(
        "ftue_steps", F.when(micros >= 0, micros).alias("micros")
    )
    counts = progress.groupBy("ftue_steps").agg(
        F.count("start_time").alias("started_users"),
        F.count_if(F.col("finish_time") >= F.col("start_time")).alias("finished_users"),
    )
    dropoff_count = F.col("started_users") - F.col("finished_users")
    return counts.join(
        exact_median(durations, ["ftue_steps"], "micros"), "ftue_steps", "left"
    ).select(
        *counts.columns,
        percent(dropoff_count, F.col("started_users")).alias("dropoff_pct"),
        (F.col("median") / MICROS_PER_SECOND).alias("median_seconds"),
    )


def onboarding_completion(onboarding: DataFrame, steps: DataFrame) -> DataFrame:
    """Compute the `ftue_complete` flag for each user who finished at least one step.

    The flag is 1 if the number of distinct step names finished equals the row count of `steps`. A
    name listed under two action orders in the dimension can only be counted once, which makes
    completion unreachable. In that case, deduplicate `steps` by name first.
    """
    finished_all = F.count_distinct("ftue_steps") == steps.agg(F.count("*")).scalar()
    finish_events = onboarding.filter(is_ftue_stage("finish"))
    return finish_events.groupBy("usr_id").agg(
        finished_all.cast("int").alias("ftue_complete")
    )


def retention_by_onboarding(
    users: DataFrame,
    sessions: DataFrame,
    onboarding: DataFrame,
    steps: DataFrame,
    days: Sequence[int] = RETENTION_DAYS,
    include_unstarted: bool = False,
) -> DataFrame:
    """Count active users on each of `days`, grouped by onboarding completion.

    Users who finished no steps are excluded unless `include_unstarted` is set.
    """
    day = F.col("day_since_install")
    completion = onboarding_completion(onboarding, steps)
    counts = (
        active_days(users, sessions)
        .filter(day.isin(*days))
        .join(completion, "usr_id", "left" if include_unstarted else "inner")
        .groupBy(day, F.coalesce("ftue_complete", F.lit(0)).alias("ftue_complete"))
        .agg(F.count("*").alias("users_active"))
    )
    return counts.withColumns(
        {
            f"day{n}_retained": F.when(day == n, F.col("users_active")).otherwise(0)
            for n in days
        }
    )


def _aggregate_unlocks_per_user(unlocks: DataFrame) -> DataFrame:
    return unlocks.groupBy("usr_id").agg(
        F.count("*").alias("toys"),
        F.min("event_time").alias("first_unlock"),
        F.avg("toy_amount").alias("avg_toy_amount"),
    )


def unlock_summary(users: DataFrame, unlocks: DataFrame) -> DataFrame:
    """Return each user's unlock count, time to first unlock and average toy amount.

    Time to first unlock is measured in seconds from the start of the install date.
    """
    install_midnight = F.unix_date("install_date").cast("bigint") * SECONDS_PER_DAY
    return users.join(_aggregate_unlocks_per_user(unlocks), "usr_id", "left").select(
        "usr_id",
        F.coalesce("toys", F.lit(0)).alias("total_toys_unlocked"),
        (epoch_seconds(F.col("first_unlock")) - install_midnight).alias(
            "time_to_first_unlock"
        ),
        "avg_toy_amount",
    )


def platform_comparison(
    users: DataFrame, sessions: DataFrame, unlocks: DataFrame, per_user: bool = False
) -> DataFrame:
    """Aggregate user counts, activity in the first 15 days and toy unlocks by platform.

    The toy average is truncated to an integer and weights each user by their number of active days,
    with inactive users given a weight of 1. If `per_user` is set, all users are weighted equally.
    """
    activity = (
        daily_activity(users, sessions)
        .groupBy("usr_id")
        .agg(
            F.count("*").alias("days"),
            F.sum("session_count").alias("sessions"),
            F.sum("total_play_time").alias("play_time"),
            F.sum("avg_session_length").alias("daily_means"),
        )
    )
    weight = F.lit(1) if per_user else F.coalesce("days", F.lit(1))
    weighted_toys = F.sum(F.coalesce("toys", F.lit(0)) * weight)
    return (
        users.join(activity, "usr_id", "left")
        .join(_aggregate_unlocks_per_user(unlocks), "usr_id", "left")
        .groupBy("platform")
        .agg(
            F.count("*").alias("total_users"),
            F.sum("sessions").alias("total_sessions"),
            F.sum("play_time").alias("total_play_time"),
            (F.sum("daily_means") / F.sum("days")).alias("avg_session_length"),
            integer_divide(weighted_toys, F.sum(weight)).alias("avg_toys_per_user"),
        )
    )


def activity_heatmap(
    sessions: DataFrame, session_keys: Sequence[str] = ("session_id",)
) -> DataFrame:
    """Count distinct sessions by weekday (Sunday is 1) and hour.

    Session ids are not unique across users; add `usr_id` to `session_keys` to count each user's
    sessions separately.
    """
    return sessions.groupBy(
        F.dayofweek("event_time").alias("weekday"),
        F.hour("event_time").alias("hour_of_day"),
    ).agg(F.count_distinct(*session_keys).alias("session_count"))


def user_features(
    users: DataFrame,
    sessions: DataFrame,
    onboarding: DataFrame,
    steps: DataFrame,
    unlocks: DataFrame,
) -> DataFrame:
    """Build per-user features: day 1 activity, plus onboarding completion and toy unlock flags."""
    user_days = _aggregate_session_days(sessions).withColumnRenamed("usr_id", "player")
    day1_condition = (F.col("usr_id") == F.col("player")) & (
        F.datediff("event_date", "install_date") == 1
    )
    return (
        users.join(user_days, day1_condition, "left")
        .join(onboarding_completion(onboarding, steps), "usr_id", "left")
        .join(_aggregate_unlocks_per_user(unlocks), "usr_id", "left")
        .select(
            "usr_id",
            F.coalesce("session_count", F.lit(0)).alias("sessions_day1"),
            F.coalesce("total_play_time", F.lit(0)).alias("time_day1"),
            F.coalesce("ftue_complete", F.lit(0)).alias("ftue_completed_flag"),
            F.col("toys").isNotNull().cast("int").alias("toy_unlocked_flag"),
        )
    )
