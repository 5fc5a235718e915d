"""User conversion funnels from install to first toy unlock."""

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.salting import salted_lookup
from tallyhouse.plans.telemetry.feeds import is_ftue_stage

FIRST_STAGE = "Install"


class FunnelStage(NamedTuple):
    """A funnel stage, defined by the `events` that satisfy `condition`."""

    events: DataFrame
    condition: Column


def funnel_stages(
    sessions: DataFrame, onboarding: DataFrame, unlocks: DataFrame
) -> dict[str, FunnelStage]:
    """Return the default post-install funnel stages, in order."""
    return {
        "Launch": FunnelStage(sessions, F.lit(True)),
        "FTUE Start": FunnelStage(onboarding, is_ftue_stage("start")),
        "FTUE Finish": FunnelStage(onboarding, is_ftue_stage("finish")),
        "Toy Unlock": FunnelStage(unlocks, F.lit(True)),
    }


def funnel_conversion(users: DataFrame, stages: Mapping[str, FunnelStage]) -> DataFrame:
    """Return the count and percentage of installed users who reached each stage, in any order.

    Stages that use the same `events` DataFrame share a single scan.
    """
    stages = {FIRST_STAGE: FunnelStage(users, F.lit(True)), **stages}
    bits_by_source = defaultdict(list)
    for stage_index, (events, condition) in enumerate(stages.values()):
        bits_by_source[events].append(F.when(condition, 1 << stage_index).otherwise(0))
    stage_events = union_by_name(
        events.select("usr_id", sum(bits).alias("stage_bit"))
        for events, bits in bits_by_source.items()
    )
    reached_stage = [
        F.getbit("stage_bits", F.lit(stage_index)) == 1
        for stage_index in range(len(stages))
    ]
    totals = (
        stage_events.groupBy("usr_id")
        .agg(F.bit_or("stage_bit").alias("stage_bits"))
        .filter(reached_stage[0])
        .agg(F.array(*map(F.count_if, reached_stage)).alias("counts"))
    )
    return totals.select(
        "counts", F.posexplode("counts").alias("number", "users")
    ).select(
        F.lit(list(stages))[F.col("number")].alias("stage"),
        "users",
        F.round(percent(F.col("users"), F.col("counts")[0]), 2).alias("conversion_pct"),
    )


def ordered_funnel(
    users: DataFrame,
    stages: Mapping[str, FunnelStage],
    like: Mapping[str, FunnelStage] | None = None,
) -> DataFrame:
    """Count users per platform who reach the stages in order, from the start of their install day.

    A user reaches a stage at their earliest matching event at or after the previous stage. Each
    stage is computed with a `salted_lookup`, which is passed that stage's events from `like`, and
    a min aggregation, so a user's events are never collected or sorted.
    """
    install_day_start = F.col("install_date").cast("timestamp_ntz")
    stage_dfs = [
        users.select("usr_id", "platform", install_day_start.alias("reached_at"))
    ]
    for name, (events, condition) in stages.items():
        event_times = events.filter(condition).select("usr_id", "event_time")
        proxy_events = (like or stages)[name].events.filter(condition)
        stage_dfs.append(
            salted_lookup(event_times, stage_dfs[-1], ["usr_id"], like=proxy_events)
            .filter(F.col("event_time") >= F.col("reached_at"))
            .groupBy("usr_id", "platform")
            .agg(F.min("event_time").alias("reached_at"))
        )
    all_stages_df = union_by_name(
        df.withColumn("number", F.lit(stage_index))
        for stage_index, df in enumerate(stage_dfs)
    )
    # Counting `reached_at` keeps each stage's plan identical to the subplan the next stage reads,
    # so Spark computes it once and reuses the result.
    counts = [
        F.count(F.when(F.col("number") == stage_index, F.col("reached_at")))
        for stage_index in range(len(stage_dfs))
    ]
    totals = all_stages_df.groupBy("platform").agg(F.array(*counts).alias("counts"))
    return totals.select(
        "platform", F.posexplode("counts").alias("number", "users")
    ).select(
        "platform",
        (F.col("number") + 1).alias("stage_number"),
        F.lit([FIRST_STAGE, *stages])[F.col("number")].alias("stage"),
        "users",
    )
