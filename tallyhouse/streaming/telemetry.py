"""Streaming jobs for app telemetry. None of them checks that a user has an install record."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_not_null, any_of
from tallyhouse.functions.times import SECONDS_PER_HOUR, period_index, period_start
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.telemetry.feeds import LAUNCHES, ONBOARDING, is_ftue_stage
from tallyhouse.plans.telemetry.star import FACT_SESSIONS, STEP_CONSTRAINTS
from tallyhouse.sources.batched import BatchedTable, UpsertTable
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tallyhouse.sources.scratch import cached
from tallyhouse.streaming.history import HourlyHistory
from tallyhouse.streaming.job import StreamJob
from tallyhouse.threads import run_concurrently

# How far `client_time` may lag or lead `received_at` and still be considered valid.
MAX_DELAY = "INTERVAL 24 HOURS"
MAX_CLOCK_SKEW = "INTERVAL 1 HOUR"


class SessionUpsert(StreamJob):
    """Upsert the earliest valid launch for each session, however late it arrives."""

    @cached_property
    def set_aside(self) -> BatchedTable:
        """Quarantine table of unmodified raw launches that are invalid or have no session ID."""
        return BatchedTable(self.store, "invalid_launches", RAW_SCHEMAS[LAUNCHES.name])

    def open_table(self) -> UpsertTable:
        schema = ", ".join(
            f"{name} {dtype}" for name, dtype in FACT_SESSIONS.columns.items()
        )
        order_by = ["event_time", *FACT_SESSIONS.ties]
        return UpsertTable(
            self.store, "sessions", schema, LAUNCHES.key, prefer=order_by
        )

    def stream(self) -> DataFrame:
        return self.source(LAUNCHES.name)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        has_key = all_not_null(LAUNCHES.key)
        events_df = FACT_SESSIONS.events(batch_df).filter(has_key)
        invalid_df = (
            LAUNCHES.typed(batch_df.withColumn("as_received", F.struct("*")))
            .filter(~has_key | any_of(LAUNCHES.invalid_rules()))
            .select("as_received.*")
        )
        earliest_df = first_per_key(events_df, self.table.keys, self.table.prefer)
        run_concurrently(
            partial(self.table.write, batch_id, earliest_df),
            partial(self.set_aside.write, batch_id, invalid_df),
        )


class QualityMonitor(StreamJob):
    """Count total, invalid and late (over 24 hours) launches per ingestion hour."""

    # State is one row per hour, so with the usual partition count most state stores would be idle.
    state_partitions = 4

    def open_table(self) -> UpsertTable:
        schema = (
            "hour_start timestamp_ntz, total_rows bigint, missing_usr bigint, "
            "bad_timestamps bigint, negative_time_spent bigint, late_rows bigint"
        )
        return UpsertTable(self.store, "launch_quality", schema, ["hour_start"])

    def stream(self) -> DataFrame:
        client_time = F.col("client_time")
        received_at = F.col("received_at")
        hour_start = period_start(
            period_index(received_at, SECONDS_PER_HOUR), SECONDS_PER_HOUR
        )
        return (
            LAUNCHES.typed(self.source(LAUNCHES.name))
            .groupBy(hour_start.alias("hour_start"))
            .agg(
                F.count("*").alias("total_rows"),
                F.count_if(F.col("usr_id").isNull()).alias("missing_usr"),
                F.count_if(client_time.isNull()).alias("bad_timestamps"),
                F.count_if(F.col("time_spent") < 0).alias("negative_time_spent"),
                F.count_if(client_time < received_at - F.expr(MAX_DELAY)).alias(
                    "late_rows"
                ),
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, batch_df)


class HourlyActivity(StreamJob):
    """Count distinct users and sessions per hour of client event time.

    Each launch's `client_time` is validated against its own `received_at`, so clock skew on one
    device cannot make launches from other devices look late. A batch recomputes only the hours
    it contains.
    """

    @cached_property
    def history(self) -> HourlyHistory:
        return HourlyHistory(
            self.store, "hourly_sessions_seen", "usr_id string, session_id bigint"
        )

    def open_table(self) -> UpsertTable:
        schema = "hour_start timestamp_ntz, active_users bigint, active_sessions bigint"
        return UpsertTable(self.store, "hourly_activity", schema, ["hour_start"])

    def stream(self) -> DataFrame:
        client_time = F.col("client_time")
        received_at = F.col("received_at")
        has_valid_time = client_time.between(
            received_at - F.expr(MAX_DELAY), received_at + F.expr(MAX_CLOCK_SKEW)
        )
        return (
            LAUNCHES.valid(self.source(LAUNCHES.name))
            .filter(all_not_null(LAUNCHES.key) & has_valid_time)
            .select(
                *LAUNCHES.key, period_index(client_time, SECONDS_PER_HOUR).alias("hour")
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as sessions_df:
            history_df = self.history.near(batch_id, sessions_df)
            new_sessions_df = self.history.add(
                batch_id, sessions_df.join(history_df, sessions_df.columns, "left_anti")
            )
        hourly_counts_df = (
            new_sessions_df.unionByName(history_df)
            .groupBy("hour", "usr_id")
            .agg(F.count_distinct("session_id").alias("sessions"))
            .groupBy(period_start(F.col("hour"), SECONDS_PER_HOUR).alias("hour_start"))
            .agg(
                F.count("*").alias("active_users"),
                F.sum("sessions").alias("active_sessions"),
            )
        )
        self.table.write(batch_id, hourly_counts_df)


class OnboardingState(StreamJob):
    """Track each user's first start, last finish, furthest step and number of finished steps.

    Each batch is merged with the existing rows for its users. A step is counted only the first
    time a user finishes it, so row size stays constant regardless of the number of steps.
    """

    @cached_property
    def finished_steps(self) -> BatchedTable:
        """Table of distinct (user, finished step) pairs."""
        return BatchedTable(
            self.store, "finished_steps", "usr_id string, ftue_steps string"
        )

    def open_table(self) -> UpsertTable:
        schema = (
            "usr_id string, first_start timestamp_ntz, last_finish timestamp_ntz, "
            "furthest_order int, steps_finished bigint"
        )
        return UpsertTable(self.store, "onboarding_state", schema, ["usr_id"])

    def stream(self) -> DataFrame:
        in_range = F.col("action_order").between(
            *STEP_CONSTRAINTS.ranges["action_order"]
        )
        return ONBOARDING.valid(self.source(ONBOARDING.name)).filter(
            F.col("ftue_steps").isNotNull() & in_range
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        per_step_df = batch_df.groupBy("usr_id", "ftue_steps").agg(
            F.min(F.when(is_ftue_stage("start"), F.col("client_time"))).alias(
                "first_start"
            ),
            F.max(F.when(is_ftue_stage("finish"), F.col("client_time"))).alias(
                "last_finish"
            ),
            F.max(F.when(is_ftue_stage("finish"), F.col("action_order"))).alias(
                "furthest_order"
            ),
        )
        with cached(per_step_df) as steps_df:
            users_df = steps_df.select("usr_id")
            finished_df = steps_df.filter(F.isnotnull("last_finish")).select(
                "usr_id", "ftue_steps"
            )
            already_finished_df = self.finished_steps.read(before=batch_id).join(
                users_df, "usr_id", "left_semi"
            )
            self.finished_steps.write(
                batch_id,
                finished_df.join(already_finished_df, finished_df.columns, "left_anti"),
            )
            newly_finished_df = self.finished_steps.read_batch(batch_id).withColumn(
                "steps_finished", F.lit(1)
            )
            merged_df = (
                union_by_name(
                    [
                        self.table.read_keys(users_df, before=batch_id),
                        steps_df,
                        newly_finished_df,
                    ]
                )
                .groupBy("usr_id")
                .agg(
                    F.min("first_start").alias("first_start"),
                    F.max("last_finish").alias("last_finish"),
                    F.max("furthest_order").alias("furthest_order"),
                    F.coalesce(F.sum("steps_finished"), F.lit(0)).alias(
                        "steps_finished"
                    ),
                )
            )
            self.table.write(batch_id, merged_df)
