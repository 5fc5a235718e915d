"""Data quality audits and load reconciliation for the raw telemetry feeds."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_not_null, any_of
from tallyhouse.functions.numbers import percent
from tallyhouse.functions.sketches import distinct_sketch, merge_and_estimate
from tallyhouse.operators import quality
from tallyhouse.operators.constraints import count_violations, flag_violations
from tallyhouse.operators.dedupe import first_per_key
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.telemetry.feeds import FEEDS, INSTALLS, ONBOARDING, UNLOCKS, Feed
from tallyhouse.plans.telemetry.star import (
    FACTS,
    USER_CONSTRAINTS,
    FactSpec,
    to_user_dimension,
    deduplicate_installs,
    build_user_dimension,
)
from tallyhouse.sources.raw import RawTables

KEY_COLUMNS = ("usr_id", "session_id", "ftue_steps", "action_order", "toy_name")
# Pre-aggregate sketches into this many groups so no single task reads every partition's sketch.
SKETCH_MERGERS = 512
# Exclusive upper bounds. Each row is assigned to the first band whose bound exceeds its delay.
DELAY_BANDS = {
    "clock_ahead": timedelta(0),
    "within_minute": timedelta(minutes=1),
    "within_hour": timedelta(hours=1),
    "within_day": timedelta(days=1),
    "within_week": timedelta(weeks=1),
}


def profile_quality(raw_tables: RawTables) -> DataFrame:
    """Count raw rows per feed with a missing user ID, unparseable timestamp or invalid value."""
    return _audit_each_feed(
        raw_tables,
        lambda feed, df: quality.profile_quality(df, _build_quality_checks(feed)),
    )


def _build_quality_checks(feed: Feed) -> dict[str, Column]:
    time_check_name = "bad_install_time" if feed is INSTALLS else "bad_timestamps"
    checks = {
        "missing_usr": F.col("usr_id").isNull(),
        time_check_name: F.col(feed.time).isNull(),
    }
    if feed is ONBOARDING:
        checks["missing_action_order"] = F.col("action_order").isNull()
    if feed is UNLOCKS:
        checks["invalid_toy_amount"] = F.col("toy_amount") < 0
    return checks


def find_duplicate_keys(raw_tables: RawTables) -> DataFrame:
    """Find duplicate keys in each raw feed. An FTUE step's start and finish share a key here."""

    def find_feed_duplicates(feed: Feed, df: DataFrame) -> DataFrame:
        return quality.find_duplicate_keys(
            df, [name for name in feed.key if name in KEY_COLUMNS]
        )

    return _audit_each_feed(raw_tables, find_feed_duplicates, typed=False).select(
        "source_table", *KEY_COLUMNS, "occurrences"
    )


def approx_key_profile(raw_tables: RawTables) -> DataFrame:
    """Return each feed's row count and approximate distinct users and non-null event keys."""

    def profile_feed(feed: Feed, df: DataFrame) -> DataFrame:
        partial_aggs = df.groupBy(F.spark_partition_id() % SKETCH_MERGERS).agg(
            F.count("*").alias("rows"),
            distinct_sketch("usr_id").alias("users"),
            distinct_sketch(*feed.key).alias("keys"),
        )
        return partial_aggs.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
            merge_and_estimate("users").alias("distinct_users"),
            merge_and_estimate("keys").alias("distinct_keys"),
        )

    return _audit_each_feed(raw_tables, profile_feed, typed=False)


def arrival_delays(raw_tables: RawTables) -> DataFrame:
    """Count rows per feed and arrival delay band, excluding unparseable event timestamps.

    This shows the lookback window a load needs for late data, and the extent of device clock skew.
    """
    delay = F.col("received_at") - F.col("sent")
    band_exprs = [
        F.when(delay < F.lit(upper_bound), label)
        for label, upper_bound in DELAY_BANDS.items()
    ]
    delay_band = F.coalesce(*band_exprs, F.lit("later")).alias("delay_band")

    def count_by_delay_band(feed: Feed, df: DataFrame) -> DataFrame:
        timestamped_df = df.withColumnRenamed(feed.time, "sent").filter(
            F.col("sent").isNotNull()
        )
        return timestamped_df.groupBy(delay_band).agg(F.count("*").alias("row_count"))

    feed_row_count = F.sum("row_count").over(Window.partitionBy("source_table"))
    share_pct = percent(F.col("row_count"), feed_row_count)
    return _audit_each_feed(raw_tables, count_by_delay_band).withColumn(
        "share_pct", share_pct
    )


def _audit_each_feed(
    raw_tables: RawTables,
    audit_fn: Callable[[Feed, DataFrame], DataFrame],
    typed: bool = True,
) -> DataFrame:
    def audit_feed(feed: Feed) -> DataFrame:
        raw_df = raw_tables.read(feed.name)
        result_df = audit_fn(feed, feed.typed(raw_df) if typed else raw_df)
        return result_df.select(F.lit(feed.name).alias("source_table"), "*")

    return union_by_name(map(audit_feed, FEEDS))


def check_constraints(raw_tables: RawTables) -> DataFrame:
    """Count constraint violations in the cleaned rows, by star schema table and constraint type."""
    installs = raw_tables.read(INSTALLS.name)
    users = build_user_dimension(installs)
    violation_counts = {
        "dim_users": count_violations(
            to_user_dimension(INSTALLS.valid(installs)).distinct(), USER_CONSTRAINTS
        )
    }
    for fact in FACTS:
        candidates = fact.candidates(fact.events(raw_tables.read(fact.feed.name)))
        violation_counts[fact.name] = count_violations(
            candidates, fact.constraints, users
        )
    return union_by_name(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in violation_counts.items()
    )


def staging_reconciliation(raw_tables: RawTables) -> DataFrame:
    """Count invalid, duplicate, rejected and loaded raw rows per feed and received date.

    Only rows retained by deduplication are tracked. The duplicate count is derived by subtraction
    from the raw rows, which avoids ranking rows within each duplicate group.
    """
    installs = raw_tables.read(INSTALLS.name)
    users = build_user_dimension(installs)
    # Unlike events, installs are checked before deduplication. An event with a null key column is
    # never a duplicate, and is rejected for missing a required value.
    checks_by_feed = {
        INSTALLS: (~USER_CONSTRAINTS.row_passes(), _flag_install_violations(installs))
    }
    for fact in FACTS:
        flagged_df = _flag_event_violations(
            fact, raw_tables.read(fact.feed.name), users
        )
        checks_by_feed[fact.feed] = (~all_not_null(fact.feed.key), flagged_df)

    received_date = F.to_date("received_at").alias("received_date")
    status_dfs = []
    for feed, (rejected_before_dedupe, deduped_df) in checks_by_feed.items():
        source = F.lit(feed.name).alias("source_table")
        is_invalid = any_of(feed.invalid_rules()).alias("invalid")
        load_status = F.when(~is_invalid & rejected_before_dedupe, False).alias(
            "loaded"
        )
        status_dfs.append(
            feed.typed(raw_tables.read(feed.name)).select(
                source, received_date, is_invalid, load_status
            )
        )
        status_dfs.append(
            deduped_df.select(
                source, received_date, F.isnull("violations").alias("loaded")
            )
        )

    valid_count = F.count_if(~F.col("invalid"))
    checked_count = F.count("loaded")
    return (
        union_by_name(status_dfs)
        .groupBy("source_table", "received_date")
        .agg(
            F.count("invalid").alias("raw_rows"),
            F.count_if("invalid").alias("invalid_rows"),
            (valid_count - checked_count).alias("duplicate_rows"),
            F.count_if(~F.col("loaded")).alias("rejected_rows"),
            F.count_if("loaded").alias("loaded_rows"),
        )
    )


def _flag_install_violations(raw_installs: DataFrame) -> DataFrame:
    return flag_violations(
        deduplicate_installs(INSTALLS.valid(raw_installs)), USER_CONSTRAINTS
    )


def _flag_event_violations(
    fact: FactSpec, raw_events: DataFrame, users: DataFrame
) -> DataFrame:
    feed = fact.feed
    keyed_df = feed.valid(raw_events).filter(all_not_null(feed.key))
    deduped_df = first_per_key(keyed_df, feed.key, [feed.time, *feed.ties])
    candidates = deduped_df.withColumnsRenamed(fact.renamed)
    return flag_violations(candidates, fact.constraints, users, like=raw_events)
