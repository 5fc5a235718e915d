"""Telemetry queries over a directory of raw tables. Queries that write use a new scratch store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.telemetry import audit, estimates, funnels, jobs, metrics, models
from tallyhouse.plans.telemetry.feeds import INSTALLS, LAUNCHES, ONBOARDING, UNLOCKS
from tallyhouse.plans.telemetry.star import (
    FACT_FTUE,
    FACT_SESSIONS,
    FACT_UNLOCKS,
    FACTS,
    FactSpec,
    StagedStar,
)
from tallyhouse.plans.telemetry.warehouse import FactTable, StepDimension, UserDimension
from tallyhouse.sources.catalog import create_scratch_database
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.store import Store

# The `received_at` dates on which the second and third batches of the incremental load start.
BATCH_STARTS = (date(2024, 2, 10), date(2024, 3, 1))


def telemetry_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the feeds, build the star schema and return the row count of each table and view."""
    output_dir = new_scratch_path(spark, "warehouse")
    database = create_scratch_database(spark, "warehouse")
    return jobs.build_warehouse(spark, data_dir, output_dir, database)


def telemetry_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema in three batches and return each user's batch and fact row counts."""
    output_dir = new_scratch_path(spark, "warehouse")
    database = create_scratch_database(spark, "warehouse")
    return jobs.backfill(spark, data_dir, output_dir, BATCH_STARTS, database)


def profile_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing user ids, unparseable timestamps and invalid values in each raw feed."""
    return audit.profile_quality(RawTables(spark, data_dir))


def find_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that occur more than once in each raw feed."""
    return audit.find_duplicate_keys(RawTables(spark, data_dir))


def approx_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and event keys in each raw feed."""
    return audit.approx_key_profile(RawTables(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays for each raw feed."""
    return audit.arrival_delays(RawTables(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rows that would violate each star schema constraint."""
    return audit.check_constraints(RawTables(spark, data_dir))


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by load status for each feed and received date."""
    return audit.staging_reconciliation(RawTables(spark, data_dir))


def clean_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest valid launch per session, with parsed timestamps."""
    return LAUNCHES.clean(
        RawTables(spark, data_dir).read(LAUNCHES.name).drop("received_at")
    )


def clean_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest valid event per user, step and stage, with a parsed timestamp."""
    return ONBOARDING.clean(
        RawTables(spark, data_dir).read(ONBOARDING.name).drop("received_at")
    )


def clean_unlocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest valid unlock per session and toy, with a parsed timestamp."""
    return UNLOCKS.clean(
        RawTables(spark, data_dir).read(UNLOCKS.name).drop("received_at")
    )


def load_user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user dimension and read it back."""
    user_dim = UserDimension(Store.scratch(spark, "warehouse"))
    user_dim.load(1, RawTables(spark, data_dir).read(INSTALLS.name))
    return user_dim.read()


def load_step_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the onboarding step dimension and read it back."""
    step_dim = StepDimension(Store.scratch(spark, "warehouse"))
    step_dim.load(1, RawTables(spark, data_dir).read(ONBOARDING.name))
    return step_dim.read()


def load_session_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the session facts and read them back."""
    return _load_fact(spark, data_dir, FACT_SESSIONS)


def load_ftue_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the onboarding facts and read them back."""
    return _load_fact(spark, data_dir, FACT_FTUE)


def load_unlock_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the toy unlock facts and read them back."""
    return _load_fact(spark, data_dir, FACT_UNLOCKS)


def week1_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's session count and play time for days 0 to 6."""
    star = _build_staged_star(spark, data_dir)
    return metrics.week1_activity(star.users, star.sessions)


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's session count, play time and average session length for days 0 to 14."""
    star = _build_staged_star(spark, data_dir)
    return metrics.daily_activity(star.users, star.sessions)


def avg_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's average session length for days 0 to 14."""
    star = _build_staged_star(spark, data_dir)
    return metrics.avg_session_length(star.users, star.sessions)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day 1, 7 and 14 retention for each install-date cohort."""
    star = _build_staged_star(spark, data_dir)
    return metrics.cohort_retention(star.users, star.sessions)


def step_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest start and latest finish time per user and onboarding step."""
    return metrics.step_progress(_build_staged_star(spark, data_dir).loaded(FACT_FTUE))


def onboarding_step_dropoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return started and finished user counts, drop-off and median duration per onboarding step."""
    return metrics.step_dropoff(step_progress(spark, data_dir))


def retention_by_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained users on days 1, 7 and 14, grouped by onboarding completion."""
    star = _build_staged_star(spark, data_dir)
    return metrics.retention_by_onboarding(
        star.users, star.sessions, star.onboarding, star.steps
    )


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each funnel stage from install to toy unlock, ignoring event order."""
    star = _build_staged_star(spark, data_dir)
    return funnels.funnel_conversion(star.users, _build_funnel_stages(star))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per platform who reach each funnel stage in order, from install to toy unlock."""
    star = _build_staged_star(spark, data_dir)
    raw_stages = funnels.funnel_stages(*map(star.feed_of, FACTS))
    return funnels.ordered_funnel(
        star.users, _build_funnel_stages(star), like=raw_stages
    )


def unlock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's unlock count, time to first unlock and average toy amount."""
    star = _build_staged_star(spark, data_dir)
    return metrics.unlock_summary(star.users, star.unlocks)


def platform_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate users, sessions, play time and toy unlocks by platform."""
    star = _build_staged_star(spark, data_dir)
    return metrics.platform_comparison(star.users, star.sessions, star.unlocks)


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct session ids by weekday and hour."""
    return metrics.activity_heatmap(
        _build_staged_star(spark, data_dir).loaded(FACT_SESSIONS)
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of engagement features per user."""
    return _build_user_features(_build_staged_star(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's features and engagement segment."""
    return models.user_segments(user_features(spark, data_dir))


def retention_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted day 7 retention probability and actual label."""
    star = _build_staged_star(spark, data_dir)
    labels = models.build_retention_labels(star.users, star.sessions)
    return models.predict_retention(_build_user_features(star), labels)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each date."""
    launches = RawTables(spark, data_dir).read(LAUNCHES.name)
    return estimates.approx_active_users(LAUNCHES.valid(launches))


def approx_session_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of session length per platform."""
    star = _build_staged_star(spark, data_dir)
    launches = star.feed_of(FACT_SESSIONS)
    return estimates.approx_session_percentiles(
        star.users, star.sessions, like=launches
    )


def _build_staged_star(spark: SparkSession, data_dir: str) -> StagedStar:
    return StagedStar(RawTables(spark, data_dir))


def _build_funnel_stages(star: StagedStar) -> dict[str, funnels.FunnelStage]:
    return funnels.funnel_stages(star.sessions, star.onboarding, star.unlocks)


def _build_user_features(star: StagedStar) -> DataFrame:
    return metrics.user_features(
        star.users, star.sessions, star.onboarding, star.steps, star.unlocks
    )


def _load_fact(spark: SparkSession, data_dir: str, fact: FactSpec) -> DataFrame:
    raw = RawTables(spark, data_dir)
    store = Store.scratch(spark, "warehouse")
    user_dim = UserDimension(store)
    user_dim.load(1, raw.read(INSTALLS.name))
    fact_table = FactTable(store, fact, user_dim)
    fact_table.load(1, raw.read(fact.feed.name))
    return fact_table.read()
