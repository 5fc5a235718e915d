"""Run each streaming job over all available raw data, writing to a new scratch store."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.streaming import shop, telemetry
from tallyhouse.streaming.job import StreamJob


def stream_session_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest valid launch for each session."""
    return _run_stream_job(telemetry.SessionUpsert, spark, data_dir)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid and late launches per ingestion hour."""
    return _run_stream_job(telemetry.QualityMonitor, spark, data_dir)


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users and sessions per hour of client event time."""
    return _run_stream_job(telemetry.HourlyActivity, spark, data_dir)


def stream_onboarding_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's onboarding progress."""
    return _run_stream_job(telemetry.OnboardingState, spark, data_dir)


def stream_order_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wait time from order to pickup for each order line."""
    return _run_stream_job(shop.OrderPickups, spark, data_dir)


def stream_loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's sale count and loyalty points balance."""
    return _run_stream_job(shop.LoyaltyPoints, spark, data_dir)


def _run_stream_job(
    job: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    return job(spark, data_dir, new_scratch_path(spark, "stream")).catch_up()
