"""Test the raw feed audits against hand-computed results for a small synthetic dataset."""

from datetime import date

import pytest

from tallyhouse.plans.telemetry import queries
from tests.support import assert_rows_equal, parse_ts, write_tables

FIRST = parse_ts("2024-02-01 12:00")
SECOND = parse_ts("2024-02-02 12:00")


@pytest.fixture(scope="module")
def feeds(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("feeds"),
        installs=[
            ("a", "ios", "2024-02-01 11:59:30", FIRST),
            ("a", "web", "2024-02-01 11:59:30", SECOND),
            ("b", None, "2024-02-01 12:00:01", FIRST),
            (None, "ios", "yesterday", FIRST),
        ],
        launch_resume=[
            ("a", 1, "2024-02-01 11:59:00", None, 5, None, FIRST),
            ("a", 1, "2024-02-01 11:00:00", None, 5, None, SECOND),
            *[("a", None, "2024-02-01 11:00:00", None, 5, None, FIRST)] * 2,
            ("b", 1, "2023-01-01", None, 5, None, FIRST),
            ("a", 2, "2024-02-30", None, 5, None, FIRST),
        ],
        ftue=[
            ("a", "tour", stage, None, None, 1, FIRST) for stage in ("start", "finish")
        ],
        toy_unlock=[{"usr_id": "a", "toy_amount": -1, "received_at": FIRST}],
    )


def test_quality_profile_counts_failures_per_check(spark, feeds):
    assert_rows_equal(
        queries.profile_quality(spark, feeds),
        [
            ("installs", "missing_usr", 1),
            ("installs", "bad_install_time", 1),
            ("launch_resume", "missing_usr", 0),
            ("launch_resume", "bad_timestamps", 1),
            ("ftue", "missing_usr", 0),
            ("ftue", "bad_timestamps", 2),
            ("ftue", "missing_action_order", 2),
            ("toy_unlock", "missing_usr", 0),
            ("toy_unlock", "bad_timestamps", 1),
            ("toy_unlock", "invalid_toy_amount", 1),
        ],
    )


def test_duplicate_detection_includes_null_keys(spark, feeds):
    assert_rows_equal(
        queries.find_duplicate_keys(spark, feeds),
        [
            ("installs", "a", None, None, None, None, 2),
            ("launch_resume", "a", 1, None, None, None, 2),
            ("launch_resume", "a", None, None, None, None, 2),
            ("ftue", "a", None, "tour", None, None, 2),
        ],
    )


def test_delay_on_bucket_boundary_falls_in_upper_bucket(spark, feeds):
    assert_rows_equal(
        queries.arrival_delays(spark, feeds),
        [
            ("installs", "clock_ahead", 1, 100 / 3),
            ("installs", "within_minute", 1, 100 / 3),
            ("installs", "within_week", 1, 100 / 3),
            ("launch_resume", "within_hour", 1, 20),
            ("launch_resume", "within_day", 2, 40),
            ("launch_resume", "within_week", 1, 20),
            ("launch_resume", "later", 1, 20),
        ],
    )


def test_reconciliation_counts_each_raw_row_exactly_once(spark, feeds):
    first_day = date(2024, 2, 1)
    second_day = date(2024, 2, 2)
    assert_rows_equal(
        queries.staging_reconciliation(spark, feeds),
        [
            ("installs", first_day, 3, 1, 0, 1, 1),
            ("installs", second_day, 1, 0, 1, 0, 0),
            ("launch_resume", first_day, 5, 1, 1, 3, 0),
            ("launch_resume", second_day, 1, 0, 0, 0, 1),
            ("ftue", first_day, 2, 2, 0, 0, 0),
            ("toy_unlock", first_day, 1, 1, 0, 0, 0),
        ],
    )
