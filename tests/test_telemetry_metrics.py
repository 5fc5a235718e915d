"""Test the product metrics against hand-computed results for a small set of users."""

from datetime import date

import pytest

from tallyhouse.plans.telemetry import funnels, metrics
from tests.support import assert_rows_equal, parse_ts, make_df

INSTALL_DAY = date(2024, 2, 1)


def timestamp_on_day(day, time="12:00"):
    return parse_ts(f"2024-02-{1 + day:02} {time}")


@pytest.fixture(scope="module")
def users(spark):
    rows = [(user, "ios", INSTALL_DAY) for user in "abcd"]
    return make_df(spark, "usr_id string, platform string, install_date date", rows)


@pytest.fixture(scope="module")
def sessions(spark):
    rows = [
        ("a", 1, timestamp_on_day(0), 10),
        ("a", 2, timestamp_on_day(1, "00:00"), 20),
        ("a", 3, timestamp_on_day(1, "23:59"), 40),
        ("a", 4, timestamp_on_day(14), 50),
        ("a", 5, timestamp_on_day(15), 99),
        ("b", 1, timestamp_on_day(7), 70),
        ("not installed", 1, timestamp_on_day(0), 1),
    ]
    schema = (
        "usr_id string, session_id bigint, event_time timestamp_ntz, time_spent int"
    )
    return make_df(spark, schema, rows)


@pytest.fixture(scope="module")
def onboarding(spark):
    rows = [
        ("a", "intro", "start", timestamp_on_day(0, "12:00:00")),
        ("a", "intro", "FINISH ", timestamp_on_day(0, "12:00:30")),
        ("b", "intro", "start", timestamp_on_day(0)),
    ]
    schema = (
        "usr_id string, ftue_steps string, ftue_stage string, event_time timestamp_ntz"
    )
    return make_df(spark, schema, rows)


@pytest.fixture(scope="module")
def unlocks(spark):
    rows = [("a", timestamp_on_day(day, "00:01:00.900"), day) for day in range(4)]
    return make_df(
        spark, "usr_id string, event_time timestamp_ntz, toy_amount int", rows
    )


@pytest.fixture(scope="module")
def steps(spark):
    return make_df(spark, "ftue_steps string", [("intro",)])


@pytest.mark.parametrize(
    ("whole_cohort", "base"), [(True, (4, 25.0)), (False, (1, 100.0))]
)
def test_retention_counts_users_active_exactly_on_day_n(
    users, sessions, whole_cohort, base
):
    retention_df = metrics.cohort_retention(users, sessions, whole_cohort=whole_cohort)
    assert_rows_equal(
        retention_df, [(INSTALL_DAY, day, 1, *base) for day in (1, 7, 14)]
    )


def test_week1_activity_groups_by_calendar_day(users, sessions):
    assert_rows_equal(
        metrics.week1_activity(users, sessions), [("a", 0, 1, 10), ("a", 1, 2, 60)]
    )


def test_users_without_finished_steps_require_include_unstarted(
    users, sessions, onboarding, steps
):
    tables = (users, sessions, onboarding, steps)
    completed_row = (1, 1, 1, 1, 0)
    assert_rows_equal(
        metrics.retention_by_onboarding(*tables, days=[1, 7]), [completed_row]
    )
    all_users_df = metrics.retention_by_onboarding(
        *tables, days=[1, 7], include_unstarted=True
    )
    assert_rows_equal(all_users_df, [completed_row, (7, 0, 1, 0, 1)])


def test_onboarding_is_incomplete_when_step_dimension_has_duplicate_names(
    onboarding, steps
):
    assert_rows_equal(
        metrics.onboarding_completion(onboarding, steps.union(steps)), [("a", 0)]
    )


@pytest.mark.parametrize(("per_user", "toys"), [(False, 3), (True, 2)])
def test_toys_are_weighted_by_active_days(users, sessions, unlocks, per_user, toys):
    result_df = metrics.platform_comparison(
        users.filter("usr_id < 'c'"), sessions, unlocks, per_user
    )
    assert_rows_equal(result_df, [("ios", 2, 5, 190, 40.0, toys)])


def test_time_to_first_unlock_is_measured_from_midnight(users, unlocks):
    no_unlock_rows = [(user, 0, None, None) for user in "bcd"]
    assert_rows_equal(
        metrics.unlock_summary(users, unlocks), [("a", 4, 60, 1.5), *no_unlock_rows]
    )


@pytest.mark.parametrize(
    ("keys", "count"), [(["session_id"], 2), (["usr_id", "session_id"], 4)]
)
def test_heatmap_counts_distinct_sessions_by_given_keys(sessions, keys, count):
    assert_rows_equal(
        metrics.activity_heatmap(sessions, keys).filter("weekday = 5"), [(5, 12, count)]
    )


def test_features_default_to_zero(users, sessions, onboarding, steps, unlocks):
    features_df = metrics.user_features(users, sessions, onboarding, steps, unlocks)
    assert_rows_equal(
        features_df, [("a", 2, 60, 1, 1), *[(user, 0, 0, 0, 0) for user in "bcd"]]
    )


def test_out_of_order_stage_counts_only_in_unordered_funnel(
    users, sessions, onboarding, unlocks
):
    stages = funnels.funnel_stages(sessions, onboarding, unlocks)
    unordered_df = funnels.funnel_conversion(users, stages).select(
        "stage", "conversion_pct"
    )
    assert_rows_equal(
        unordered_df, list(zip(["Install", *stages], [100, 50, 50, 25, 25]))
    )
    ordered_df = funnels.ordered_funnel(users, stages).select("stage_number", "users")
    assert_rows_equal(ordered_df, list(enumerate([4, 2, 1, 1, 1], start=1)))


def test_step_dropoff(onboarding):
    dropoff_df = metrics.step_dropoff(metrics.step_progress(onboarding))
    assert_rows_equal(dropoff_df, [("intro", 2, 1, 50.0, 30.0)])
