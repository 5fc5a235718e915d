"""Tests that compare sketch-based estimates with exact results."""

from datetime import timedelta

import pytest

from tallyhouse.functions.sql import parse_timestamp
from tallyhouse.plans.telemetry import queries, sql
from tallyhouse.plans.telemetry.feeds import FEEDS
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["large_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_users_are_within_five_percent(spark, data_dir):
    daily_users_sql = f"""
        SELECT {parse_timestamp("client_time")}::DATE AS day, list(usr_id) FROM launch_resume
        WHERE usr_id IS NOT NULL AND day IS NOT NULL AND coalesce(time_spent, 0) >= 0 GROUP BY 1"""
    users_by_day = dict(zip(*run_sql(data_dir, daily_users_sql).to_pydict().values()))
    estimates = collect_rows(queries.approx_active_users(spark, data_dir))
    assert sorted(day for day, *_ in estimates) == sorted(users_by_day)
    for day, *approx_counts in estimates:
        for approx_count, window_size in zip(approx_counts, (1, 7, 30)):
            window_days = [
                d
                for d in users_by_day
                if timedelta(0) <= day - d < timedelta(window_size)
            ]
            exact_count = len(set().union(*map(users_by_day.get, window_days)))
            assert approx_count == pytest.approx(exact_count, rel=0.05, abs=2)


def test_key_counts_are_within_three_percent(spark, data_dir):
    estimates = {
        name: counts
        for name, *counts in collect_rows(queries.approx_key_profile(spark, data_dir))
    }
    assert len(estimates) == len(FEEDS)
    for feed in FEEDS:
        feed_pdf = run_sql(data_dir, f"FROM {feed.name}").to_pandas()
        exact_counts = [
            feed_pdf.usr_id.nunique(),
            len(feed_pdf[list(feed.key)].dropna().drop_duplicates()),
        ]
        assert estimates[feed.name][0] == len(feed_pdf)
        assert estimates[feed.name][1:] == pytest.approx(exact_counts, rel=0.03, abs=2)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    from_clause = f"FROM ({sql.LOAD_SESSION_FACTS}) JOIN ({sql.LOAD_USER_DIMENSION}) USING (usr_id)"
    sessions_pdf = run_sql(
        data_dir, f"SELECT platform, time_spent {from_clause}"
    ).to_pandas()
    estimates = collect_rows(queries.approx_session_percentiles(spark, data_dir))
    assert sorted(platform for platform, *_ in estimates) == sorted(
        set(sessions_pdf.platform)
    )
    for platform, count, *percentiles in estimates:
        durations = sessions_pdf.time_spent[sessions_pdf.platform == platform]
        assert count == len(durations)
        for value, quantile in zip(percentiles, (0.5, 0.9, 0.99)):
            assert (durations == value).any()
            assert (durations <= value).mean() >= quantile - 0.002
            assert (durations < value).mean() <= quantile + 0.002
