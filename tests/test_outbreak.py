from datetime import date

import pytest

from tallyhouse.plans.outbreak import audit, coverage, queries, rates, series
from tests.support import assert_rows_equal, assert_results_equal, make_df, collect_rows


def make_report(day, **overrides):
    defaults = {"continent": "North", "location_name": "Here", "population": 100}
    return {**defaults, "report_date": date(2022, 1, day), **overrides}


def doses(spark, doses_by_day):
    rows = [
        ("Here", date(2022, 1, day), dose_count)
        for day, dose_count in doses_by_day.items()
    ]
    return make_df(spark, "vaccinations", rows)


def test_running_total_is_null_until_first_matched_dose(spark):
    deaths = make_df(spark, "deaths", [make_report(day) for day in (2, 3, 4, 5)])
    vaccinations = doses(spark, {1: 9, 2: None, 3: 5, 4: None, 5: 2})
    coverage_df = coverage.cumulative_coverage(deaths, vaccinations)
    totals_df = coverage_df.orderBy("report_date").select("rolling_people_vaccinated")
    assert collect_rows(totals_df) == [(None,), (5,), (5,), (7,)]


def test_incidence_window_uses_date_range_not_row_count(spark):
    deaths = make_df(
        spark, "deaths", [make_report(day, new_cases=day) for day in (1, 7, 8, 20)]
    )
    incidence_df = coverage.incidence_with_coverage(
        deaths, doses(spark, {7: 3, 10: 50})
    )
    assert collect_rows(
        incidence_df.orderBy("report_date").drop(*coverage.LOCATION_DATE_KEY)
    ) == [
        (1, 1_000, None),
        (8, 8_000, 3),
        (15, 15_000, 3),
        (20, 20_000, 3),
    ]


@pytest.mark.parametrize(("per_report", "rate"), [(False, 10), (True, 5)])
def test_population_is_counted_once_per_location_unless_per_report(
    spark, per_report, rate
):
    deaths = make_df(
        spark,
        "deaths",
        [make_report(1, total_deaths=10), make_report(2, total_deaths=9)],
    )
    assert_rows_equal(
        rates.region_death_rates(deaths, per_report), [("North", 10, rate)]
    )


def test_daily_rates_are_sorted_by_location_and_date(spark, messy_dir):
    keys = [
        row[:2] for row in collect_rows(queries.daily_location_rates(spark, messy_dir))
    ]
    assert keys == sorted(
        keys, key=lambda key: [(part is not None, part) for part in key]
    )


def test_coverage_view_reflects_latest_run(spark, small_dir, messy_dir):
    queries.outbreak_report_job(spark, small_dir)
    coverage_df = queries.cumulative_coverage(spark, messy_dir)
    assert_results_equal(
        spark.table(coverage.COVERAGE_VIEW), coverage_df.drop("percent_vaccinated")
    )


def test_audit_detects_restatements_and_decreasing_totals(spark):
    reports = [
        *[make_report(1, total_cases=5, total_deaths=2)] * 2,
        *[
            make_report(2, total_cases=6, total_deaths=death_count)
            for death_count in (2, 3)
        ],
        *[make_report(3, total_cases=cases) for cases in (None, 7)],
        make_report(7, total_cases=8, total_deaths=1),
        make_report(8, total_cases=4, total_deaths=1),
        make_report(1, location_name="There"),
        make_report(1, location_name=None),
    ]
    assert_rows_equal(
        audit.reporting_audit(make_df(spark, "deaths", reports)),
        [("Here", 5, 3, 2, 2, 3), ("There", 1, 0, 0, 0, 0)],
    )


@pytest.fixture(scope="module")
def deaths(spark):
    """Return reports with a duplicate, tied locations, a null population and an aggregate row."""
    day1, day2 = date(2022, 1, 1), date(2022, 1, 2)
    rows = [
        ("North", "B", day1, 200, 40, 40, 10, 10),
        *[("North", "A", day1, 100, 20, 20, 5, 5)] * 2,
        ("North", "A", day2, 100, 10, -10, None, None),
        ("South", "C", day2, None, 0, 10, 1, 1),
        (None, "World", day1, 300, 300, 300, 300, 300),
    ]
    return make_df(spark, "deaths", rows)


def test_daily_rates_keep_duplicates_and_are_null_for_zero_or_null_denominator(deaths):
    day1, day2 = date(2022, 1, 1), date(2022, 1, 2)
    expected = [
        *[("A", day1, 100, 20, 20, 5, 25, 20)] * 2,
        ("A", day2, 100, 10, -10, None, None, 10),
        ("B", day1, 200, 40, 40, 10, 25, 20),
        ("C", day2, None, 0, 10, 1, None, None),
    ]
    assert collect_rows(rates.daily_location_rates(deaths)) == expected
    assert collect_rows(rates.location_series(deaths)) == [row[:6] for row in expected]


def test_rankings_use_peak_value_and_break_ties_by_name(deaths):
    expected = [("A", 100, 20, 20), ("B", 200, 40, 20), ("C", None, 0, None)]
    assert collect_rows(rates.top_infection_rates(deaths)) == expected
    assert collect_rows(rates.top_death_rates(deaths, n=1)) == [("A", 100, 5, 5)]


def test_duplicate_report_counts_twice_in_daily_sums_but_not_in_peaks(deaths):
    assert collect_rows(rates.region_death_totals(deaths)) == [
        ("North", 15),
        ("South", 1),
    ]
    assert collect_rows(rates.global_daily_totals(deaths)) == [
        (date(2022, 1, 1), 80, 20, 25),
        (date(2022, 1, 2), 0, 1, None),
    ]


def test_daily_series_forward_fills_gaps_and_keeps_corrections(spark):
    reports = [make_report(2, total_cases=cases) for cases in (5, 7, None)]
    reports += [make_report(5, total_cases=6, total_deaths=1, population=None)]
    reports += [make_report(9, continent=None)]
    daily_df = series.daily_series(
        make_df(spark, "deaths", reports), doses(spark, {1: 3, 4: 2, 8: 50})
    )
    assert [
        (day.day, *rest)
        for _, day, *rest in collect_rows(daily_df.orderBy("report_date"))
    ] == [
        (2, 3, 100, 7, None, 7, None, 3),
        (3, 0, 100, 7, None, 0, None, 3),
        (4, 0, 100, 7, None, 0, None, 5),
        (5, 1, 100, 6, 1, -1, 1, 5),
    ]
