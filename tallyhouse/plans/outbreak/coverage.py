"""Cumulative vaccination coverage and case incidence over time.

Running totals are computed after aggregating to one row per location and date, so window partition
size is bounded by the number of days, regardless of how many reports a location submits.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_not_null, quoted
from tallyhouse.functions.numbers import percent, rate
from tallyhouse.operators.joins import union_by_name
from tallyhouse.operators.salting import salted_join
from tallyhouse.plans.outbreak.rates import filter_location_reports
from tallyhouse.sources.catalog import publish_view
from tallyhouse.sources.files import Folder

LOCATION_DATE_KEY = ["location_name", "report_date"]
COVERAGE_VIEW = "vaccination_coverage"
# Spark SQL version of `cumulative_coverage`, without the percentage column. Used to define a view
# over two published tables.
COVERAGE_SQL = """
    WITH reports AS (SELECT * FROM case_reports WHERE continent IS NOT NULL),
    totals AS (
        SELECT location_name, report_date,
            sum(filings * doses) OVER (PARTITION BY location_name ORDER BY report_date) AS so_far
        FROM (SELECT location_name, report_date, count(*) AS filings FROM reports GROUP BY ALL)
        JOIN (SELECT location_name, report_date, sum(new_vaccinations) AS doses
            FROM dose_reports GROUP BY ALL)
        USING (location_name, report_date))
    SELECT continent, location_name, report_date, population, new_vaccinations,
        so_far AS rolling_people_vaccinated
    FROM reports JOIN totals USING (location_name, report_date)
    JOIN (SELECT struct(location_name, report_date) AS day, new_vaccinations FROM dose_reports)
    ON day = struct(location_name, report_date)"""


def _aggregate_by_location_date(
    deaths: DataFrame, vaccinations: DataFrame
) -> DataFrame:
    """Aggregate cases, population and doses for each location and date that has a case report."""
    return (
        union_by_name([filter_location_reports(deaths), vaccinations])
        .filter(all_not_null(LOCATION_DATE_KEY))
        .groupBy(LOCATION_DATE_KEY)
        .agg(
            F.count("continent").alias("reports"),
            F.sum("new_cases").alias("cases"),
            F.max("population").alias("people"),
            F.sum("new_vaccinations").alias("doses"),
        )
        .filter(F.col("reports") > 0)
        .withColumn("day", F.unix_date("report_date"))
    )


def _sum_over_days(value: Column, first_day: int = Window.unboundedPreceding) -> Column:
    """Sum `value` per location, from the relative offset `first_day` through the current day."""
    location_window = Window.partitionBy("location_name").orderBy("day")
    return F.sum(value).over(location_window.rangeBetween(first_day, Window.currentRow))


def _cumulative_doses() -> Column:
    return _sum_over_days(F.col("doses") * F.col("reports"))


def cumulative_coverage(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Join case and vaccination reports on location and date, and add a running total of doses.

    Only matched reports contribute to the total. It counts doses rather than people, so the
    percentage of the population can exceed 100.
    """
    totals = _aggregate_by_location_date(deaths, vaccinations).select(
        *LOCATION_DATE_KEY, _cumulative_doses().alias("rolling_people_vaccinated")
    )
    reports = filter_location_reports(deaths).select(
        "continent", *LOCATION_DATE_KEY, "population"
    )
    doses = vaccinations.select(*LOCATION_DATE_KEY, "new_vaccinations")
    coverage_pct = percent(F.col("rolling_people_vaccinated"), F.col("population"))
    return salted_join(reports, doses, LOCATION_DATE_KEY, totals).withColumn(
        "percent_vaccinated", coverage_pct
    )


def create_coverage_temp_view(coverage: DataFrame, name: str = COVERAGE_VIEW) -> None:
    """Register `cumulative_coverage` output as a temp view, without the percentage column."""
    coverage.drop("percent_vaccinated").createOrReplaceTempView(name)


def publish_coverage_view(
    spark: SparkSession, path: str, name: str = COVERAGE_VIEW
) -> None:
    """Create a catalog view over saved `cumulative_coverage`, without the percentage column."""
    quoted_path = quoted(Folder(spark, path).qualified())
    publish_view(
        spark, name, f"SELECT * EXCEPT (percent_vaccinated) FROM parquet.{quoted_path}"
    )


def incidence_with_coverage(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return 7-day cases, incidence per 100,000 and cumulative doses by location and date."""
    cases_7d = _sum_over_days(F.col("cases"), first_day=-6)
    return _aggregate_by_location_date(deaths, vaccinations).select(
        *LOCATION_DATE_KEY,
        cases_7d.alias("cases_7d"),
        rate(cases_7d, F.col("people"), per=100_000).alias("incidence_per_100k"),
        _cumulative_doses().alias("doses_so_far"),
    )
