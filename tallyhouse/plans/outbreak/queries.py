"""Outbreak queries over a directory of raw tables. Jobs write to a new scratch store."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.outbreak import audit, coverage, jobs, rates
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.scratch import new_scratch_path


def outbreak_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all outbreak reports, and return their row counts and control totals."""
    return jobs.write_reports(spark, data_dir, new_scratch_path(spark, "outbreak"))


def outbreak_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a series with exactly one row per location and day, and read it back."""
    return jobs.write_clean_series(spark, data_dir, new_scratch_path(spark, "outbreak"))


def location_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's reports in date order."""
    return rates.location_series(_read_deaths(spark, data_dir))


def daily_location_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's reports in date order, with fatality and infection rates."""
    return rates.daily_location_rates(_read_deaths(spark, data_dir))


def top_infection_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five locations with the most cases per capita."""
    return rates.top_infection_rates(_read_deaths(spark, data_dir))


def top_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five locations with the most deaths per capita."""
    return rates.top_death_rates(_read_deaths(spark, data_dir))


def region_death_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total deaths per continent in descending order."""
    return rates.region_death_totals(_read_deaths(spark, data_dir))


def region_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths per continent, as a total and as a percentage of population."""
    return rates.region_death_rates(_read_deaths(spark, data_dir))


def global_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return global new cases, new deaths and the fatality rate for each date."""
    return rates.global_daily_totals(_read_deaths(spark, data_dir))


def cumulative_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative doses and coverage percentage per location, and register a temp view."""
    coverage_df = coverage.cumulative_coverage(
        _read_deaths(spark, data_dir), _read_vaccinations(spark, data_dir)
    )
    coverage.create_coverage_temp_view(coverage_df)
    return coverage_df


def incidence_with_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's 7-day incidence and cumulative doses."""
    deaths = _read_deaths(spark, data_dir)
    vaccinations = _read_vaccinations(spark, data_dir)
    return coverage.incidence_with_coverage(deaths, vaccinations)


def reporting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each location for duplicates, restatements, decreasing totals and reporting gaps."""
    return audit.reporting_audit(_read_deaths(spark, data_dir))


def _read_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).read("deaths")


def _read_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).read("vaccinations")
