"""Case and death rates by location, continent and date. Rates are not rounded or capped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import percent
from tallyhouse.operators.ordering import sort_rows

TOP_N_LOCATIONS = 5


def filter_location_reports(deaths: DataFrame) -> DataFrame:
    """Keep location-level reports. Null-continent rows are rollups that would double count them."""
    return deaths.filter(F.col("continent").isNotNull())


def location_series(deaths: DataFrame) -> DataFrame:
    """Return the core metrics of each report, sorted by location and date."""
    series = filter_location_reports(deaths).select(
        "location_name",
        "report_date",
        "population",
        "total_cases",
        "new_cases",
        "total_deaths",
    )
    return sort_rows(series, "location_name", "report_date")


def daily_location_rates(deaths: DataFrame) -> DataFrame:
    """Return `location_series` with case fatality and population infection percentages."""
    total_cases = F.col("total_cases")
    return location_series(deaths).withColumns(
        {
            "death_percentage": percent(F.col("total_deaths"), total_cases),
            "percent_population_infected": percent(total_cases, F.col("population")),
        }
    )


def top_infection_rates(deaths: DataFrame, n: int = TOP_N_LOCATIONS) -> DataFrame:
    """Return the top `n` locations by peak total cases as a percentage of population."""
    metric_cols = ("highest_infectioncount", "percent_population_infected")
    return _top_locations_by_peak(deaths, "total_cases", n).toDF(
        "location_name", "population", *metric_cols
    )


def top_death_rates(deaths: DataFrame, n: int = TOP_N_LOCATIONS) -> DataFrame:
    """Return the top `n` locations by peak total deaths as a percentage of population."""
    metric_cols = ("death_count", "death_count_per_population")
    return _top_locations_by_peak(deaths, "total_deaths", n).toDF(
        "location_name", "population", *metric_cols
    )


def _top_locations_by_peak(deaths: DataFrame, metric_col: str, n: int) -> DataFrame:
    """Return the top `n` locations by peak `metric_col` as a percentage of population.

    A location whose population was revised is ranked once per distinct population value.
    """
    return (
        filter_location_reports(deaths)
        .groupBy("location_name", "population")
        .agg(F.max(metric_col).alias("peak"))
        .withColumn("share", percent(F.col("peak"), F.col("population")))
        .orderBy(
            F.desc_nulls_last("share"),
            F.asc_nulls_last("location_name"),
            F.asc_nulls_last("population"),
        )
        .limit(n)
    )


def region_death_rates(deaths: DataFrame, per_report: bool = False) -> DataFrame:
    """Sum each location's peak deaths by continent, and compute the percentage of population.

    Each location contributes its maximum population. With `per_report`, its population is summed
    over all its reports instead, which gives a rate per reporting day.
    """
    population = F.sum("population") if per_report else F.max("population")
    total_deaths = F.sum("peak")
    return (
        filter_location_reports(deaths)
        .groupBy("continent", "location_name")
        .agg(F.max("total_deaths").alias("peak"), population.alias("people"))
        .groupBy("continent")
        .agg(
            total_deaths.alias("death_count_of_continent"),
            percent(total_deaths, F.sum("people")).alias("death_count_rate"),
        )
        .orderBy(F.desc("death_count_rate"), "continent")
    )


def region_death_totals(deaths: DataFrame) -> DataFrame:
    """Return total deaths per continent in descending order."""
    totals = region_death_rates(deaths).drop("death_count_rate")
    return totals.orderBy(F.desc("death_count_of_continent"), "continent")


def global_daily_totals(deaths: DataFrame) -> DataFrame:
    """Return global new cases, new deaths and the fatality percentage, in date order."""
    total_cases = F.sum("new_cases")
    total_deaths = F.sum("new_deaths")
    return (
        filter_location_reports(deaths)
        .groupBy("report_date")
        .agg(
            total_cases.alias("total_cases"),
            total_deaths.alias("total_deaths"),
            percent(total_deaths, total_cases).alias("deathpercentage"),
        )
        .orderBy("report_date")
    )
