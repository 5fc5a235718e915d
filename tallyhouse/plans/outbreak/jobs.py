"""Job entry points that write the outbreak reports and the cleaned daily series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.outbreak import coverage, rates, series
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.store import Store

# Column summed for each report's control total, which consumers use to verify completeness.
CONTROL_COLUMNS = {
    "daily_location_rates": "new_cases",
    "top_infection_rates": "highest_infectioncount",
    "top_death_rates": "death_count",
    "region_death_rates": "death_count_of_continent",
    "global_daily_totals": "total_cases",
    "cumulative_coverage": "rolling_people_vaccinated",
}


def write_reports(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the six reports and publish a view over the saved coverage report.

    Returns each report's row count and control total, computed from the written output.
    """
    raw_tables = RawTables(spark, input_dir)
    deaths = raw_tables.read("deaths")
    vaccinations = raw_tables.read("vaccinations")
    store = Store(spark, output_dir)
    saved_reports = store.replace_all(
        {
            "cumulative_coverage": coverage.cumulative_coverage(deaths, vaccinations),
            "daily_location_rates": rates.daily_location_rates(deaths),
            "top_infection_rates": rates.top_infection_rates(deaths),
            "top_death_rates": rates.top_death_rates(deaths),
            "region_death_rates": rates.region_death_rates(deaths),
            "global_daily_totals": rates.global_daily_totals(deaths),
        }
    )
    coverage.publish_coverage_view(spark, store.path("cumulative_coverage"))
    return union_by_name(
        saved_reports[name].agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.sum(column).alias("control_total"),
        )
        for name, column in CONTROL_COLUMNS.items()
    )


def write_clean_series(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Overwrite the daily series (one row per location and day) and return the written output."""
    raw_tables = RawTables(spark, input_dir)
    daily_df = series.daily_series(
        raw_tables.read("deaths"), raw_tables.read("vaccinations")
    )
    return Store(spark, output_dir).replace("daily_series", daily_df)
