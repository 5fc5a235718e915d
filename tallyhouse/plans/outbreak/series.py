"""Build a gap-filled daily series per location from duplicate, incomplete or weekly reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.operators.joins import union_by_name
from tallyhouse.plans.outbreak.coverage import LOCATION_DATE_KEY
from tallyhouse.plans.outbreak.rates import filter_location_reports

FORWARD_FILL_COLUMNS = ("population", "total_cases", "total_deaths")
# Maps each daily delta column to the cumulative column it is derived from.
DAILY_DELTA_COLUMNS = {"daily_cases": "total_cases", "daily_deaths": "total_deaths"}


def daily_series(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Return one row per location and day, from the location's first case report to its last.

    A metric reported several times for a date takes its maximum and is forward-filled until the
    next non-null value. Daily metrics are deltas of the cumulative totals, so they sum to those
    totals, including corrections. `filings` is the number of case reports for the day, and
    `total_doses` is the running total of doses.

    Reports are first aggregated by date, so window partition size is bounded by the number of days.
    """
    aggregated_df = (
        union_by_name([filter_location_reports(deaths), vaccinations])
        .filter(all_not_null(LOCATION_DATE_KEY))
        .groupBy(LOCATION_DATE_KEY)
        .agg(
            F.count("continent").alias("filings"),
            *[
                F.max(name).alias(name)
                for name in (*FORWARD_FILL_COLUMNS, "new_vaccinations")
            ],
        )
    )
    location_window = Window.partitionBy("location_name").orderBy("report_date")
    running_window = location_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = location_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    report_date = F.col("report_date")
    case_date = F.when(F.col("filings") > 0, report_date)
    filled_df = aggregated_df.withColumns(
        {
            **{
                name: F.last(name, ignorenulls=True).over(running_window)
                for name in FORWARD_FILL_COLUMNS
            },
            "total_doses": F.sum("new_vaccinations").over(running_window),
            "reporting": report_date.between(
                F.min(case_date).over(full_window), F.max(case_date).over(full_window)
            ),
            "holds_until": F.least(
                F.lead(report_date).over(location_window) - 1,
                F.max(case_date).over(full_window),
            ),
        }
    )
    deltas = {
        name: F.col(total_col)
        - F.coalesce(F.lag(total_col).over(location_window), F.lit(0))
        for name, total_col in DAILY_DELTA_COLUMNS.items()
    }
    daily_df = filled_df.withColumns(deltas).filter("reporting")
    daily_df = daily_df.withColumn(
        "each_day", F.explode(F.sequence(report_date, "holds_until"))
    )
    is_report_date = (F.col("each_day") == report_date).cast("int")
    return daily_df.select(
        "location_name",
        F.col("each_day").alias("report_date"),
        (F.col("filings") * is_report_date).alias("filings"),
        *FORWARD_FILL_COLUMNS,
        *[(F.col(name) * is_report_date).alias(name) for name in DAILY_DELTA_COLUMNS],
        "total_doses",
    )
