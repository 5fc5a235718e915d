"""Data quality audit of each location's reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import all_not_null
from tallyhouse.plans.outbreak.coverage import LOCATION_DATE_KEY
from tallyhouse.plans.outbreak.rates import filter_location_reports

CUMULATIVE_COLUMNS = ("total_cases", "total_deaths")
METRIC_COLUMNS = (*CUMULATIVE_COLUMNS, "new_cases", "new_deaths", "population")


def reporting_audit(deaths: DataFrame) -> DataFrame:
    """Count each location's reported, refiled, restated and downward-corrected dates.

    Refiled dates have multiple reports and inflate daily sums, and a downward correction leaves a
    false peak. A date is restated if its reports differ in any metric, using null-safe comparison.
    It counts towards `falling_days` if its maximum cumulative cases or deaths is below the previous
    non-null value. Also returns the longest gap, in days, without a report.
    """
    daily_reports = (
        filter_location_reports(deaths)
        .filter(all_not_null(LOCATION_DATE_KEY))
        .groupBy(LOCATION_DATE_KEY)
        .agg(
            (F.count("*") > 1).alias("refiled"),
            (F.min(F.struct(*METRIC_COLUMNS)) < F.max(F.struct(*METRIC_COLUMNS))).alias(
                "restated"
            ),
            *[F.max(column).alias(column) for column in CUMULATIVE_COLUMNS],
        )
    )
    location_window = Window.partitionBy("location_name").orderBy("report_date")
    preceding_window = location_window.rowsBetween(Window.unboundedPreceding, -1)
    decrease_flags = [
        F.col(column) < F.last(column, ignorenulls=True).over(preceding_window)
        for column in CUMULATIVE_COLUMNS
    ]
    daily_changes = daily_reports.withColumns(
        {
            "fell": F.greatest(*decrease_flags),
            "silence": F.datediff(
                "report_date", F.lag("report_date").over(location_window)
            )
            - 1,
        }
    )
    return daily_changes.groupBy("location_name").agg(
        F.count("*").alias("report_days"),
        F.count_if("refiled").alias("refiled_days"),
        F.count_if("restated").alias("restated_days"),
        F.count_if("fell").alias("falling_days"),
        F.coalesce(F.max("silence"), F.lit(0)).alias("longest_gap_days"),
    )
