"""Cleaning of manually entered point-of-sale and runner records into lines, runs and ratings."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import (
    parse_decimal_quantity,
    null_if_missing,
    parse_integer_quantity,
)
from tallyhouse.functions.times import parse_time
from tallyhouse.operators.cleaning import normalize_nulls
from tallyhouse.operators.constraints import Constraints, flag_violations
from tallyhouse.operators.ordering import add_row_ids
from tallyhouse.sources.raw import RawTables

# Unit suffixes found in runner-entered values.
DISTANCE_UNITS = ("km",)
DURATION_UNITS = ("mins", "minute", "minutes")

RATING_RANGE = (1, 5)
RATING_CONSTRAINTS = Constraints(
    required=("order_id",), ranges={"rating": RATING_RANGE}
)


def clean_lines(orders: DataFrame) -> DataFrame:
    """Normalise missing `exclusions` and `extras` values to null."""
    return normalize_nulls(orders, ["exclusions", "extras"])


def add_line_ids(lines: DataFrame) -> DataFrame:
    """Add a surrogate `record_id`, increasing with order id, to distinguish identical lines."""
    return add_row_ids(lines, "record_id")


def clean_runs(raw_runs: DataFrame) -> DataFrame:
    """Parse pickup time, distance (km) and duration (minutes). Unparseable values become null."""
    return raw_runs.withColumns(
        {
            "pickup_time": parse_time(F.col("pickup_time")),
            "distance": parse_decimal_quantity("distance", DISTANCE_UNITS),
            "duration": parse_integer_quantity("duration", DURATION_UNITS),
            "cancellation": null_if_missing(F.col("cancellation")),
        }
    )


def is_customised() -> Column:
    """Return a predicate matching cleaned lines with non-null exclusions or extras."""
    return F.coalesce("exclusions", "extras").isNotNull()


def is_delivered() -> Column:
    """Return a predicate matching cleaned runs that were not cancelled."""
    return F.col("cancellation").isNull()


def build_rating_tables(runs: DataFrame) -> dict[str, DataFrame]:
    """Return the distinct valid `ratings` per order, and `rejected_ratings` with violations."""
    ratings = runs.filter(F.col("rating").isNotNull()).select("order_id", "rating")
    is_valid = RATING_CONSTRAINTS.row_passes()
    return {
        "ratings": ratings.filter(is_valid).distinct(),
        "rejected_ratings": flag_violations(
            ratings.filter(~is_valid), RATING_CONSTRAINTS
        ),
    }


@dataclass(frozen=True)
class DeliveryInputs:
    """Cleaned lines and runs, catalogue tables and runner signups, read lazily from raw tables."""

    raw: RawTables

    @cached_property
    def lines(self) -> DataFrame:
        return clean_lines(self.raw.read("customer_orders"))

    @cached_property
    def numbered_lines(self) -> DataFrame:
        return add_line_ids(self.lines)

    @cached_property
    def runs(self) -> DataFrame:
        return clean_runs(self.raw.read("runner_orders"))

    @cached_property
    def menu(self) -> DataFrame:
        return self.raw.read("menu")

    @cached_property
    def toppings(self) -> DataFrame:
        return self.raw.read("pizza_toppings")

    @cached_property
    def runner_signups(self) -> DataFrame:
        return self.raw.read("signups").filter(F.col("account_kind") == "runner")
