"""Safe division helpers that return null instead of failing on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate(numerator: Column, denominator: Column, per: int) -> Column:
    """Return `numerator / denominator` scaled by `per`, unrounded."""
    return F.try_divide(numerator.cast("double") * per, denominator)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return `numerator` as an unrounded percentage of `denominator`."""
    return rate(numerator, denominator, per=100)


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))
