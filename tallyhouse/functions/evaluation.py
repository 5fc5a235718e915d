"""Helpers to prevent Spark from re-evaluating an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so downstream filters do not recompute it.

    Predicate pushdown inlines a column's expression into every filter on that column, unless the
    column comes from a generator. The value is unchanged.
    """
    return F.explode(F.array(expr))
