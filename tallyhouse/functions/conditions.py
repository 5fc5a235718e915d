"""Helpers for SQL predicate strings, which are used to declare rules and constraints."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(column: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def null_conditions(columns: Iterable[str]) -> list[str]:
    """Return an `IS NULL` predicate for each column."""
    return [f"{quoted(name)} IS NULL" for name in columns]


def any_of(conditions: Iterable[str]) -> Column:
    """Combine conditions with OR. Null conditions count as false, so the result is never null."""
    return F.expr(
        " OR ".join(f"({condition}) IS TRUE" for condition in conditions) or "false"
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all of the columns are non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"
    )
