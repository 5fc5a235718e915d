"""Column expressions for timezone-naive (`TIMESTAMP_NTZ`) timestamps.

Spark's `date_trunc`, `timestamp_diff` and `date_format` convert these values through the session
time zone, which shifts them around DST transitions. These expressions avoid that conversion.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

WEEKDAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)

_ISO_TIMESTAMP_PATTERN = (
    r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,7})?)? *+\z"
)
_SECONDS_FROM_YEAR_ONE_TO_1970 = 719_162 * SECONDS_PER_DAY


def parse_time(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse `yyyy-MM-dd[( |T)HH:mm:ss[.fffffff]]`, truncated to microseconds; null if invalid.

    A plain cast would also accept `2024`, `2024-1-5` or a zone offset, masking client bugs.
    Pass Spark datetime patterns in `formats` to accept additional formats.
    """
    iso = F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    return (
        F.coalesce(iso, *[_parse_with_format(text, fmt) for fmt in formats])
        if formats
        else iso
    )


def _parse_with_format(text: Column, fmt: str) -> Column:
    instant = F.try_to_timestamp(F.concat(F.trim(text), F.lit(" Z")), F.lit(f"{fmt} X"))
    return _epoch() + F.unix_micros(instant) * F.expr("INTERVAL 1 MICROSECOND")


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the whole seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("bigint")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def epoch_seconds(time: Column) -> Column:
    """Return the seconds since the Unix epoch, rounded down."""
    # Measure from year 1 so the interval is never negative and truncation always rounds down.
    year_one = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return elapsed_seconds(year_one, time) - _SECONDS_FROM_YEAR_ONE_TO_1970


def period_index(time: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `time`, counted from the Unix epoch.

    The difference between two indexes is the number of period boundaries between the timestamps.
    """
    return F.floor(epoch_seconds(time) / period_seconds)


def period_start(index: Column, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given `period_index`."""
    return _epoch() + index * F.expr(f"INTERVAL {period_seconds:d} SECONDS")


def calendar_week(day: Column) -> Column:
    """Return the week of the year, where weeks start on Monday and week 1 contains 1 January."""
    days_since_week_one = F.dayofyear(day) - 1 + F.weekday(F.trunc(day, "year"))
    return (F.floor(days_since_week_one / 7) + 1).cast("int")


def weekday_name(time: Column) -> Column:
    """Return the full English name of the day of the week."""
    return F.get(F.lit(list(WEEKDAY_NAMES)), F.dayofweek(time) - 1)
