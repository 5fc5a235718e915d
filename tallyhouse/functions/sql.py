"""DuckDB equivalents of the text and time functions, used in each query's reference SQL."""

_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?)?"
)


def parse_timestamp(expr: str) -> str:
    """Return SQL that parses a string as a timestamp, yielding null if it is invalid."""
    trimmed = f"trim({expr}, ' ')"
    return f"""CASE WHEN regexp_full_match({trimmed}, '{_TIMESTAMP_PATTERN}') AND {trimmed} >= '0001'
        THEN TRY_CAST(left({trimmed}, 26) AS TIMESTAMP) END"""


def normalize_label(expr: str) -> str:
    """Return SQL that lowercases a string and strips trailing spaces."""
    return f"lower(rtrim({expr}, ' '))"


def null_if_missing(expr: str) -> str:
    """Return SQL that replaces missing-value markers with null."""
    return f"CASE WHEN {normalize_label(expr)} NOT IN ('', 'null') THEN {expr} END"


def parse_id_list(expr: str) -> str:
    """Return SQL that parses a comma-separated string into a list of ids."""
    parts = f"string_split(coalesce({expr}, ''), ',')"
    return (
        rf"[trim(p)::BIGINT FOR p IN {parts} IF regexp_full_match(p, ' *\d{{1,18}} *')]"
    )
