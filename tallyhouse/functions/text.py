"""Column expressions for cleaning and parsing manually entered text."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value.
NULL_MARKERS = ("", "null")

# Matches one element of a comma-separated list if it is an unsigned integer that fits in a bigint.
_LIST_ID_PATTERN = r"(?:\A|,) *+([0-9]{1,18}) *+(?=,|\z)"


def normalize_label(text: Column | str) -> Column:
    """Normalize a label for comparison by lowercasing it and stripping trailing spaces."""
    return F.lower(F.rtrim(text))


def null_if_missing(text: Column, spellings: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace the null markers in `spellings` with null, ignoring case and trailing spaces."""
    return F.when(
        ~normalize_label(text).isin([marker.lower() for marker in spellings]), text
    )


def recode(text: Column, mapping: Mapping[str, str]) -> Column:
    """Map values using `mapping`, ignoring case and trailing spaces; keep unmapped values as is."""
    replacements = [
        F.when(normalize_label(text) == old.lower(), new)
        for old, new in mapping.items()
    ]
    return F.coalesce(*replacements, text)


def id_list(text: Column | str) -> Column:
    """Parse comma-separated ids, preserving order and duplicates and skipping invalid elements.

    Null input yields an empty array, so membership tests on the result are never null.
    """
    ids = F.regexp_extract_all(text, F.lit(_LIST_ID_PATTERN), 1).cast("array<bigint>")
    return F.coalesce(ids, F.array())


def parse_integer_quantity(text: Column | str, units: Sequence[str]) -> Column:
    """Parse an integer with an optional unit from `units` (`19`, `19 mins`); null if invalid."""
    return _extract_number(text, "[0-9]{1,9}", units).cast("int")


def parse_decimal_quantity(text: Column | str, units: Sequence[str]) -> Column:
    """Parse a number with an optional unit from `units` (`7`, `7.5km`); null if invalid."""
    return _extract_number(text, r"[0-9]{1,9}(?:\.[0-9]++)?", units).cast("double")


def _extract_number(
    text: Column | str, number_pattern: str, units: Sequence[str]
) -> Column:
    unit_pattern = "|".join(map(re.escape, units))
    digits = F.regexp_extract(
        text, rf"(?i)\A *+({number_pattern}) *+(?:{unit_pattern})? *+\z", 1
    )
    return F.nullif(digits, F.lit(""))
