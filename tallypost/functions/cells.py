"""Strict parsers for the string cells of a sheet.

All parsers are case-insensitive, ignore leading and trailing spaces, and return null for invalid input.
Spark's casts alone are too lenient: they accept ``2025`` as a timestamp and ``y`` as true.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    current_timezone,
    lit,
    lower,
    substr,
    trim,
    upper,
    when,
)

from tallypost.functions.arguments import ColumnLike, as_column

# Accepted formats for each type.
TRUE_VALUES = ("true", "t", "yes", "1")
FALSE_VALUES = ("false", "f", "no", "0")
INTEGER_PATTERN = r"[+-]?\d+"
UUID_PATTERN = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
OFFSET_PATTERN = r"[+-]\d\d(?::\d\d)?"

_DATE_AND_SECONDS_LENGTH = len("YYYY-MM-DD HH:MM:SS")


def parse_integer(cell: ColumnLike) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return when(_matches(INTEGER_PATTERN, cell), as_column(cell)).try_cast("long")


def parse_boolean(cell: ColumnLike) -> Column:
    """Parse one of :data:`TRUE_VALUES` or :data:`FALSE_VALUES` as a boolean."""
    return when(_matches("|".join(FALSE_VALUES), cell), False).when(
        _matches("|".join(TRUE_VALUES), cell), True
    )


def parse_uuid(cell: ColumnLike) -> Column:
    """Parse a UUID in 8-4-4-4-12 hex format and normalize it to lowercase."""
    return when(_matches(UUID_PATTERN, cell), lower(trim(cell)))


def parse_timestamp(cell: ColumnLike) -> Column:
    """Parse a valid date and time separated by a space or ``T``.

    Accepts up to six fractional digits and an optional time zone offset, which defaults to UTC.
    """
    is_valid = _matches(
        f"{DATE_PATTERN}[ T]{TIME_PATTERN}(?:Z|{OFFSET_PATTERN})?", cell
    )
    text = upper(trim(cell))
    has_tz = substr(text, lit(_DATE_AND_SECONDS_LENGTH + 1)).rlike("[Z+-]")
    # In a UTC session the optimizer simplifies this to `text`, which halves the cost per cell.
    with_tz = when(current_timezone().isin("UTC", "Etc/UTC") | has_tz, text).otherwise(
        concat(text, lit("Z"))
    )
    return when(is_valid, with_tz).try_cast("timestamp")


def _matches(pattern: str, cell: ColumnLike) -> Column:
    return as_column(cell).rlike(rf"(?i)\A *(?:{pattern}) *\z")
