"""String helpers for blank checks, slugs and canonical formatting."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, TimestampType

from tallypost.functions.arguments import ColumnLike, as_column
from tallypost.functions.times import to_utc_ntz

# (pattern, replacement) pairs, applied in order to convert a lowercase label to an identifier.
SLUG_REPLACEMENTS = (
    (r"[ -]+", "_"),
    (r"[^a-z0-9_]+", ""),
    (r"^(?=[0-9])", "_"),
)


def slugify(label: ColumnLike) -> Column:
    """Convert a label to an identifier of a-z, 0-9 and underscores that does not start with a digit."""
    slug = lower(label)
    for pattern, replacement in SLUG_REPLACEMENTS:
        slug = regexp_replace(slug, pattern, replacement)
    return slug


def slugify_name(label: str) -> str:
    """Apply the :func:`slugify` rules to a Python string, such as a column name."""
    slug = label.lower()
    for pattern, replacement in SLUG_REPLACEMENTS:
        slug = re.sub(pattern, replacement, slug)
    return slug


def empty_to_null(text: ColumnLike) -> Column:
    """Replace empty strings with null. All other strings, including whitespace-only ones, are unchanged."""
    text = as_column(text)
    return when(text != "", text)


def is_null_or_empty(text: ColumnLike) -> Column:
    """Check whether a string is null or empty. Never returns null."""
    text = as_column(text)
    return text.isNull() | (text == "")


def is_blank(text: ColumnLike) -> Column:
    """Check whether a string is null, empty or all spaces. Tabs and line breaks do not count as blank."""
    return is_null_or_empty(trim(text))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return array_remove(array(*labels), "")


def to_canonical_string(column: ColumnLike, data_type: DataType) -> Column:
    """Format a value as a string that is independent of session settings.

    Timestamps are formatted as ``2025-07-01 08:30:00.25+00``, and whole-number floats omit the trailing ``.0``.
    """
    if isinstance(data_type, TimestampType):
        return concat(to_utc_ntz(column).cast("string"), lit("+00"))
    text = as_column(column).cast("string")
    if isinstance(data_type, DoubleType | FloatType):
        return regexp_replace(text, r"\.0$", "")
    return text
