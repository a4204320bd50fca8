"""Aggregate checks on a column's values, over a whole table or per group.

Each runs one aggregation with a map-side combine before the shuffle. Nulls in ``group_by`` are grouped together.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from tallypost.functions.arguments import named
from tallypost.functions.numbers import WIDE_INTEGER, safe_divide
from tallypost.functions.text import to_canonical_string
from tallypost.functions.times import add_interval, as_utc_timestamp, instant, utc_date
from tallypost.operators.lookups import value_counts


def unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of ``columns`` with their ``row_count``. Nulls compare as equal."""
    return (
        _group_by(df, columns)
        .agg(count("*").alias("row_count"))
        .filter("row_count > 1")
    )


def unique(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their ``row_count``."""
    return unique_combination(df.filter(named(column).isNotNull()), [column])


def find_key_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find null and duplicate values in several key columns in a single scan.

    The result has ``column_name``, ``problem`` (``null`` or ``duplicate``), ``value`` and ``row_count``.
    """
    cells = [
        struct(
            lit(name).alias("column_name"),
            to_canonical_string(named(name), df.schema[name].dataType).alias("value"),
        )
        for name in columns
    ]
    violation = when(col("value").isNull(), "null").when(
        col("row_count") > 1, "duplicate"
    )
    return (
        df.select(inline(array(*cells)))
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
        .select("column_name", violation.alias("problem"), "value", "row_count")
        .filter("problem IS NOT NULL")
    )


def accepted_values(df: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """Return each non-null ``value`` that is not in ``values``, with its ``row_count``."""
    return value_counts(
        df, named(column), named(column).isNotNull() & ~_is_in_values(column, values)
    )


def not_accepted_values(df: DataFrame, column: str, values: Sequence[Any]) -> DataFrame:
    """Return each non-null ``value`` that is in ``values``, with its ``row_count``."""
    return value_counts(df, named(column), _is_in_values(column, values))


def at_least_one(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Return groups in which the column is entirely null. Without ``group_by``, an empty table also fails."""
    counts = _group_by(df, group_by).agg(
        count("*").alias("row_count"), count(named(column)).alias("_filled")
    )
    return counts.filter("_filled = 0").drop("_filled")


def not_constant(df: DataFrame, column: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Return groups with exactly one distinct non-null value, reported as ``constant_value``."""
    min_max = _group_by(df, group_by).agg(
        F.min(named(column)).alias("constant_value"),
        F.max(named(column)).alias("_greatest"),
    )
    return min_max.filter("constant_value = _greatest").drop("_greatest")


def not_null_proportion(
    df: DataFrame,
    column: str,
    at_least: float,
    at_most: float = 1,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return groups whose non-null proportion is outside the bounds, compared using exact arithmetic."""

    def compare_to_bound(bound: float) -> Column:
        ratio = Fraction(str(bound))
        non_null_count = col("_filled").cast(WIDE_INTEGER)
        row_count = col("_rows").cast(WIDE_INTEGER)
        return non_null_count * ratio.denominator - row_count * ratio.numerator

    counts = _group_by(df, group_by).agg(
        count(named(column)).alias("_filled"), count("*").alias("_rows")
    )
    return counts.filter(
        (compare_to_bound(at_least) < 0) | (compare_to_bound(at_most) > 0)
    ).select(
        *map(named, group_by),
        safe_divide("_filled", "_rows").alias("not_null_proportion"),
    )


def recency(
    df: DataFrame,
    column: str,
    part: str,
    interval: int,
    as_of: date,
    ignore_time: bool = False,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return stale groups, where ``most_recent`` precedes ``threshold`` (``as_of`` minus ``interval`` units of ``part``).

    With ``ignore_time``, UTC dates are compared. A group with no non-null values passes.
    """
    most_recent = as_utc_timestamp(F.max(named(column)), df.schema[column].dataType)
    threshold = add_interval(part, -interval, instant(as_of))
    if ignore_time:
        most_recent = utc_date(most_recent)
        threshold = utc_date(threshold)
    latest_per_group = _group_by(df, group_by).agg(most_recent.alias("most_recent"))
    return latest_per_group.withColumn("threshold", threshold).filter(
        "most_recent < threshold"
    )


def _group_by(df: DataFrame, columns: Sequence[str]) -> GroupedData:
    return df.groupBy(*map(named, columns))


def _is_in_values(column: str, values: Sequence[Any]) -> Column:
    return named(column).isin([value for value in values if value is not None])
