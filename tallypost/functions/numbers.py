"""Arithmetic that handles nulls and division by zero, plus exact integer helpers."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    concat,
    least,
    lit,
    nullif,
    try_divide,
    try_mod,
)

from tallypost.functions.arguments import ColumnLike, as_column, as_operand

# Wide enough for the product of any two 64-bit integers.
WIDE_INTEGER = "decimal(38,0)"


def safe_add(columns: Sequence[ColumnLike]) -> Column:
    """Sum the columns, treating null as 0."""
    if isinstance(columns, str) or not columns:
        raise ValueError("safe_add takes a list of at least one column")
    return reduce(
        operator.add, (coalesce(as_column(column), lit(0)) for column in columns)
    )


def safe_divide(
    numerator: ColumnLike | float,
    denominator: ColumnLike | float,
    integral: bool = False,
) -> Column:
    """Return the quotient, or null if the denominator is 0. With ``integral``, truncate towards zero."""
    dividend = as_operand(numerator)
    divisor = as_operand(denominator)
    if integral:
        return call_function("div", dividend, nullif(divisor, lit(0)))
    return try_divide(dividend, divisor)


def floor_divide(value: ColumnLike, divisor: int) -> Column:
    """Return the integer quotient rounded down, without converting to floating point."""
    value = as_column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def width_bucket(
    value: ColumnLike,
    low: ColumnLike | float,
    high: ColumnLike | float,
    num_buckets: ColumnLike | int,
    legacy: bool = False,
) -> Column:
    """Return the number of the equal-width bucket between ``low`` and ``high`` that contains ``value``.

    Lower bounds are inclusive. Values below ``low`` get 0, and values at or above ``high`` get ``num_buckets + 1``.

    ``legacy`` preserves the old numbering for compatibility with existing tables: bucket numbers go negative
    below the range, and a boundary value falls in the upper bucket only if it is a multiple of the width.
    """
    value, low, high, num_buckets = map(as_operand, (value, low, high, num_buckets))
    if not legacy:
        return F.width_bucket(value, low, high, num_buckets).cast("int")
    width = try_divide(high - low, num_buckets)
    right_closed_bucket = least(ceil(try_divide(value - low, width)), num_buckets + 1)
    return (right_closed_bucket + (try_mod(value, width) == 0).cast("int")).cast("int")


def format_percent(count: ColumnLike, total: ColumnLike) -> Column:
    """Format the ratio of two counts as a string such as ``12.50%``, or return null if ``total`` is 0.

    Uses half-even rounding, computed on the integer counts because doubles cannot detect exact ties.
    """
    scaled = as_column(count).cast(WIDE_INTEGER) * 10_000
    total = nullif(as_column(total), lit(0))
    basis_points = call_function("div", scaled, total)
    midpoint_diff = (scaled % total) * 2 - total
    should_round_up = (midpoint_diff > 0) | (
        (midpoint_diff == 0) & (basis_points % 2 == 1)
    )
    percent = (basis_points + should_round_up.cast("long")).cast("decimal(20,0)") / 100
    return concat(percent.cast("decimal(20,2)").cast("string"), lit("%"))
