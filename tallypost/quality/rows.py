"""Row-level data quality checks.

A rule is a predicate that is true for failing rows, so any number of rules can share a single scan.
A row passes if the rule evaluates to null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from numbers import Number
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, isnan, lit, struct, when

from tallypost.functions.arguments import (
    ColumnLike,
    any_of,
    as_column,
    as_sql_expression,
    named,
)


def is_null(column: ColumnLike) -> Column:
    """Flag null values."""
    return as_column(column).isNull()


def is_out_of_range(
    column: ColumnLike,
    min_value: Any = None,
    max_value: Any = None,
    inclusive: bool = True,
) -> Column:
    """Flag out-of-range values and NaN. Each bound may be ``None``, a literal, a column or a SQL expression."""
    column = as_column(column)
    conditions = []
    if min_value is not None:
        lower_bound = as_sql_expression(min_value)
        conditions.append(column < lower_bound if inclusive else column <= lower_bound)
    if max_value is not None:
        upper_bound = as_sql_expression(max_value)
        conditions.append(column > upper_bound if inclusive else column >= upper_bound)
    if isinstance(min_value, Number) or isinstance(max_value, Number):
        # Check for NaN explicitly: Parquet statistics exclude it, so predicate pushdown could skip those rows.
        conditions.append(isnan(column))
    return any_of(conditions)


def is_empty_string(column: ColumnLike, trim: bool = True) -> Column:
    """Flag empty strings and, with ``trim``, strings that contain only spaces."""
    return (F.trim(column) if trim else as_column(column)) == ""


def is_untrue(expression: ColumnLike, column: str | None = None) -> Column:
    """Flag rows where ``expression`` is false. With ``column``, it is a SQL fragment appended to the column name."""
    return ~as_sql_expression(
        expression if column is None else f"{column} {expression}"
    )


def is_unequal(
    actual: ColumnLike, expected: ColumnLike, null_safe: bool = False
) -> Column:
    """Flag rows where two values differ. A null on one side is a mismatch only with ``null_safe``."""
    actual = as_column(actual)
    expected = as_column(expected)
    return ~actual.eqNullSafe(expected) if null_safe else actual != expected


def find_failing_cells(
    df: DataFrame, rules: Mapping[str, Column], keep: Sequence[str]
) -> DataFrame:
    """Apply per-column rules and return one row per failing cell: the ``keep`` columns, ``column_name`` and ``value``."""
    cells = [
        when(rule, struct(lit(name).alias("column_name"), named(name).alias("value")))
        for name, rule in rules.items()
    ]
    failing_rows = df.filter(any_of(rules.values()))
    return failing_rows.select(*map(named, keep), inline(array(*cells))).filter(
        "column_name IS NOT NULL"
    )
