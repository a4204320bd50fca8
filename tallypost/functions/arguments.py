"""Helpers for converting column names, literals and conditions to Column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name or expression to a Column."""
    return col(column) if isinstance(column, str) else column


def as_operand(value: ColumnLike | float) -> Column:
    """Like :func:`as_column`, but wrap numbers as literals."""
    return as_column(value) if isinstance(value, Column | str) else lit(value)


def as_sql_expression(value: Any) -> Column:
    """Parse a string as a SQL expression, or wrap any other value as a literal."""
    return expr(value) if isinstance(value, str) else lit(value)


def quoted(name: str) -> str:
    """Quote ``name`` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return col(quoted(name))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))
