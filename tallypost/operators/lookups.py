"""Fetch small results from large tables, for use as parameters of other jobs.

Helpers that collect a list to the driver take a row limit, which ``None`` disables. Exceeding the
limit raises an error instead of silently truncating the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import asc_nulls_last, count, desc, row_number

from tallypost.functions.arguments import ColumnLike, as_column, as_sql_expression

MAX_FETCHED_ROWS = 10_000


class RowLimitExceeded(ValueError):
    """Raised when a result being collected exceeds its row limit."""


def collect_bounded(
    df: DataFrame, max_rows: int | None = MAX_FETCHED_ROWS
) -> list[Row]:
    """Collect all rows, raising :class:`RowLimitExceeded` if there are more than ``max_rows``."""
    if max_rows is None:
        return df.collect()
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise RowLimitExceeded(f"the result has more than {max_rows} rows")
    return rows


def single_value(df: DataFrame, default: Any = None) -> Any:
    """Return the first column of the first row, or ``default`` if the DataFrame is empty."""
    row = df.first()
    return default if row is None else row[0]


def columns_as_dict(
    df: DataFrame, max_rows: int | None = MAX_FETCHED_ROWS
) -> dict[str, tuple]:
    """Collect a small DataFrame into a dict mapping each column name to a tuple of its values in row order."""
    rows = collect_bounded(df, max_rows)
    return {
        name: tuple(row[index] for row in rows) for index, name in enumerate(df.columns)
    }


def value_counts(
    df: DataFrame, column: ColumnLike, where: ColumnLike | None = None
) -> DataFrame:
    """Return each distinct ``value`` of a column, including null, with its ``row_count``."""
    filtered = df if where is None else df.filter(as_sql_expression(where))
    return filtered.groupBy(as_column(column).alias("value")).agg(
        count("*").alias("row_count")
    )


def top_values(
    df: DataFrame, column: ColumnLike, limit: int, where: ColumnLike | None = None
) -> DataFrame:
    """Return the ``limit`` most frequent values with their ``position``, breaking ties by value, nulls last."""
    order = _most_frequent_first()
    top = value_counts(df, column, where).orderBy(*order).limit(limit)
    return top.select(
        row_number().over(Window.orderBy(*order)).alias("position"),
        "value",
        "row_count",
    )


def column_values(
    df: DataFrame,
    column: ColumnLike,
    *,
    where: ColumnLike | None = None,
    order_by: Sequence[Column] = (),
    limit: int | None = None,
    max_values: int | None = MAX_FETCHED_ROWS,
) -> list[Any]:
    """Collect the distinct values of a column into a list, most frequent first.

    ``order_by`` overrides the sort order with aggregates over each value's rows, such as
    ``F.max("inserted_at").desc()``. ``limit`` returns only the first N values.
    """
    ordered = (
        value_counts(df, column, where)
        .orderBy(*order_by, *_most_frequent_first())
        .select("value")
    )
    return [
        row.value
        for row in collect_bounded(
            ordered if limit is None else ordered.limit(limit), max_values
        )
    ]


def _most_frequent_first() -> list[Column]:
    return [desc("row_count"), asc_nulls_last("value")]
