"""Column projections derived from a DataFrame's schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField

from tallypost.functions.arguments import named, quoted
from tallypost.functions.text import empty_to_null


def columns_except(df: DataFrame, excluded: Iterable[str] = ()) -> list[str]:
    """Return column names in order, omitting ``excluded`` (case-insensitive). Unknown names are ignored."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def star(
    df: DataFrame,
    excluded: Iterable[str] = (),
    *,
    prefix: str = "",
    suffix: str = "",
    alias: str | None = None,
) -> list[Column]:
    """Build a select list from :func:`columns_except`, adding ``prefix`` and ``suffix`` to each name.

    After a join, use ``alias`` to qualify which side the columns come from.
    """
    qualifier = f"{quoted(alias)}." if alias else ""
    return [
        col(qualifier + quoted(name)).alias(prefix + name + suffix)
        for name in columns_except(df, excluded)
    ]


def nullify_empty_strings(fields: Iterable[StructField]) -> list[Column]:
    """Return one column per field, replacing empty strings with null. Non-string columns are unchanged."""
    return [
        (
            empty_to_null(named(field.name)).alias(field.name)
            if isinstance(field.dataType, StringType)
            else named(field.name)
        )
        for field in fields
    ]


def nullify_empty_text(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return df.select(*nullify_empty_strings(df.schema))


def group_by_leading(df: DataFrame, n_columns: int) -> GroupedData:
    """Group by the first ``n_columns`` columns."""
    if not 1 <= n_columns <= len(df.columns):
        raise ValueError(f"cannot group by {n_columns} of {len(df.columns)} columns")
    return df.groupBy(*map(named, df.columns[:n_columns]))
