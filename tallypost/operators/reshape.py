"""Pivot and unpivot operations."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallypost.functions.arguments import ColumnLike, as_column, named
from tallypost.functions.text import to_canonical_string, slugify_name
from tallypost.operators.columns import columns_except
from tallypost.operators.lookups import column_values
from tallypost.scratch import materialize


def pivot_columns(
    column: ColumnLike,
    values: Iterable[Any],
    *,
    aggregate: Callable[[Column], Column] = F.sum,
    compare: Callable[[Column, Any], Column] = operator.eq,
    then: Any = 1,
    otherwise: Any = 0,
    prefix: str = "",
    suffix: str = "",
    slug_names: bool = False,
) -> list[Column]:
    """Build one conditional aggregate per value for ``groupBy(...).agg``. The defaults count matching rows.

    Each aggregates ``then`` over the rows where ``compare(column, value)`` is true and ``otherwise``
    over the rest; both may be columns. For distinct values pass ``F.count_distinct`` or
    ``F.sum_distinct``. Unlike ``groupBy().pivot()``, several such lists can share one aggregation.
    """

    def build_column_name(value: Any) -> str:
        name = f"{prefix}{value}{suffix}"
        return slugify_name(name) if slug_names else name

    column = as_column(column)
    return [
        aggregate(when(compare(column, value), then).otherwise(otherwise)).alias(
            build_column_name(value)
        )
        for value in values
    ]


def pivot_discovered(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    name_expr: Column | None = None,
    max_columns: int | None = None,
) -> DataFrame:
    """Pivot row counts per key into one column for each distinct value of ``column``.

    ``name_expr`` is an expression over ``column`` that gives the output column name, by default the value.
    Values with the same name share a column, and null names are not counted. Names are read from the
    aggregated counts, so the table is scanned once. Raises if there are more names than ``max_columns``.
    """
    key_columns = [named(key) for key in keys]
    counts = df.groupBy(*key_columns, named(column)).agg(count("*").alias("_rows"))
    counts = materialize(
        counts.withColumn(
            "_name", named(column).cast("string") if name_expr is None else name_expr
        )
    )
    names = column_values(
        counts.filter(col("_name").isNotNull()), "_name", max_values=max_columns
    )
    if not names:
        return counts.select(*key_columns).distinct()
    names.sort()
    if len({name.lower() for name in [*keys, *names]}) < len(keys) + len(names):
        raise ValueError(
            f"some of {names} differ from another column only in case; give a name that joins them"
        )
    pivoted = counts.groupBy(*key_columns).pivot("_name", names).sum("_rows")
    return pivoted.select(
        *key_columns, *(coalesce(named(name), lit(0)).alias(name) for name in names)
    )


def unpivot(
    df: DataFrame,
    keep: Sequence[str] = (),
    remove: Sequence[str] = (),
    *,
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot columns into rows, retaining the ``keep`` columns as identifiers and dropping those in ``remove``.

    Null values are included. The table is scanned once, regardless of the number of columns.
    """

    def cast_column(name: str) -> Column:
        column = named(name)
        return (
            to_canonical_string(column, df.schema[name].dataType)
            if cast_to == "string"
            else column.cast(cast_to)
        ).alias(name)

    id_columns = [named(name) for name in keep]
    fields = columns_except(df, [*keep, *remove])
    if not fields:
        return (
            df.select(*id_columns)
            .limit(0)
            .withColumns(
                {
                    field_name: lit(None).cast("string"),
                    value_name: lit(None).cast(cast_to),
                }
            )
        )
    cast_df = df.select(*id_columns, *map(cast_column, fields))
    return cast_df.unpivot(
        id_columns, [named(name) for name in fields], field_name, value_name
    )
