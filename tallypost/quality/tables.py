"""Checks that compare a table with another table or with a list of expected columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tallypost.functions.arguments import (
    ColumnLike,
    all_of,
    any_of,
    as_sql_expression,
    named,
)
from tallypost.operators.compare import (
    COUNT_A,
    COUNT_B,
    compare_row_counts,
    row_differences,
)
from tallypost.operators.series import literal_dataframe
from tallypost.operators.skew import salted_join
from tallypost.scratch import materialize

# Aggregate expressions for checks whose failure count is not simply the number of result rows.
EQUALITY_FAILURES_EXPR = "count(*) + abs(count_if(which_diff = 'a_minus_b') - count_if(which_diff = 'b_minus_a'))"
EQUAL_ROWCOUNT_FAILURES_EXPR = "coalesce(sum(diff_count), 0)"
FEWER_ROWS_FAILURES_EXPR = "coalesce(sum(row_count_delta), 0)"


def with_failures(result_df: DataFrame, failures_expr: str) -> DataFrame:
    """Add a ``failures`` column with the check's total failure count to every result row."""
    materialized_df = materialize(result_df)
    return materialized_df.withColumn(
        "failures",
        lit(materialized_df.agg(expr(failures_expr)).first()[0]).cast("long"),
    )


def relationships(
    df: DataFrame,
    other: DataFrame,
    column: str | Sequence[str],
    other_column: str | Sequence[str],
    where: ColumnLike | None = None,
    other_where: ColumnLike | None = None,
) -> DataFrame:
    """Return rows whose foreign key ``column`` has no match in ``other``. Either side can be filtered first.

    For a composite key, pass two lists of columns. Rows with a null in any key column pass.
    """
    join_keys, other_join_keys = (
        [names] if isinstance(names, str) else list(names)
        for names in (column, other_column)
    )
    if where is not None:
        df = df.filter(as_sql_expression(where))
    if other_where is not None:
        other = other.filter(as_sql_expression(other_where))
    parent_keys_df = (
        other.select(*map(named, other_join_keys)).toDF(*join_keys).distinct()
    )
    return salted_join(
        df.filter(all_of(named(name).isNotNull() for name in join_keys)),
        parent_keys_df,
        join_keys,
        "left_anti",
    )


def cardinality_equality(
    df: DataFrame, other: DataFrame, column: str, other_column: str
) -> DataFrame:
    """Return each ``value`` whose count differs between two columns, with ``num_rows`` per ``side`` containing it."""
    df_a = df.select(named(column).alias("value"))
    df_b = other.select(named(other_column).alias("value"))
    side_counts = [
        struct(lit(side).alias("side"), "value", col(count_col).alias("num_rows"))
        for side, count_col in (("a", COUNT_A), ("b", COUNT_B))
    ]
    mismatched_df = compare_row_counts(df_a, df_b, ["value"]).filter(
        col(COUNT_A) != col(COUNT_B)
    )
    return mismatched_df.select(inline(array(*side_counts))).filter("num_rows > 0")


def equality(
    df: DataFrame,
    other: DataFrame,
    columns: Sequence[str] | None = None,
    multiset: bool = False,
) -> DataFrame:
    """Return rows present in only one of the tables; see :func:`row_differences`.

    The failure count is computed with :data:`EQUALITY_FAILURES_EXPR`.
    """
    return row_differences(df, other, columns, multiset=multiset)


def equal_rowcount(
    df: DataFrame, other: DataFrame, group_by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return both tables' row counts per group and their absolute difference, ``diff_count``.

    Unless ``strict`` is set, groups present on only one side pass. This includes any group with a null
    key, and the whole table if the other is empty. The failure count is computed with
    :data:`EQUAL_ROWCOUNT_FAILURES_EXPR`.
    """
    count_a, count_b = _counts(strict)
    return _compare_group_counts(df, other, group_by, strict).withColumn(
        "diff_count", F.abs(count_a - count_b)
    )


def fewer_rows_than(
    df: DataFrame, other: DataFrame, group_by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return both tables' row counts per group and their ``row_count_delta``.

    The delta is the number of excess rows in ``df``, or 1 if the counts are equal. ``strict`` behaves
    as in :func:`equal_rowcount`. The failure count is computed with :data:`FEWER_ROWS_FAILURES_EXPR`.
    """
    count_a, count_b = _counts(strict)
    delta = when(count_a >= count_b, greatest(count_a - count_b, lit(1))).otherwise(0)
    return _compare_group_counts(df, other, group_by, strict).withColumn(
        "row_count_delta", delta
    )


def column_set(
    df: DataFrame, columns: Sequence[str], fold: Callable[[str], str] = str.upper
) -> DataFrame:
    """Return the ``column_name`` of each ``missing`` or ``extra`` column. Only the schema is read."""
    expected = set(map(fold, columns))
    actual = set(map(fold, df.columns))
    mismatches = [
        (name, "missing" if name in expected else "extra")
        for name in sorted(expected ^ actual)
    ]
    return literal_dataframe(
        df.sparkSession, mismatches, "column_name string, problem string"
    )


def _counts(strict: bool) -> list[Column]:
    return [
        coalesce(count_col, lit(0)) if strict else col(count_col)
        for count_col in (COUNT_A, COUNT_B)
    ]


def _compare_group_counts(
    df_a: DataFrame, df_b: DataFrame, group_by: Sequence[str], null_safe: bool
) -> DataFrame:
    """Compute the equivalent of a full outer join of both sides' group counts in a single aggregation.

    Each key is returned as ``<key>_a`` and ``<key>_b``. A side's columns are null if it lacks the group.
    """
    group_keys = list(group_by)
    if not null_safe:
        has_null_key = any_of(named(key).isNull() for key in group_by)
        df_a, df_b = (
            df.withColumn("_own_side", when(has_null_key, side))
            for df, side in ((df_a, "a"), (df_b, "b"))
        )
        group_keys.append("_own_side")
    has_rows = {"a": col(COUNT_A) > 0, "b": col(COUNT_B) > 0}
    return compare_row_counts(df_a, df_b, group_keys).select(
        *(
            when(has_rows[side], named(key)).alias(f"{key}_{side}")
            for side in "ab"
            for key in group_by
        ),
        when(has_rows["a"], col(COUNT_A)).alias(COUNT_A),
        when(has_rows["b"], col(COUNT_B)).alias(COUNT_B),
    )
