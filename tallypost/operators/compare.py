"""Compute differences between two tables.

Both sides are unioned and counted in one aggregation. This needs one shuffle, whereas a pair of set
differences needs several, and partial aggregation collapses duplicate rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from tallypost.functions.arguments import named
from tallypost.functions.keys import row_digest
from tallypost.functions.text import to_canonical_string

COUNT_A, COUNT_B = "count_a", "count_b"
_IS_A = "_is_a"


def compare_row_counts(a: DataFrame, b: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row counts ``count_a`` and ``count_b`` per distinct value of ``columns``. Matching is null-safe."""
    selected = [named(column) for column in columns]
    unioned = a.select(*selected, lit(True).alias(_IS_A)).unionByName(
        b.select(*selected, lit(False).alias(_IS_A))
    )
    return unioned.groupBy(*selected).agg(
        count_if(_IS_A).alias(COUNT_A), count_if(~col(_IS_A)).alias(COUNT_B)
    )


def row_differences(
    a: DataFrame,
    b: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    multiset: bool = False,
) -> DataFrame:
    """Return distinct rows found on only one side, labelled ``a_minus_b`` or ``b_minus_a`` in ``which_diff``.

    With ``multiset``, also return rows whose counts differ, with the absolute difference in ``surplus``.
    """
    columns = columns or a.columns
    count_a, count_b = col(COUNT_A), col(COUNT_B)
    is_different = count_a != count_b if multiset else (count_a == 0) | (count_b == 0)
    which_diff = (
        when(count_a > count_b, "a_minus_b").otherwise("b_minus_a").alias("which_diff")
    )
    surplus = [F.abs(count_a - count_b).alias("surplus")] if multiset else []
    return (
        compare_row_counts(a, b, columns)
        .filter(is_different)
        .select(which_diff, *map(named, columns), *surplus)
    )


def changed_keys(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys whose sets of distinct rows differ between two table snapshots.

    ``change`` is ``added``, ``removed`` or ``changed``; ``old_rows`` and ``new_rows`` are the distinct
    row counts. Row digests are shuffled instead of full rows.
    """

    def hash_rows(df: DataFrame) -> DataFrame:
        canonical_cols = [
            to_canonical_string(named(name), df.schema[name].dataType)
            for name in new_df.columns
        ]
        return df.filter(named(key).isNotNull()).select(
            named(key), row_digest(canonical_cols).alias("_row")
        )

    in_old = col(COUNT_A) > 0
    in_new = col(COUNT_B) > 0
    key_stats = (
        compare_row_counts(hash_rows(old_df), hash_rows(new_df), [key, "_row"])
        .groupBy(named(key))
        .agg(
            count_if(in_old).alias("old_rows"),
            count_if(in_new).alias("new_rows"),
            bool_or(in_old != in_new).alias("_differs"),
        )
    )
    change = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return key_stats.filter("_differs").select(
        named(key), change.alias("change"), "old_rows", "new_rows"
    )
