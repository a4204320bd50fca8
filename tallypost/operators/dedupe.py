"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from tallypost.functions.arguments import named
from tallypost.operators.columns import columns_except
from tallypost.operators.ordered import ascending

_RANK = "_rank"


def keep_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given order, with all columns. Null keys compare equal.

    Spark runs a rank-1 filter as a group limit on both sides of the shuffle, so each input task
    emits only one row per key and hot keys need no salting.
    """
    if not keys:
        raise ValueError("name at least one key column")
    window = Window.partitionBy(*map(named, keys)).orderBy(*order)
    return (
        df.withColumn(_RANK, row_number().over(window))
        .filter(col(_RANK) == 1)
        .drop(_RANK)
    )


def deduplicate(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate deterministically with :func:`keep_first`, using all non-key columns as tiebreakers."""
    return keep_first(
        df, keys, [*order, *ascending(*map(named, columns_except(df, keys)))]
    )
