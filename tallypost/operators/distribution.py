"""Exact histograms, medians and survival curves of integer columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    product,
    shiftright,
    struct,
    try_divide,
    when,
)

from tallypost.functions.arguments import ColumnLike, all_of, as_column, named
from tallypost.functions.numbers import WIDE_INTEGER, safe_divide
from tallypost.scratch import materialize

# The median search first locates a block of 2**16 consecutive values, then searches within it.
_BLOCK_BITS = 16


def histogram(df: DataFrame, value: ColumnLike, bins: int) -> DataFrame:
    """Return ``bin``, ``lower``, ``upper`` and ``row_count`` for equal-width bins between the min and max.

    Bins are assigned with exact arithmetic and include their lower edge; the last also includes its upper edge.
    Empty bins are included. A constant column produces one bin, and an empty or all-null column produces no rows.
    """
    if bins < 1:
        raise ValueError("a histogram needs at least one bin")
    values = materialize(
        df.select(as_column(value).cast("long").alias("value")).filter(
            "value IS NOT NULL"
        )
    )
    low, high = values.agg(F.min("value"), F.max("value")).first()
    if low is None:
        low, high, bins = 0, 0, 0
    elif low == high:
        bins = 1
    span = lit(high).cast(WIDE_INTEGER) - low

    def bin_edge(index: Column) -> Column:
        return try_divide(
            (span * index + lit(low).cast(WIDE_INTEGER) * bins).cast("double"),
            lit(bins),
        )

    bin_index = safe_divide(
        (col("value").cast(WIDE_INTEGER) - low) * bins, span, integral=True
    )
    bin_number = when(col("value") == high, bins).otherwise(bin_index + 1)
    counts = values.groupBy(bin_number.alias("bin")).agg(count("*").alias("row_count"))
    return (
        df.sparkSession.range(1, bins + 1)
        .toDF("bin")
        .join(counts, "bin", "left")
        .select(
            col("bin").cast("int"),
            bin_edge(col("bin") - 1).alias("lower"),
            bin_edge(col("bin")).alias("upper"),
            coalesce("row_count", lit(0)).alias("row_count"),
        )
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], value: ColumnLike, name: str
) -> DataFrame:
    """Return the exact median per key, taking the lower middle value for even counts. All-null keys are omitted.

    Avoids collecting a group's values: cumulative counts over blocks of values locate the block
    containing the median, and cumulative counts within that block locate the value.
    """
    key_columns = [named(key) for key in keys]
    counts = (
        df.select(*key_columns, as_column(value).cast("long").alias("_value"))
        .filter("_value IS NOT NULL")
        .groupBy(*key_columns, "_value")
        .agg(count("*").alias("_rows"))
        .withColumn("_block", shiftright("_value", _BLOCK_BITS))
    )
    key_window = Window.partitionBy(*key_columns)
    median_rank = shiftright(F.sum("_rows").over(key_window) + 1, 1)
    preceding_rows = F.sum("_rows").over(key_window.orderBy("_block")) - col("_rows")
    median_blocks = (
        counts.groupBy(*key_columns, "_block")
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_rank", median_rank - preceding_rows)
        .filter(col("_rank").between(1, col("_rows")))
        .select(struct(*key_columns, "_block").alias("_middle"), "_rank")
    )
    in_median_block = all_of(
        named(column).eqNullSafe(col("_middle")[column]) for column in [*keys, "_block"]
    )
    return (
        counts.join(median_blocks, in_median_block)
        .withColumn("_reached", F.sum("_rows").over(key_window.orderBy("_value")))
        .filter("_reached >= _rank")
        .groupBy(*key_columns)
        .agg(F.min("_value").alias(name))
    )


def survival_curve(
    df: DataFrame, keys: Sequence[str], age: Column, has_event: Column, horizon: int
) -> DataFrame:
    """Return the Kaplan-Meier estimate, ``surviving``, at each ``age`` below ``horizon`` that has ``events``.

    A row's age is its time to event or, if right-censored, to its last observation. It counts as
    ``at_risk`` until then. Each window partition has at most one row per age up to the horizon.
    """
    key_columns = [named(key) for key in keys]
    age_window = Window.partitionBy(*key_columns).orderBy("age")
    at_risk_window = age_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        df.groupBy(*key_columns, least(age, lit(horizon)).alias("age"))
        .agg(count("*").alias("at_risk"), count_if(has_event).alias("events"))
        .withColumn("at_risk", F.sum("at_risk").over(at_risk_window))
        .filter((col("age") < horizon) & (col("events") > 0))
        .withColumn(
            "surviving", product(1 - col("events") / col("at_risk")).over(age_window)
        )
    )
