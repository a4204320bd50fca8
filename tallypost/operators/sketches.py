"""Approximate aggregations using fixed-size sketches to avoid shuffling every distinct value."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallypost.functions.arguments import ColumnLike, as_column, named
from tallypost.operators.series import fill_missing_days

# 2**14 registers give a standard error of 0.8%; small counts are effectively exact.
SKETCH_LOG2_REGISTERS = 14
# Frequent-item sketches are merged in this many groups to avoid merging them all in a single task.
_SKETCH_GROUPS = 64


def distinct_sketch(value: ColumnLike) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed so that empty strings are counted."""
    value = as_column(value)
    return hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), SKETCH_LOG2_REGISTERS
    )


def approx_distinct(value: ColumnLike) -> Column:
    """Return an aggregate that estimates the number of distinct non-null values."""
    return hll_sketch_estimate(distinct_sketch(value))


def rolling_distinct(
    df: DataFrame,
    day: ColumnLike,
    value: ColumnLike,
    windows: Mapping[str, int],
    start: date,
    end: date,
) -> DataFrame:
    """Estimate distinct counts over trailing windows for each ``date_day`` in ``[start, end)``.

    ``windows`` maps output column names to lengths in days, including the current day. Rows are
    aggregated into one sketch per day, and only the sketches are replicated across windows.
    """
    max_days = max(windows.values())
    daily_sketches = (
        df.select(as_column(day).alias("day"), as_column(value).alias("value"))
        .filter((col("day") > start - timedelta(days=max_days)) & (col("day") < end))
        .groupBy("day")
        .agg(distinct_sketch("value").alias("sketch"))
    )

    def estimate_distinct(days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("sketch")))
        )

    rolling_counts = (
        daily_sketches.withColumn("age", explode(sequence(lit(0), lit(max_days - 1))))
        .groupBy(date_add("day", col("age")).alias("date_day"))
        .agg(*(estimate_distinct(days).alias(name) for name, days in windows.items()))
    )
    return fill_missing_days(rolling_counts, start, end)


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return values that occur in at least ``min_share`` of non-null rows, with ``row_count`` and ``total_rows``.

    The first pass sketches value hashes to find candidates: a value that meets the threshold overall must
    meet it in at least one group of partitions. The second pass computes exact counts for those candidates.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.001 and 1")
    values = (
        df.select(named(column))
        .filter(named(column).isNotNull())
        .withColumn("_hash", xxhash64(named(column)))
    )
    # Tracking 20 times as many items as can qualify keeps the sketch's error far below min_share.
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(20 / min_share)
    top_k = call_function("approx_top_k", col("_hash"), lit(k), lit(max_items_tracked))
    candidate_entries = F.filter(
        "top", lambda entry: entry["count"] >= col("rows") * min_share / 2
    )
    groups = (
        values.withColumn("_group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("_group")
        .agg(top_k.alias("top"), count("*").alias("rows"))
        .select("rows", candidate_entries["item"].alias("hashes"))
        .collect()
    )
    total_rows = sum(group.rows for group in groups)
    candidates = sorted({candidate for group in groups for candidate in group.hashes})
    return (
        values.filter(col("_hash").isin(candidates))
        .groupBy(named(column))
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") >= math.ceil(total_rows * Fraction(str(min_share))))
        .withColumn("total_rows", lit(total_rows).cast("long"))
    )
