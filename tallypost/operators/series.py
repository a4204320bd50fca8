"""Generate integer series, date spines and small literal DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from tallypost.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_PART,
    add_interval,
    boundaries_between,
    validate_date_part,
    instant,
    utc_date,
)


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals in the plan. Unlike ``createDataFrame``, this starts no Python worker."""
    row_type = StructType.fromDDL(schema)
    literals = array(*(struct(*map(lit, row)).cast(row_type) for row in rows))
    return spark.range(0, 1, numPartitions=1).select(
        inline(literals.cast(ArrayType(row_type)))
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Generate the integers from 1 to ``upper_bound``, inclusive, as ``generated_number``."""
    if upper_bound <= 0:
        raise ValueError(f"the upper bound must be positive, not {upper_bound}")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def intervals_between(spark: SparkSession, part: str, start: date, end: date) -> int:
    """Count the ``part`` boundaries between two dates or timestamps."""
    # Spark evaluates a projection of a VALUES row while planning, so no job runs.
    return (
        spark.sql("VALUES (0)")
        .select(boundaries_between(part, instant(start), instant(end)))
        .collect()[0][0]
    )


def date_spine(spark: SparkSession, part: str, start: date, end: date) -> DataFrame:
    """Generate one ``date_<part>`` row per ``part`` from ``start``, excluding the period that contains ``end``.

    Each row is an offset from ``start``, so a monthly spine from 31 January continues 28 February, 31 March.
    The column is a date if ``start`` is a date and ``part`` is a day or longer, and a timestamp otherwise.
    """
    periods = generate_series(spark, intervals_between(spark, part, start, end))
    timestamp = add_interval(part, col("generated_number") - 1, instant(start))
    has_time_of_day = (
        isinstance(start, datetime)
        or MICROS_PER_PART.get(validate_date_part(part), MICROS_PER_DAY)
        < MICROS_PER_DAY
    )
    return periods.select(
        (timestamp if has_time_of_day else utc_date(timestamp)).alias(f"date_{part}")
    )


def fill_missing_days(daily: DataFrame, start: date, end: date) -> DataFrame:
    """Return the counts for every ``date_day`` in ``[start, end)``, filling missing days with 0."""
    spine = date_spine(daily.sparkSession, "day", start, end)
    return spine.join(daily, "date_day", "left").fillna(0)
