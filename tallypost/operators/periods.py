"""Daily active counts and coverage flags derived from date intervals."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallypost.functions.arguments import named


def active_per_day(
    periods: DataFrame,
    group: str,
    entity: str,
    valid_from: str,
    valid_to: str,
    start: date,
    end: date,
) -> DataFrame:
    """Count the ``active`` entities for each group and ``date_day`` in ``[start, end)``.

    A period covers ``[valid_from, valid_to)`` and is open-ended if ``valid_to`` is null. Overlapping
    periods of an entity count once. Instead of being exploded into days, each period becomes a +1 and
    a -1 delta. Both windows have at most one row per calendar day in each partition.
    """
    if end <= start:
        raise ValueError("the calendar must end after it starts")
    clipped_start = when(
        named(valid_from).isNotNull(), greatest(named(valid_from), lit(start))
    )
    clipped_end = least(named(valid_to), lit(end))
    clipped = (
        periods.select(
            named(group),
            named(entity),
            clipped_start.alias("_from"),
            clipped_end.alias("_to"),
        )
        .filter(col("_from") < col("_to"))
        .groupBy(named(group), named(entity), "_from")
        .agg(F.max("_to").alias("_to"))
    )
    entity_window = Window.partitionBy(named(group), named(entity)).orderBy("_from")
    preceding_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
    disjoint = clipped.withColumn(
        "_from", greatest("_from", F.max("_to").over(preceding_window))
    ).filter("_from < _to")

    increment, decrement = (
        struct(col(day).alias("date_day"), lit(delta).alias("_step"))
        for day, delta in (("_from", 1), ("_to", -1))
    )
    deltas = disjoint.select(named(group), inline(array(increment, decrement))).filter(
        col("date_day") < end
    )
    calendar_day = explode(sequence(lit(start), lit(end - timedelta(days=1)))).alias(
        "date_day"
    )
    calendar = (
        periods.select(named(group))
        .distinct()
        .select("*", calendar_day, lit(0).alias("_step"))
    )
    daily = (
        deltas.unionByName(calendar)
        .groupBy(named(group), "date_day")
        .agg(F.sum("_step").alias("_step"))
    )
    running_total = F.sum("_step").over(
        Window.partitionBy(named(group)).orderBy("date_day")
    )
    return daily.select(named(group), "date_day", running_total.alias("active"))


def mark_covered(
    daily: DataFrame,
    periods: DataFrame,
    key: str,
    day: str,
    valid_from: str,
    valid_to: str,
    name: str,
) -> DataFrame:
    """Flag whether each row of ``daily`` (one per key and day) falls within a period for its key.

    Unions days with period starts and takes a running maximum of the end date, to avoid joining each
    day to all of its key's periods. Each window partition has at most two rows per calendar day.
    """
    period_starts = (
        periods.filter(named(key).isNotNull() & named(valid_from).isNotNull())
        .groupBy(named(key), named(valid_from).alias(day))
        .agg(F.max(coalesce(named(valid_to), lit(date.max))).alias("_until"))
    )
    covered_until = F.max("_until").over(
        Window.partitionBy(named(key)).orderBy(named(day))
    )
    return (
        daily.unionByName(period_starts, allowMissingColumns=True)
        .withColumn(name, coalesce(named(day) < covered_until, lit(False)))
        .filter(col("_until").isNull())
        .drop("_until")
    )
