"""Gap-based sessionization of timestamped events."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lag,
    lead,
    least,
    unix_micros,
    when,
)

from tallypost.functions.arguments import named
from tallypost.functions.numbers import floor_divide
from tallypost.functions.times import (
    MICROS_PER_DAY,
    to_micros,
    micros_between,
    parts_since_epoch,
)
from tallypost.operators.skew import find_hot_keys

# With gaps under an hour, a key can have too many time slots for one task, so it is also partitioned by day.
_SHORT_GAP = timedelta(hours=1)


class Measure(NamedTuple):
    """A session metric, defined by a partial aggregate over rows and a function that merges the partial results."""

    over_rows: Column
    combine: Callable[[str], Column]


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    max_gap: timedelta,
    measures: Mapping[str, Measure],
    having: str = "true",
) -> DataFrame:
    """Return keys, ``first_at``, ``last_at`` and measures per session, splitting on gaps over ``max_gap``.

    Rows with a null timestamp are ignored, and sessions are filtered by the SQL predicate ``having``.
    Rows in the same ``max_gap``-wide time slot always share a session, so they are pre-aggregated to
    one row per key and slot, regardless of event volume. For gaps under an hour, building the plan
    triggers a job to detect hot keys, so ``df`` should be a plain scan or materialized.
    """
    gap_micros = to_micros(max_gap)
    key_columns = [named(key) for key in keys]

    def merge_intervals(
        intervals: DataFrame, *extra_keys: str, order: str = "first_at"
    ) -> DataFrame:
        window = Window.partitionBy(*key_columns, *extra_keys).orderBy(order)
        is_new_session = (
            micros_between(lag("last_at").over(window), "first_at") > gap_micros
        )
        return (
            intervals.withColumn("_after_pause", is_new_session)
            .withColumn("_session", count_if("_after_pause").over(window))
            .groupBy(*key_columns, *extra_keys, "_session")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                *(
                    measure.combine(name).alias(name)
                    for name, measure in measures.items()
                ),
            )
            .drop(*extra_keys, "_session")
        )

    def aggregate_slots(rows: DataFrame, *extra_keys: str) -> DataFrame:
        slot = floor_divide(unix_micros(named(time_column)), gap_micros + 1).alias(
            "_slot"
        )
        return rows.groupBy(*key_columns, *extra_keys, slot).agg(
            F.min(named(time_column)).alias("first_at"),
            F.max(named(time_column)).alias("last_at"),
            *(measure.over_rows.alias(name) for name, measure in measures.items()),
        )

    events = df.filter(named(time_column).isNotNull())
    if max_gap >= _SHORT_GAP:
        return merge_intervals(aggregate_slots(events)).filter(having)

    # Only sessions within max_gap of midnight can extend into another day.
    padded_start = unix_micros("first_at") - gap_micros
    padded_end = unix_micros("last_at") + gap_micros
    is_complete = floor_divide(padded_start, MICROS_PER_DAY) == floor_divide(
        padded_end, MICROS_PER_DAY
    )
    is_candidate = ~is_complete | expr(having)

    def sessionize_by_day(rows: DataFrame) -> DataFrame:
        # This window matches the output order of the slot aggregation. A slot with no neighbour within max_gap
        # is a session by itself and is filtered early, so only the remaining slots have to be sorted again.
        day_window = Window.partitionBy(*key_columns, "_day").orderBy("_slot")
        gap_before = micros_between(lag("last_at").over(day_window), "first_at")
        gap_after = micros_between("last_at", lead("first_at").over(day_window))
        slots = aggregate_slots(rows, "_day").withColumn(
            "_has_neighbour", least(gap_before, gap_after) <= gap_micros
        )
        return merge_intervals(
            slots.filter(col("_has_neighbour") | is_candidate), "_day", order="_slot"
        )

    # One shuffle by key and day serves both slot aggregation and sessionization. Hot keys would overload a
    # single task, so their rows are pre-aggregated into slots at the cost of a second shuffle.
    events_with_day = events.withColumn(
        "_day", parts_since_epoch("day", named(time_column))
    )
    is_hot = find_hot_keys(events_with_day, [*keys, "_day"]).contain(
        [*key_columns, col("_day")]
    )
    non_hot_events = events_with_day.filter(~is_hot).repartition(*key_columns, "_day")
    daily_sessions = sessionize_by_day(non_hot_events).unionByName(
        sessionize_by_day(events_with_day.filter(is_hot))
    )

    candidates = daily_sessions.filter(is_candidate).withColumn(
        "_apart", when(is_complete, col("first_at"))
    )
    return merge_intervals(candidates, "_apart").filter(having)
