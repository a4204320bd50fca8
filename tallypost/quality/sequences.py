"""Checks that compare adjacent rows in sort order, within each group or across a whole table."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    inline,
    lag,
    lit,
    struct,
    try_add,
)

from tallypost.functions.arguments import ColumnLike, as_sql_expression, named
from tallypost.functions.text import slugify_name
from tallypost.functions.times import add_interval, as_utc_timestamp, utc_date
from tallypost.operators.ordered import in_order

# Required comparison between a range's upper bound and the next range's lower bound, per ``gaps`` mode.
GAP_RULES = {
    "allowed": operator.le,
    "not_allowed": operator.eq,
    "required": operator.lt,
}


def sequential_values(
    df: DataFrame,
    column: str,
    interval: int = 1,
    part: str | None = None,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return values that do not equal the previous value plus ``interval``.

    The previous value is included as ``previous_<column>``. For dates and timestamps, ``part`` is the
    interval unit. Nulls and the first value in each group pass.
    """
    value = named(column)
    previous_name = f"previous_{slugify_name(column)}"
    previous = col(previous_name)
    if part:
        data_type = df.schema[column].dataType
        is_sequential = as_utc_timestamp(value, data_type) == add_interval(
            part, interval, as_utc_timestamp(previous, data_type)
        )
    else:
        is_sequential = value.eqNullSafe(try_add(previous, lit(interval)))
    values_df = df.select(*map(named, group_by), value).filter(value.isNotNull())
    lagged_df = in_order(values_df, group_by, [value]).with_previous(
        previous_name, value
    )
    return lagged_df.filter(previous.isNotNull() & ~is_sequential)


def consecutive_days(
    df: DataFrame, column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return date gaps: each UTC ``day`` that is more than one day after its group's ``previous_day``.

    Rows are deduplicated by day first, so window partition size is bounded by the number of calendar days.
    """
    group_cols = [named(name) for name in group_by]
    day = utc_date(as_utc_timestamp(named(column), df.schema[column].dataType))
    days_df = (
        df.filter(named(column).isNotNull())
        .select(*group_cols, day.alias("day"))
        .distinct()
    )
    previous_day = lag("day").over(Window.partitionBy(*group_cols).orderBy("day"))
    return days_df.withColumn("previous_day", previous_day).filter(
        datediff("day", "previous_day") > 1
    )


def exclusive_ranges(
    df: DataFrame,
    lower_bound: ColumnLike,
    upper_bound: ColumnLike,
    group_by: Sequence[str] = (),
    gaps: str | Sequence[str] = "allowed",
    zero_length_allowed: bool = False,
) -> DataFrame:
    """Return ranges with invalid bounds (``bounds_ok``) or an overlap or gap violation (``next_ok``).

    ``gaps`` between ranges can be ``allowed``, ``not_allowed`` or ``required``. Multiple modes share
    one sort, and the ``gaps`` column identifies the mode a row failed. Null bounds are invalid. If a
    null prevents comparison with the next range, ``next_ok`` is true only for a group's last range.
    To allow open-ended ranges, pass SQL such as ``coalesce(valid_to, DATE '9999-12-31')`` as a bound.
    """
    gap_modes = [gaps] if isinstance(gaps, str) else list(gaps)
    if not gap_modes or not set(gap_modes) <= set(GAP_RULES):
        raise ValueError(f"gaps must be among {list(GAP_RULES)}, not {gaps!r}")
    lower = col("lower_bound")
    upper = col("upper_bound")
    next_range = col("_next")
    bounds = as_sql_expression(lower_bound).alias("lower_bound"), as_sql_expression(
        upper_bound
    ).alias("upper_bound")
    ranges_df = df.select(*map(named, group_by), *bounds)
    gap_checks = [
        struct(
            lit(mode).alias("gaps"),
            coalesce(
                GAP_RULES[mode](upper, next_range["lower_bound"]), next_range.isNull()
            ).alias("next_ok"),
        )
        for mode in gap_modes
    ]
    has_valid_bounds = lower <= upper if zero_length_allowed else lower < upper
    return (
        in_order(ranges_df, group_by, [lower, upper])
        .with_next("_next", struct(lower))
        .select(
            *map(named, ranges_df.columns),
            next_range["lower_bound"].alias("next_lower_bound"),
            coalesce(has_valid_bounds, lit(False)).alias("bounds_ok"),
            inline(array(*gap_checks)),
        )
        .filter("NOT (bounds_ok AND next_ok)")
    )
