"""Audience metrics: reach, active users and retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from tallypost.functions.text import is_null_or_empty
from tallypost.functions.times import is_in_time_range, utc_date, week_start
from tallypost.operators.reshape import pivot_columns
from tallypost.operators.series import fill_missing_days
from tallypost.operators.sketches import approx_distinct, rolling_distinct

# History message fields required by the weekly reports.
AUDIENCE_FIELDS = (
    "direction",
    "masked_addressees",
    "masked_sender",
    "message_created_at",
)


def weekly_users(history: DataFrame) -> DataFrame:
    """Count distinct senders, addressees and senders of inbound messages (``active_users``) per week.

    ``total_users`` is the sum of the first two, so an address in both roles is counted twice.
    """
    sender = struct(lit(True).alias("sends"), col("masked_sender").alias("address"))
    addressee = struct(
        lit(False).alias("sends"), col("masked_addressees").alias("address")
    )
    has_address = col("address").isNotNull()
    is_sender = col("sends")
    return (
        _with_week(history)
        .select("week", "direction", inline(array(sender, addressee)))
        .groupBy("week", "sends", "address")
        .agg(bool_or(_is_inbound()).alias("has_inbound"))
        .groupBy("week")
        .agg(
            count_if(has_address & is_sender).alias("senders"),
            count_if(has_address & ~is_sender).alias("addressees"),
            count_if(has_address).alias("total_users"),
            count_if(has_address & is_sender & col("has_inbound")).alias(
                "active_users"
            ),
        )
    )


def estimate_weekly_users(history: DataFrame) -> DataFrame:
    """Approximate :func:`weekly_users` to within about 1% using sketches, and add an exact ``message_count``."""
    estimates = (
        _with_week(history)
        .groupBy("week")
        .agg(
            count("*").alias("message_count"),
            approx_distinct("masked_sender").alias("senders"),
            approx_distinct("masked_addressees").alias("addressees"),
            approx_distinct(when(_is_inbound(), col("masked_sender"))).alias(
                "active_users"
            ),
        )
    )
    total = (col("senders") + col("addressees")).alias("total_users")
    return estimates.select(
        "week", "message_count", "senders", "addressees", total, "active_users"
    )


def weekly_retention(history: DataFrame) -> DataFrame:
    """Compute the count and fraction of users active ``weeks_since`` weeks after first writing in ``cohort_week``.

    Both windows run over distinct weeks, so partition size is bounded by the number of calendar weeks.
    """
    inbound = _with_week(history).filter(
        _is_inbound() & ~is_null_or_empty("masked_sender")
    )
    cohort_activity = (
        inbound.select("masked_sender", "week")
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("masked_sender"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumn("retention", col("active_users") / cohort_size)


def rolling_active_users(messages: DataFrame, start: date, end: date) -> DataFrame:
    """Estimate distinct inbound senders over the trailing 7 and 28 days for each day from ``start`` up to ``end``."""
    windows = {"users_7d": 7, "users_28d": 28}
    inbound = messages.filter(_is_inbound())
    return rolling_distinct(
        inbound, utc_date("inserted_at"), "masked_from_addr", windows, start, end
    )


def daily_volume(messages: DataFrame, start: date, end: date) -> DataFrame:
    """Count message rows by direction for each day from ``start`` up to ``end``, with 0 for days without traffic."""
    by_direction = pivot_columns("direction", ["inbound", "outbound"], suffix="_rows")
    daily = (
        messages.filter(is_in_time_range("inserted_at", start, end))
        .groupBy(utc_date("inserted_at").alias("date_day"))
        .agg(*by_direction, count("*").alias("total_rows"))
    )
    return fill_missing_days(daily, start, end)


def _with_week(history: DataFrame) -> DataFrame:
    return history.filter(col("message_created_at").isNotNull()).withColumn(
        "week", week_start("message_created_at")
    )


def _is_inbound() -> Column:
    return col("direction") == "inbound"
