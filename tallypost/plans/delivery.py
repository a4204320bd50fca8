"""Delivery and read metrics for outbound messages: rates, latencies and funnels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    percentile_approx,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tallypost.functions.numbers import (
    floor_divide,
    format_percent,
    safe_add,
    safe_divide,
    width_bucket,
)
from tallypost.functions.times import (
    MICROS_PER_SECOND,
    boundaries_between,
    to_micros,
    instant,
    micros_between,
    week_start,
)
from tallypost.operators.distribution import histogram, lower_median, survival_curve
from tallypost.operators.lookups import single_value
from tallypost.operators.ordered import in_order
from tallypost.operators.reshape import unpivot
from tallypost.operators.spans import build_id_range_filter
from tallypost.plans.history import (
    TIMED_STATUSES,
    latest_versions,
    message_history,
    receipt_times,
)
from tallypost.scratch import materialize

# Label that precedes the percentage in the read report.
READ_FRACTION_LABEL = "Fraction of non-failed outbound messages that were read: "
# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def read_fraction(history: DataFrame) -> DataFrame:
    """Return one row with the total count, read count and read fraction of non-failed outbound messages."""
    counts = _filter_read_eligible(history).agg(
        count("*").alias("eligible"), count("read_at").alias("read_messages")
    )
    return counts.withColumns(
        {
            "read_fraction": safe_divide("read_messages", "eligible"),
            "report_text": concat(
                lit(READ_FRACTION_LABEL), format_percent("read_messages", "eligible")
            ),
        }
    )


def time_to_read_histogram(history: DataFrame, bins: int) -> DataFrame:
    """Build an equal-width histogram of the exact send-to-read time for non-failed outbound messages."""
    return histogram(
        _filter_read_eligible(history), micros_between("sent_at", "read_at"), bins
    ).select(
        "bin",
        (col("lower") / MICROS_PER_SECOND).alias("lower_seconds"),
        (col("upper") / MICROS_PER_SECOND).alias("upper_seconds"),
        col("row_count").alias("message_count"),
    )


def time_to_read_percentiles(
    history: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of whole seconds to read per message type, in columns such as ``p50``."""
    seconds = col("seconds_to_read").cast("long")
    approx_percentiles = percentile_approx(
        seconds, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    percentile_cols = [
        col("percentiles")[index].alias(f"p{percent}")
        for index, percent in enumerate(percents)
    ]
    return (
        _filter_read_eligible(history)
        .filter(seconds.isNotNull())
        .groupBy("message_type")
        .agg(count("*").alias("message_count"), approx_percentiles.alias("percentiles"))
        .select("message_type", "message_count", *percentile_cols)
    )


def read_curve(history: DataFrame, as_of: datetime, max_hours: int) -> DataFrame:
    """Compute the cumulative read rate per message type by hours since sending, up to ``max_hours``.

    Messages still unread at ``as_of`` are right-censored, so unlike a histogram of read messages, the
    curve is not biased by recent sends. A read timestamp before the send counts as zero latency.
    """
    as_of_ts = instant(as_of)
    elapsed_micros = greatest(
        micros_between("sent_at", least("read_at", as_of_ts)), lit(0)
    )
    elapsed_hours = floor_divide(elapsed_micros, to_micros(timedelta(hours=1)))
    sent = _filter_read_eligible(history).filter(col("sent_at") <= as_of_ts)
    return survival_curve(
        sent, ["message_type"], elapsed_hours, col("read_at") <= as_of_ts, max_hours
    ).select(
        "message_type",
        (col("age") + 1).alias("within_hours"),
        col("at_risk").alias("unread_before"),
        col("events").alias("newly_read"),
        (1 - col("surviving")).alias("read_share"),
    )


def recent_history(
    messages: DataFrame, statuses: DataFrame, lookback: timedelta, fields: Sequence[str]
) -> DataFrame:
    """Build the history for only the messages inserted within ``lookback`` of the most recent message.

    A version with a null ``inserted_at`` sorts as its message's latest version, so that message is
    excluded from both the cutoff calculation and the result.
    """
    inserted_at = col("inserted_at")

    def get_max_inserted_micros(df: DataFrame) -> int | None:
        return single_value(df.agg(unix_micros(F.max(inserted_at))))

    def get_cutoff(max_micros: int | None) -> Column:
        return timestamp_micros(lit(max_micros).cast("long") - to_micros(lookback))

    def filter_candidate_versions(max_micros: int | None) -> DataFrame:
        return messages.filter(
            (inserted_at >= get_cutoff(max_micros)) | inserted_at.isNull()
        )

    # The most recent message is almost always near the most recent row, so a full scan is only a fallback.
    max_micros = get_max_inserted_micros(
        latest_versions(
            filter_candidate_versions(get_max_inserted_micros(messages)),
            ["inserted_at"],
        )
    )
    if max_micros is None:
        max_micros = get_max_inserted_micros(latest_versions(messages, ["inserted_at"]))
    receipts = build_id_range_filter(
        messages.filter(inserted_at >= get_cutoff(max_micros)), "id"
    ).narrow(statuses, "message_id")
    history = message_history(
        filter_candidate_versions(max_micros), receipts, [*fields, "message_created_at"]
    )
    return history.filter(col("message_created_at") >= get_cutoff(max_micros))


def outbound_status_counts(history: DataFrame) -> DataFrame:
    """Count the outbound messages that reached each timed status."""
    counts = _filter_outbound(history).agg(
        *(count(f"{status}_at").alias(status) for status in TIMED_STATUSES)
    )
    return unpivot(
        counts, cast_to="long", field_name="status", value_name="message_count"
    )


def weekly_funnel(history: DataFrame) -> DataFrame:
    """Compute outbound status counts, delivery rate and read rate per week and message type."""
    return (
        _filter_outbound(history)
        .filter(col("message_created_at").isNotNull())
        .groupBy(week_start("message_created_at").alias("week"), "message_type")
        .agg(
            count("*").alias("message_count"),
            *(
                count(f"{status}_at").alias(f"{status}_count")
                for status in TIMED_STATUSES
            ),
        )
        .withColumns(
            {
                "delivery_rate": safe_divide("delivered_count", "sent_count"),
                "read_rate": safe_divide("read_count", "delivered_count"),
            }
        )
    )


def template_performance(history: DataFrame) -> DataFrame:
    """Compute each outbound template's reach, plus read metrics over its non-failed messages."""
    not_failed = col("failed_at").isNull()
    template_messages = materialize(
        _filter_outbound(history)
        .filter((col("message_type") == "template") & col("content").isNotNull())
        .select(
            "content",
            "masked_addressees",
            when(not_failed, col("read_at").isNotNull()).alias("was_read"),
            when(not_failed, col("seconds_to_read")).alias("seconds"),
        )
    )
    metrics = template_messages.groupBy("content").agg(
        count("*").alias("message_count"),
        count_distinct("masked_addressees").alias("recipients"),
        count_if(col("was_read").isNull()).alias("failed_count"),
        safe_divide(count_if("was_read"), count("was_read")).alias("read_fraction"),
    )
    return metrics.join(
        lower_median(template_messages, ["content"], "seconds", "median_seconds"),
        "content",
        "left",
    )


def status_transitions(statuses: DataFrame) -> DataFrame:
    """Compute the count and mean duration of each transition between consecutive statuses of a message."""
    order_by = ["timestamp", "id", "status"]
    receipts = statuses.select("message_uuid", *order_by).dropna(
        subset=["message_uuid", "status", "timestamp"]
    )
    transitions = in_order(receipts, ["message_uuid"], order_by).with_previous(
        "previous", struct("status", "timestamp")
    )
    return transitions.groupBy(
        col("previous.status").alias("from_status"), col("status").alias("to_status")
    ).agg(
        count("*").alias("transition_count"),
        (
            avg(micros_between("previous.timestamp", "timestamp")) / MICROS_PER_SECOND
        ).alias("mean_seconds"),
    )


def delivery_phases(statuses: DataFrame) -> DataFrame:
    """Compute each message's send-to-delivery and delivery-to-read whole seconds, and delivery's share of the total."""
    phases = receipt_times(statuses).select(
        "message_id",
        boundaries_between("second", "sent_at", "delivered_at").alias(
            "delivery_seconds"
        ),
        boundaries_between("second", "delivered_at", "read_at").alias(
            "reading_seconds"
        ),
    )
    total = safe_add(["delivery_seconds", "reading_seconds"])
    return phases.withColumns(
        {
            "total_seconds": total,
            "delivery_share": safe_divide("delivery_seconds", total),
        }
    )


def receipt_lag_buckets(
    statuses: DataFrame, min_lag: timedelta, max_lag: timedelta, buckets: int
) -> DataFrame:
    """Count receipts by status and equal-width bucket of ingestion lag (event time to insert time)."""
    bucket = width_bucket(
        micros_between("timestamp", "inserted_at"),
        to_micros(min_lag),
        to_micros(max_lag),
        buckets,
    )
    return statuses.groupBy("status", bucket.alias("bucket")).agg(
        count("*").alias("row_count")
    )


def _filter_outbound(history: DataFrame) -> DataFrame:
    return history.filter(col("direction") == "outbound")


def _filter_read_eligible(history: DataFrame) -> DataFrame:
    """Filter to outbound messages that did not fail and so could have been read."""
    return _filter_outbound(history).filter(col("failed_at").isNull())
