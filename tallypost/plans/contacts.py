"""Contact reports: unreachable contacts and subscription coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, md5, trunc, when

from tallypost.functions.text import is_blank
from tallypost.functions.times import utc_date
from tallypost.operators.periods import mark_covered
from tallypost.operators.skew import salted_join
from tallypost.scratch import materialize

# History message fields required by these reports.
CONTACT_FIELDS = (
    "direction",
    "message_type",
    "masked_addressees",
    "message_created_at",
)


def unreachable_contacts(history: DataFrame, min_failures: int) -> DataFrame:
    """Find contacts with at least ``min_failures`` failed messages since their last successful delivery.

    A delivered or read receipt counts as a success, even after a failure. Messages with no delivered,
    read or failed receipt are ignored. All timestamps refer to when the messages were stored.
    """
    is_delivered = coalesce("delivered_at", "read_at").isNotNull()
    outcomes = _outbound_with_contact(history).filter(
        is_delivered | col("failed_at").isNotNull()
    )
    attempts = materialize(
        outcomes.select(
            "contact",
            col("message_created_at").alias("at"),
            is_delivered.alias("arrived"),
        )
    )
    last_deliveries = (
        attempts.filter("arrived")
        .groupBy("contact")
        .agg(F.max("at").alias("last_reached_at"))
    )
    return (
        salted_join(attempts.filter("NOT arrived"), last_deliveries, ["contact"])
        .filter("last_reached_at IS NULL OR at > last_reached_at")
        .groupBy("contact", "last_reached_at")
        .agg(F.min("at").alias("failing_since"), count("*").alias("failures"))
        .filter(col("failures") >= min_failures)
    )


def subscription_coverage(history: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count template messages sent and read per week, by whether the contact was ``subscribed`` on the send date."""
    daily = (
        _outbound_with_contact(history)
        .filter(col("message_type") == "template")
        .groupBy("contact", utc_date("message_created_at").alias("day"))
        .agg(count("*").alias("message_count"), count("read_at").alias("read_count"))
    )
    periods = subscriptions.withColumnRenamed("masked_contact", "contact")
    return (
        mark_covered(
            daily,
            periods,
            "contact",
            "day",
            "valid_from",
            "valid_to",
            name="subscribed",
        )
        .groupBy(trunc("day", "week").alias("week"), "subscribed")
        .agg(
            F.sum("message_count").alias("message_count"),
            F.sum("read_count").alias("read_count"),
        )
        .withColumn("read_fraction", col("read_count") / col("message_count"))
    )


def _outbound_with_contact(history: DataFrame) -> DataFrame:
    """Return outbound messages that have a creation time and a non-blank ``contact``."""
    outbound = history.filter(
        (col("direction") == "outbound") & col("message_created_at").isNotNull()
    )
    return outbound.withColumnRenamed("masked_addressees", "contact").filter(
        ~is_blank("contact")
    )


def contact_messages(history: DataFrame) -> DataFrame:
    """Return messages to or from a non-empty contact address, with the ``contact_key`` and delivery status flags."""
    is_inbound, is_outbound = (
        col("direction") == direction for direction in ("inbound", "outbound")
    )
    contact = when(is_outbound, col("masked_addressees")).when(
        is_inbound, col("masked_sender")
    )
    return history.filter(contact != "").select(
        md5(contact).alias("contact_key"),
        contact.alias("masked_contact"),
        "original_id",
        "message_created_at",
        is_inbound.alias("is_inbound"),
        (is_outbound & col("read_at").isNotNull()).alias("was_read"),
        (is_outbound & col("failed_at").isNotNull()).alias("has_failed"),
    )


def summarize_contacts(messages: DataFrame) -> DataFrame:
    """Aggregate :func:`contact_messages` per contact into message counts, first message time and last inbound time."""
    return messages.groupBy("contact_key", "masked_contact").agg(
        count_if("is_inbound").alias("inbound_messages"),
        count_if(~col("is_inbound")).alias("outbound_messages"),
        count_if("was_read").alias("read_messages"),
        count_if("has_failed").alias("failed_messages"),
        F.min("message_created_at").alias("first_message_at"),
        F.max(when(col("is_inbound"), col("message_created_at"))).alias(
            "last_inbound_at"
        ),
    )
