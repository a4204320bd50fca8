"""User, delivery, conversation and geospatial reports."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallypost.operators.periods import active_per_day
from tallypost.plans import audience, contacts, conversations, delivery, places
from tallypost.queries.common import (
    get_message_history,
    get_latest_messages,
    read_loaded_tables,
    resolve_run_time,
    period,
    table,
)


def weekly_user_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct senders, addressees and active users (inbound senders) per week."""
    return audience.weekly_users(
        get_latest_messages(spark, folder, *audience.AUDIENCE_FIELDS)
    )


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly cohort retention based on inbound messages."""
    return audience.weekly_retention(
        get_latest_messages(spark, folder, *audience.AUDIENCE_FIELDS)
    )


def date_spine_daily_volume(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Count message rows per day over a date spine, so days without traffic appear as zero."""
    messages = table(spark, folder, "messages")
    return audience.daily_volume(messages, *period(messages, start, end))


def active_subscriptions_daily(
    spark: SparkSession, folder: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Count active subscriptions per programme for each day in the date range."""
    subscriptions = table(spark, folder, "subscriptions")
    start, end = period(subscriptions, start, end, col("valid_from"))
    active_counts = active_per_day(
        subscriptions,
        "programme",
        "subscription_id",
        "valid_from",
        "valid_to",
        start,
        end,
    )
    return active_counts.withColumnRenamed("active", "active_subscriptions")


def read_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the read rate of outbound messages, excluding failed messages."""
    return delivery.read_fraction(get_message_history(spark, folder, "direction"))


def time_to_read_histogram(
    spark: SparkSession, folder: str, bins: int = 50
) -> DataFrame:
    """Build an equal-width histogram of time to read for outbound messages."""
    return delivery.time_to_read_histogram(
        get_message_history(spark, folder, "direction"), bins
    )


def time_to_read_curve(
    spark: SparkSession, folder: str, run_time: datetime | None = None, hours: int = 168
) -> DataFrame:
    """Estimate the cumulative outbound read rate by hour since sending, treating unread messages as right-censored."""
    return delivery.read_curve(
        get_message_history(spark, folder, "direction", "message_type"),
        resolve_run_time(run_time),
        hours,
    )


def outbound_status_last_week(spark: SparkSession, folder: str) -> DataFrame:
    """Count statuses reached by outbound messages inserted in the seven days up to the latest message."""
    recent_history = delivery.recent_history(
        *read_loaded_tables(spark, folder), timedelta(days=7), ["direction"]
    )
    return delivery.outbound_status_counts(recent_history)


def delivery_funnel_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delivery funnel (sent, delivered, read) per week and message type."""
    return delivery.weekly_funnel(
        get_message_history(
            spark, folder, "direction", "message_type", "message_created_at"
        )
    )


def template_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reach, read rate and median time to read for each outbound template."""
    history = get_message_history(
        spark, folder, "direction", "message_type", "content", "masked_addressees"
    )
    return delivery.template_performance(history)


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and mean duration of each status transition to help detect unusual delivery paths."""
    return delivery.status_transitions(table(spark, folder, "statuses"))


def reply_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Match each inbound message to the outbound message it most likely answers and compute the latency."""
    return conversations.reply_latency(table(spark, folder, "messages"))


def conversation_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize messages by contact and service number using a one-day inactivity gap."""
    return conversations.conversation_sessions(table(spark, folder, "messages"))


def unreachable_contacts(
    spark: SparkSession, folder: str, min_failures: int = 3
) -> DataFrame:
    """Find contacts with at least ``min_failures`` failures since last reached, for removal from sending lists."""
    return contacts.unreachable_contacts(
        get_message_history(spark, folder, *contacts.CONTACT_FIELDS), min_failures
    )


def subscription_coverage_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly template message counts and read rates for subscribers and non-subscribers."""
    history = get_message_history(spark, folder, *contacts.CONTACT_FIELDS)
    return contacts.subscription_coverage(
        history, table(spark, folder, "subscriptions")
    )


def campaign_link_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate link visits by campaign and message type."""
    return conversations.summarize_campaign_links(
        table(spark, folder, "link_visits"), table(spark, folder, "messages")
    )


def haversine_between_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the haversine distance between each contact's consecutive location shares, in miles and kilometres."""
    return places.distances_between_shares(table(spark, folder, "location_shares"))


def nearest_postal_area(spark: SparkSession, folder: str) -> DataFrame:
    """Find the postal area with the nearest centre for each location share."""
    return places.nearest_postal_area(
        table(spark, folder, "location_shares"), table(spark, folder, "postal_areas")
    )


def postal_area_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count location shares and distinct contacts within each postal area polygon."""
    return places.postal_area_reach(
        table(spark, folder, "location_shares"), table(spark, folder, "postal_areas")
    )


def postal_zone_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count location shares and contacts per postal zone. A point on a shared boundary is assigned to one zone."""
    return places.postal_area_reach(
        table(spark, folder, "grid_shares"), table(spark, folder, "postal_zones")
    )
