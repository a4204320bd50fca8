"""Reports on conversations between a contact and a service number, and the resulting link visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lower,
    struct,
    trim,
    when,
)

from tallypost.functions.text import empty_to_null
from tallypost.functions.times import to_micros, micros_between
from tallypost.functions.urls import url_parameter
from tallypost.operators.ordered import in_order
from tallypost.operators.sessions import Measure, sessionize
from tallypost.operators.skew import find_hot_keys, salted_join
from tallypost.plans.history import (
    select_message_fields,
    latest_messages,
    latest_versions,
)

# Maximum gap for a message to count as a reply or as part of the same session.
CONVERSATION_GAP = timedelta(hours=24)
# Keywords for opting out of and back into automated messages. Matched case-insensitively against the whole message.
OPT_OUT_WORDS = ("stop", "unsubscribe")
OPT_IN_WORDS = ("start", "subscribe")

_CONVERSATION_FIELDS = (
    "direction",
    "masked_addressees",
    "masked_sender",
    "message_created_at",
)
_PARTICIPANT_KEYS = ("contact", "service")


def reply_latency(
    messages: DataFrame, max_wait: timedelta = CONVERSATION_GAP
) -> DataFrame:
    """Match each inbound message to the preceding outbound one between the same participants, within ``max_wait``.

    Both directions are sorted together per participant pair, which avoids joining a message to all its candidates.
    """
    turns = _conversation_turns(latest_messages(messages, _CONVERSATION_FIELDS)).filter(
        col("id").isNotNull()
    )
    is_inbound = col("is_inbound")
    can_be_answered = (
        ~is_inbound & col("contact").isNotNull() & col("service").isNotNull()
    )
    # Inbound messages sort first on timestamp ties, because a reply must be strictly later.
    order = ["at", ~is_inbound, "id"]
    ordered_turns = in_order(
        turns, _PARTICIPANT_KEYS, order, upstream=_select_participants(messages)
    )
    wait_micros = micros_between("prompt.at", "at")
    within_max_wait = wait_micros <= to_micros(max_wait)
    return (
        ordered_turns.with_last_seen(
            "prompt", when(can_be_answered, struct("id", "at"))
        )
        .filter(is_inbound)
        .select(
            col("id").alias("inbound_id"),
            when(within_max_wait, col("prompt.id")).alias("outbound_id"),
            when(within_max_wait, wait_micros).alias("wait_micros"),
        )
    )


def conversation_sessions(
    messages: DataFrame, max_gap: timedelta = CONVERSATION_GAP
) -> DataFrame:
    """Return one row per session between two participants. A gap longer than ``max_gap`` starts a new session."""
    turns = _conversation_turns(latest_messages(messages, _CONVERSATION_FIELDS)).dropna(
        subset=list(_PARTICIPANT_KEYS)
    )
    measures = {
        "message_count": Measure(count("*"), F.sum),
        "inbound_count": Measure(count_if("is_inbound"), F.sum),
    }
    sessions = sessionize(turns, _PARTICIPANT_KEYS, "at", max_gap, measures)
    return sessions.withColumnsRenamed(
        {"first_at": "started_at", "last_at": "ended_at"}
    )


def find_opt_out_violations(messages: DataFrame) -> DataFrame:
    """Find template messages sent to a contact who was opted out of that service number at the time.

    Only templates count as violations, since a contact who has opted out may still receive replies.
    """
    keyword = lower(trim("content"))
    is_opt_out = (
        when(keyword.isin(*OPT_OUT_WORDS), True)
        .when(keyword.isin(*OPT_IN_WORDS), False)
        .alias("wants_out")
    )
    is_inbound = col("is_inbound")
    is_relevant = when(is_inbound, col("wants_out").isNotNull()).otherwise(
        col("message_type") == "template"
    )
    latest = latest_messages(
        messages, [*_CONVERSATION_FIELDS, "message_type", "content"]
    )
    turns = (
        _conversation_turns(latest, is_opt_out, col("message_type"))
        .dropna(subset=[*_PARTICIPANT_KEYS, "id"])
        .filter(is_relevant)
    )
    # Templates sort first on timestamp ties, because the sender could not have seen the consent change yet.
    ordered_turns = in_order(
        turns,
        _PARTICIPANT_KEYS,
        ["at", is_inbound, "id"],
        upstream=_select_participants(messages),
    )
    return (
        ordered_turns.with_last_seen(
            "wish", when(is_inbound, struct("wants_out", "id", "at"))
        )
        .filter(~is_inbound & col("wish.wants_out"))
        .select(
            col("id").alias("message_id"),
            *_PARTICIPANT_KEYS,
            col("at").alias("inserted_at"),
            col("wish.id").alias("opt_out_id"),
            col("wish.at").alias("opted_out_at"),
        )
    )


def summarize_campaign_links(link_visits: DataFrame, messages: DataFrame) -> DataFrame:
    """Count visits, visitors and messages by link campaign and the type of message containing the link."""
    campaign = url_parameter("url", "utm_campaign").alias("campaign")
    # Visits logged more than once are exact duplicates.
    visits = link_visits.select(
        "visit_id", "message_id", "masked_contact", campaign
    ).distinct()
    message_types = latest_versions(messages, ["message_type"]).withColumnRenamed(
        "id", "message_id"
    )
    return (
        salted_join(
            visits,
            message_types,
            ["message_id"],
            hot=find_hot_keys(link_visits, ["message_id"]),
        )
        .groupBy("campaign", "message_type")
        .agg(
            count("*").alias("visits"),
            count_distinct("masked_contact").alias("visitors"),
            count_distinct("message_id").alias("linked_messages"),
        )
    )


def _select_participants(messages: DataFrame) -> DataFrame:
    """Select the two participants of every message version. This requires only a scan."""
    return _conversation_turns(select_message_fields(messages)).select(
        *_PARTICIPANT_KEYS
    )


def _conversation_turns(history: DataFrame, *extra_columns: Column) -> DataFrame:
    """Key timestamped messages by contact and service instead of sender and addressee. Empty addresses become null."""
    is_inbound = col("direction") == "inbound"
    sender = empty_to_null("masked_sender")
    addressee = empty_to_null("masked_addressees")
    is_turn = (
        col("direction").isin("inbound", "outbound")
        & col("message_created_at").isNotNull()
    )
    return history.filter(is_turn).select(
        when(is_inbound, sender).otherwise(addressee).alias("contact"),
        when(is_inbound, addressee).otherwise(sender).alias("service"),
        col("message_created_at").alias("at"),
        is_inbound.alias("is_inbound"),
        col("original_id").alias("id"),
        *extra_columns,
    )
