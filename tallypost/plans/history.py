"""The message history: the latest version of each message, with the times of its receipts."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    lit,
    unix_micros,
    when,
    xxhash64,
)

from tallypost.functions.keys import sort_key
from tallypost.functions.times import boundaries_between
from tallypost.operators.dedupe import keep_first
from tallypost.operators.ordered import descending
from tallypost.operators.spans import semi_join
from tallypost.scratch import materialize
from tallypost.sources.schemas import KNOWN_STATUSES, MESSAGES

# The statuses whose time the history keeps, each in a column <status>_at.
TIMED_STATUSES = ("sent", "delivered", "read", "failed")
# What the history tells about a message itself, and the loaded column that each comes from.
MESSAGE_FIELDS = {
    "uuid": "uuid",
    "original_id": "id",
    "content": "content",
    "rendered_content": "rendered_content",
    "message_type": "message_type",
    "direction": "direction",
    "masked_addressees": "masked_addressees",
    "masked_sender": "masked_from_addr",
    "message_created_at": "inserted_at",
}

_STORAGE_TIMES = ("inserted_at", "updated_at")
_BODIES = ("content", "rendered_content")
# The latest version of a message is the greatest by these columns, where null is greatest.
VERSION_ORDER = (
    *_STORAGE_TIMES,
    *(name for name in MESSAGES.columns if name not in ("id", *_STORAGE_TIMES)),
)


def latest_versions(messages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``id`` and the given loaded columns of each message's latest version. Null ids form one message.

    Columns that come after the last wanted one in :data:`VERSION_ORDER` cannot change the outcome,
    so they are not read. Nor are unwanted bodies, except for the few ids whose newest versions tie
    in time and differ in what is wanted. Finding those runs a job. ``columns`` may also name ones
    that are worked out from the loaded columns.
    """
    wanted = [name for name in columns if name != "id"]
    places = (
        VERSION_ORDER.index(name) if name in VERSION_ORDER else len(VERSION_ORDER)
        for name in wanted
    )
    order = VERSION_ORDER[: max(places, default=0) + 1]

    def latest(rows: DataFrame, by: Sequence[str]) -> DataFrame:
        needed = rows.select("id", *dict.fromkeys([*by, *wanted]))
        return keep_first(needed, ["id"], descending(*by)).select("id", *wanted)

    if all(body in wanted or body not in order for body in _BODIES):
        return latest(messages, order)
    contested = materialize(_find_conflicting_ids(messages, wanted))
    if contested.isEmpty():
        return latest(messages, _STORAGE_TIMES)
    # The winners come without their times, and null is greatest, so they also win among all versions.
    winners = latest(semi_join(messages, contested), order)
    versions = messages.select("id", *wanted, sort_key(_STORAGE_TIMES).alias("_stored"))
    return latest(versions.unionByName(winners, allowMissingColumns=True), ["_stored"])


def latest_messages(
    messages: DataFrame, fields: Sequence[str] = tuple(MESSAGE_FIELDS)
) -> DataFrame:
    """The part of the history that needs no receipts: ``original_id`` and the given message fields."""
    return select_message_fields(
        latest_versions(messages, [MESSAGE_FIELDS[field] for field in fields])
    )


def select_message_fields(messages: DataFrame) -> DataFrame:
    """Those loaded columns that the history keeps, under its names."""
    present = messages.columns
    return messages.select(
        *(
            col(name).alias(field)
            for field, name in MESSAGE_FIELDS.items()
            if name in present
        )
    )


def receipt_times(statuses: DataFrame) -> DataFrame:
    """Per ``message_id``, the last time of each timed status, and whether it was reported deleted."""
    latest = [F.max(fact).alias(name) for name, fact in _receipt_columns().items()]
    return (
        statuses.filter(col("message_id").isNotNull())
        .groupBy("message_id")
        .agg(*latest)
    )


def message_history(
    messages: DataFrame,
    statuses: DataFrame,
    fields: Sequence[str] = tuple(MESSAGE_FIELDS),
) -> DataFrame:
    """One row per message with its receipt times. Name fewer ``fields`` to read and shuffle less.

    Both sides shrink to a row per id before their one shuffle, which the join then reuses.
    """
    latest = latest_messages(messages, fields)
    times = receipt_times(statuses)
    return _select_history_columns(
        latest.join(times, col("original_id") == col("message_id"), "left"),
        latest.columns,
    )


def history_updates(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Message versions and receipts as one kind of row, keyed by ``id``. Works on streams too."""
    versions = messages.select("id", lit(True).alias("has_message"), *VERSION_ORDER)
    receipts = statuses.filter(
        col("message_id").isNotNull() & col("status").isin(*KNOWN_STATUSES)
    ).select(
        col("message_id").alias("id"),
        *(fact.alias(name) for name, fact in _receipt_columns().items()),
    )
    return versions.unionByName(receipts, allowMissingColumns=True)


def fold_updates(updates: DataFrame) -> DataFrame:
    """One update per id that stands for all of its updates.

    Every part of it is a maximum, so neither order, repeats nor folding in stages changes the result.
    """
    facts = list(_receipt_columns())
    latest = F.max(when(col("has_message"), sort_key(VERSION_ORDER)))
    folded = updates.groupBy("id").agg(
        latest.alias("latest"), *(F.max(name).alias(name) for name in facts)
    )
    has_message = col("latest").isNotNull().alias("has_message")
    return folded.select(
        "id", has_message, *(f"latest.{name}" for name in VERSION_ORDER), *facts
    )


def history_from_aggregates(folded: DataFrame) -> DataFrame:
    """The history that folded updates amount to. Receipts that still wait for their message do not show."""
    fields = {field: col(name) for field, name in MESSAGE_FIELDS.items()}
    return _select_history_columns(
        folded.filter("has_message").withColumns(fields), list(fields)
    )


def _find_conflicting_ids(messages: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """The ids whose versions with the newest storage times do not all have the same ``wanted`` values."""
    times = [coalesce(unix_micros(name), lit(sys.maxsize)) for name in _STORAGE_TIMES]
    values = xxhash64(sort_key(wanted))
    greatest, least_negated = (
        F.max(array(*times, tie))[len(times)] for tie in (values, bitwise_not(values))
    )
    differ = greatest != bitwise_not(least_negated)
    return (
        messages.groupBy("id").agg(differ.alias("differ")).filter("differ").select("id")
    )


def _receipt_columns() -> dict[str, Column]:
    status = col("status")
    times = {
        f"{name}_at": when(status == name, col("timestamp")) for name in TIMED_STATUSES
    }
    return {**times, "has_delete_log": when(status == "deleted", 1)}


def _select_history_columns(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    return rows.select(
        *fields,
        *(f"{status}_at" for status in TIMED_STATUSES),
        boundaries_between("second", "sent_at", "read_at")
        .cast("double")
        .alias("seconds_to_read"),
        coalesce("has_delete_log", lit(0)).alias("has_delete_log"),
    )
