"""Row count reconciliation between the source tables and the message history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from tallypost.functions.keys import row_digest
from tallypost.functions.times import utc_date
from tallypost.operators.skew import find_hot_keys, salted_join
from tallypost.operators.union import union_aligned
from tallypost.plans.history import latest_versions
from tallypost.sources.schemas import KNOWN_STATUSES, MESSAGES, TIMESTAMP


def reconcile_row_counts(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return ``row_count`` by ``source``, UTC insert ``day`` and outcome (``fate``). Each row has exactly one outcome.

    A message row is ``kept``, a ``repeat`` (exact duplicate of the kept row), or otherwise ``superseded``
    (``no_id`` if its id is null). A receipt is ``used``, or excluded for the first matching reason:
    ``no_status``, ``no_message``, ``unknown_status``, ``no_time``, or ``superseded`` by a later receipt.
    """
    sources = {
        "messages": _classify_message_rows(messages),
        "statuses": _classify_receipt_rows(messages, statuses),
    }
    outcomes = union_aligned(sources, source_column="source").filter("rows > 0")
    return outcomes.groupBy("source", "day", "fate").agg(
        F.sum("rows").alias("row_count")
    )


def _classify_message_rows(messages: DataFrame) -> DataFrame:
    """Classify message rows by outcome, comparing row hashes to avoid shuffling message bodies."""
    values = (
        unix_micros(name) if column_type is TIMESTAMP else col(name)
        for name, column_type in MESSAGES.columns.items()
    )
    versions = messages.withColumn(
        "version", row_digest([value.cast("string") for value in values])
    )
    latest = latest_versions(versions, ["version"]).select(
        "version", lit(1).alias("kept")
    )
    counts = (
        versions.groupBy("version", "id", _day())
        .count()
        .join(latest, "version", "left")
        .fillna({"kept": 0})
    )
    drop_reason = (
        when(col("kept") == 1, "repeat")
        .when(col("id").isNull(), "no_id")
        .otherwise("superseded")
    )
    outcome_counts = [
        (lit("kept"), col("kept").cast("long")),
        (drop_reason, col("count") - col("kept")),
    ]
    return counts.select(
        "day",
        inline(
            array(
                *(
                    struct(outcome.alias("fate"), n.alias("rows"))
                    for outcome, n in outcome_counts
                )
            )
        ),
    )


def _classify_receipt_rows(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    status = col("status")
    timestamp = col("timestamp")
    message_ids = messages.select(
        col("id").alias("message_id"), lit(True).alias("has_message")
    )
    last_time_entries = (
        expr
        for name in KNOWN_STATUSES
        for expr in (lit(name), F.max(when(status == name, timestamp)))
    )
    per_message = (
        statuses.select("message_id", status, timestamp)
        .unionByName(message_ids, allowMissingColumns=True)
        .groupBy("message_id")
        .agg(
            F.max("has_message").alias("has_message"),
            create_map(*last_time_entries).alias("last_times"),
        )
    )
    outcome = (
        when(status.isNull(), "no_status")
        .when(col("has_message").isNull(), "no_message")
        .when(~status.isin(*KNOWN_STATUSES), "unknown_status")
        .when(status == "deleted", "used")
        .when(timestamp.isNull(), "no_time")
        .when(timestamp < col("last_times")[status], "superseded")
        .otherwise("used")
    )
    receipts = statuses.select("message_id", status, timestamp, _day())
    joined = salted_join(
        receipts,
        per_message,
        ["message_id"],
        hot=find_hot_keys(statuses, ["message_id"]),
    )
    return joined.select(
        "day", outcome.alias("fate"), lit(1).cast("long").alias("rows")
    )


def _day() -> Column:
    return utc_date("inserted_at").alias("day")
