"""Duplicate message detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lit,
    sequence,
    unix_micros,
)

from tallypost.functions.keys import row_digest, sort_key
from tallypost.functions.numbers import floor_divide
from tallypost.functions.text import empty_to_null
from tallypost.functions.times import to_micros, micros_between, format_seconds
from tallypost.operators.components import find_connected_components
from tallypost.operators.ordered import in_order
from tallypost.operators.sessions import Measure, sessionize

# Rows are duplicates if they match on these columns and were inserted less than DUPLICATE_GAP apart.
DUPLICATE_KEY_COLUMNS = ("masked_from_addr", "content", "direction")
DUPLICATE_GAP = timedelta(seconds=10)
TIME_BUCKET_SIZE = timedelta(minutes=10)


def time_bucket(offset: timedelta = timedelta()) -> Column:
    """Return the index of the ten-minute bucket that contains ``inserted_at`` plus ``offset``."""
    return floor_divide(
        unix_micros("inserted_at") + to_micros(offset), to_micros(TIME_BUCKET_SIZE)
    )


def fingerprint_messages(messages: DataFrame) -> DataFrame:
    """Select only the columns needed for duplicate detection, replacing the key columns with a hash."""
    fingerprint = row_digest([col(name) for name in DUPLICATE_KEY_COLUMNS]).alias(
        "fingerprint"
    )
    return _filter_comparable(messages).select(fingerprint, "inserted_at", "id", "uuid")


def find_duplicate_fingerprints(
    fingerprints: DataFrame, upstream: DataFrame | None = None
) -> DataFrame:
    """Find duplicates in :func:`fingerprint_messages` output, with the gap to the previous matching row.

    Rows are sorted within short time buckets to avoid skew from content that is sent for months. Rows at
    the very end of a bucket are also replicated to the next one. See :func:`in_order` for ``upstream``.
    """
    bucketed = fingerprints.withColumn(
        "slot", explode(sequence(time_bucket(), time_bucket(DUPLICATE_GAP)))
    )
    ordered = in_order(
        bucketed, ["fingerprint", "slot"], ["inserted_at", "id", "uuid"], upstream
    )
    lagged = ordered.with_previous("previous_at", "inserted_at").filter(
        col("slot") == time_bucket()
    )
    return lagged.select(
        col("id").alias("message_id"),
        col("uuid").alias("related_uuid"),
        "inserted_at",
        micros_between("previous_at", "inserted_at").alias("gap_micros"),
    ).filter(col("gap_micros") < to_micros(DUPLICATE_GAP))


def find_duplicate_messages(messages: DataFrame) -> DataFrame:
    """Find rows inserted less than ten seconds after a matching row, including message versions and exact copies."""
    details = concat(
        lit("Identical message found within "),
        format_seconds("gap_micros"),
        lit(" seconds"),
    )
    senders = messages.filter(col("inserted_at").isNotNull()).select(
        "masked_from_addr", time_bucket().alias("slot")
    )
    return find_duplicate_fingerprints(
        fingerprint_messages(messages), upstream=senders
    ).withColumn("issue_details", details)


def duplicate_bursts(messages: DataFrame) -> DataFrame:
    """Sessionize duplicates into bursts, each with its ``row_count`` and its first row's id as ``keep_id``."""
    measures = {
        "row_count": Measure(count("*"), F.sum),
        "first_row": Measure(F.min(sort_key(["inserted_at", "id"])), F.min),
    }
    max_gap = DUPLICATE_GAP - timedelta.resolution
    bursts = sessionize(
        _filter_comparable(messages),
        DUPLICATE_KEY_COLUMNS,
        "inserted_at",
        max_gap,
        measures,
        having="row_count > 1",
    )
    return bursts.withColumn("keep_id", col("first_row.id")).drop("first_row")


def identity_clusters(messages: DataFrame) -> DataFrame:
    """Cluster the ids that refer to the same message, linked transitively by shared UUIDs or provider ids."""
    link_cols = ("uuid", "external_id")
    return find_connected_components(
        messages.select("id", *(empty_to_null(name).alias(name) for name in link_cols)),
        "id",
        link_cols,
    )


def _filter_comparable(messages: DataFrame) -> DataFrame:
    return messages.filter(col("content").isNotNull() & col("inserted_at").isNotNull())
