"""Staging views that expose the source tables with analyst-facing column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallypost.operators.ordered import in_order
from tallypost.operators.skew import HotKeys
from tallypost.sources.schemas import STATUSES

# The ordered output columns of each staging view, and the source column for each renamed one.
MESSAGE_COLUMNS = (
    "message_id",
    "message_uuid",
    "message_type",
    "masked_addressees",
    "masked_author",
    "masked_sender",
    "direction",
    "source_type",
    "external_id",
    "external_timestamp",
    "is_deleted",
    "last_status",
    "last_status_timestamp",
    "content",
    "author_type",
    "rendered_content",
    "inserted_at",
    "updated_at",
)
MESSAGE_SOURCE_COLUMNS = {
    "message_id": "id",
    "message_uuid": "uuid",
    "masked_sender": "masked_from_addr",
}
STATUS_COLUMNS = (
    "status_id",
    "status_uuid",
    "message_uuid",
    "message_id",
    "number_id",
    "status",
    "updated_at",
    "status_timestamp",
    "status_inserted_at",
    "status_sequence",
)
STATUS_SOURCE_COLUMNS = {
    f"status_{name}": name for name in ("id", "uuid", "timestamp", "inserted_at")
}

# Receipts are numbered by timestamp. The other columns are tiebreakers that keep the numbering deterministic.
RECEIPT_ORDER = (
    "timestamp",
    "id",
    "status",
    "uuid",
    "message_id",
    "number_id",
    "inserted_at",
    "updated_at",
)


def stage_messages(messages: DataFrame) -> DataFrame:
    """Select and rename the message columns for staging, leaving all rows and values unchanged."""
    return messages.select(
        *(
            col(MESSAGE_SOURCE_COLUMNS.get(name, name)).alias(name)
            for name in MESSAGE_COLUMNS
        )
    )


def stage_statuses(statuses: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Stage receipts with a non-null status, adding a ``status_sequence`` row number per message UUID.

    Pass ``hot_keys``, the skewed message UUIDs recorded at load time, to skip hot key detection.
    """
    receipts = statuses.filter(col("status").isNotNull())
    numbered = in_order(
        receipts, [STATUSES.message_key], RECEIPT_ORDER, hot=hot_keys
    ).with_row_number("status_sequence")
    return numbered.select(
        *(
            col(STATUS_SOURCE_COLUMNS.get(name, name)).alias(name)
            for name in STATUS_COLUMNS
        )
    )
