"""A chronological, sequentially numbered timeline of all message rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit

from tallypost.functions.times import to_utc_ntz
from tallypost.operators.ordered import in_order

# Placeholder that chat exports use for an image, video or voice note.
MEDIA_PLACEHOLDER = "<Media omitted>"
DETAIL_COLUMNS = ("direction", "message_type", "is_deleted")


def message_timeline(
    messages: DataFrame, details: Sequence[str] = DETAIL_COLUMNS
) -> DataFrame:
    """Return all rows with a coalesced body, numbered 1 to n in ``message_id`` by provider timestamp.

    ``details`` lists extra source columns to include. Ties are broken by the original id and then by
    the remaining output columns, so the numbering is deterministic.
    """
    output_cols = [
        col("uuid").alias("message_uuid"),
        col("masked_author").alias("sender"),
        coalesce("rendered_content", "content").alias("message"),
        *details,
    ]
    projected = messages.select("external_timestamp", "id", *output_cols)
    numbered = in_order(projected, [], projected.columns).with_row_number("message_id")
    sent_at = to_utc_ntz("external_timestamp").alias("message_timestamp")
    return numbered.select(
        "message_id", "message_uuid", sent_at, "sender", "message", *details
    )


def clean_messages(messages: DataFrame) -> DataFrame:
    """Return the timeline with each message's length and a flag for media placeholders."""
    has_media = col("message").rlike(rf"(?i)\Q{MEDIA_PLACEHOLDER}\E")
    return (
        message_timeline(messages, details=())
        .drop("message_uuid")
        .withColumns(
            {
                "message_length": length("message"),
                "has_media": coalesce(has_media, lit(False)),
            }
        )
    )
