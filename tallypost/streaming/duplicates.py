"""Streaming alerts for duplicate messages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, sequence

from tallypost.plans.duplicates import (
    DUPLICATE_GAP,
    TIME_BUCKET_SIZE,
    find_duplicate_fingerprints,
    fingerprint_messages,
    time_bucket,
)
from tallypost.sources.incremental import (
    DEFAULT_IDS_PER_RANGE,
    IdRangePartitioning,
    IncrementalTable,
)
from tallypost.streaming.live import StreamingTable


class StreamingDuplicateAlerts(StreamingTable):
    """One alert per ``message_id`` and ``related_uuid`` that repeats an earlier message within ``DUPLICATE_GAP``.

    New rows can only shrink the gap between a row and its predecessor, so alerts are never retracted.
    A late-arriving row can turn an already processed row into a duplicate, so all rows are kept in state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        days_per_range: int = 7,
        ids_per_range: int = DEFAULT_IDS_PER_RANGE,
    ) -> None:
        super().__init__(path)
        self._seen = IncrementalTable(
            spark,
            f"{self.path}/seen",
            IdRangePartitioning("slot", timedelta(days_per_range) // TIME_BUCKET_SIZE),
        )
        self._alerts = IncrementalTable(
            spark,
            f"{self.path}/alerts",
            IdRangePartitioning("message_id", ids_per_range),
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return fingerprint_messages(messages).withColumn("slot", time_bucket())

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seen.append(batch_df, batch_id)
        if not self._alerts.has_applied(batch_id):
            duplicates = find_duplicate_fingerprints(self._around_last_batch()).select(
                "message_id", "related_uuid"
            )
            self._alerts.add_distinct(duplicates, batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _around_last_batch(self) -> DataFrame:
        """Return stored rows matching the last batch's fingerprints, in time buckets within ``DUPLICATE_GAP``."""
        buckets = explode(
            sequence(time_bucket(-DUPLICATE_GAP), time_bucket(DUPLICATE_GAP))
        ).alias("slot")
        return self._seen.stored_rows_of(
            self._seen.last_batch_rows().select("fingerprint", buckets)
        ).drop("slot")
