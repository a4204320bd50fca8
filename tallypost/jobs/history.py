"""Incrementally maintained message history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallypost.plans.history import (
    fold_updates,
    history_from_aggregates,
    history_updates,
)
from tallypost.sources.incremental import (
    DEFAULT_IDS_PER_RANGE,
    AggregateTable,
    IdRangePartitioning,
)


class StoredHistory:
    """History table that accepts out-of-order messages and receipts and always matches a full rebuild.

    Each batch writes one row per affected id. Early receipts are retained until their message arrives.
    """

    def __init__(
        self, spark: SparkSession, path: str, ids_per_range: int = DEFAULT_IDS_PER_RANGE
    ) -> None:
        self.table = AggregateTable(
            spark, path, IdRangePartitioning("id", ids_per_range), fold_updates
        )

    def merge(self, messages: DataFrame, statuses: DataFrame) -> None:
        """Merge a batch of messages and statuses. Merging the same rows again is idempotent."""
        self.merge_updates(
            history_updates(messages, statuses), self.table.last_batch + 1
        )

    def merge_updates(self, updates: DataFrame, batch_id: int) -> None:
        """Merge the output of :func:`tallypost.plans.history.history_updates` as batch ``batch_id``."""
        self.table.merge(updates, batch_id)

    def read(self) -> DataFrame:
        return history_from_aggregates(self.table.read())
