"""Message history and open issues, maintained from message and receipt streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallypost.jobs.history import StoredHistory
from tallypost.plans.audit import find_open_issues
from tallypost.plans.history import history_from_aggregates, history_updates
from tallypost.sources.incremental import (
    DEFAULT_IDS_PER_RANGE,
    DerivedTable,
    IdRangePartitioning,
)
from tallypost.streaming.live import StreamingTable


class StreamingMessageHistory(StreamingTable):
    """Message history, updated incrementally by each micro-batch."""

    def __init__(
        self, spark: SparkSession, path: str, ids_per_range: int = DEFAULT_IDS_PER_RANGE
    ) -> None:
        super().__init__(path)
        self.history = StoredHistory(spark, f"{self.path}/history", ids_per_range)

    def prepare(self, messages: DataFrame, statuses: DataFrame) -> DataFrame:
        return history_updates(messages, statuses)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.merge_updates(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.history.read()


class StreamingMessageIssues(StreamingMessageHistory):
    """Open message ordering and routing issues. Issues resolved by later rows are removed."""

    def __init__(
        self, spark: SparkSession, path: str, ids_per_range: int = DEFAULT_IDS_PER_RANGE
    ) -> None:
        super().__init__(spark, path, ids_per_range)
        self._issues = DerivedTable(
            spark,
            f"{self.path}/issues",
            IdRangePartitioning("original_id", ids_per_range),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        self._issues.follow(
            self.history.table,
            lambda aggregates: find_open_issues(history_from_aggregates(aggregates)),
        )

    def read(self) -> DataFrame:
        return self._issues.read()
