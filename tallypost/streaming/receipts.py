"""Streaming delivery monitoring: hourly receipt counts and alerts for undelivered messages."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallypost.functions.times import (
    add_interval,
    to_micros,
    instant,
    truncate_timestamp,
)
from tallypost.sources.incremental import (
    DEFAULT_IDS_PER_RANGE,
    DerivedTable,
    AggregateTable,
    IdRangePartitioning,
    IncrementalTable,
    TimeRangePartitioning,
)
from tallypost.streaming.live import StreamingTable

# An outbound message should reach a terminal status within DELIVERY_TIMEOUT of being inserted.
TERMINAL_STATUSES = ("delivered", "read", "failed")
DELIVERY_TIMEOUT = timedelta(hours=24)


class StreamingHourlyCounts(StreamingTable):
    """Receipt counts by UTC hour and status. Receipts are deduplicated no matter how late they arrive."""

    def __init__(self, spark: SparkSession, path: str, days_per_range: int = 7) -> None:
        super().__init__(path)
        self._receipts = IncrementalTable(
            spark,
            f"{self.path}/receipts",
            TimeRangePartitioning("timestamp", days_per_range),
        )
        self._counts = AggregateTable(
            spark,
            f"{self.path}/counts",
            TimeRangePartitioning("hour_start", days_per_range),
            _sum_hourly_counts,
        )

    def prepare(self, statuses: DataFrame) -> DataFrame:
        return statuses.select("message_id", "status", "timestamp").dropna(
            subset=["status", "timestamp"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._receipts.add_distinct(batch_df, batch_id)
        hour_start = truncate_timestamp("hour", "timestamp").alias("hour_start")
        receipt_count = lit(1).alias("receipt_count")
        self._counts.merge(
            self._receipts.last_batch_rows().select(
                hour_start, "status", receipt_count
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._counts.read()


class StreamingUndeliveredAlerts(StreamingTable):
    """Alerts for outbound messages that have not reached a terminal status by their ``deadline``.

    Alerts with a future deadline are stored too, so they can become overdue without new input.
    A terminal receipt timestamped at or before the deadline retracts the alert, however late it arrives.
    """

    def __init__(
        self, spark: SparkSession, path: str, ids_per_range: int = DEFAULT_IDS_PER_RANGE
    ) -> None:
        super().__init__(path)
        partitioning = IdRangePartitioning("message_id", ids_per_range)
        self._times = AggregateTable(
            spark, f"{self.path}/times", partitioning, _get_earliest_times
        )
        self._alerts = DerivedTable(spark, f"{self.path}/alerts", partitioning)

    def prepare(self, messages: DataFrame, statuses: DataFrame) -> DataFrame:
        deadline = add_interval(
            "microsecond", to_micros(DELIVERY_TIMEOUT), "inserted_at"
        )
        outbound = messages.filter(col("direction") == "outbound")
        terminal_receipts = statuses.filter(col("status").isin(*TERMINAL_STATUSES))
        deadlines = outbound.select(
            col("id").alias("message_id"), deadline.alias("deadline")
        ).dropna()
        terminal_times = terminal_receipts.select(
            "message_id", col("timestamp").alias("settled_at")
        ).dropna()
        return deadlines.unionByName(terminal_times, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._times.merge(batch_df, batch_id)
        self._alerts.follow(self._times, _filter_undelivered)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def overdue(self, now: datetime) -> DataFrame:
        """Return the alerts whose deadline is at or before ``now``."""
        return self.read().filter(col("deadline") <= instant(now))


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", "status").agg(
        F.sum("receipt_count").alias("receipt_count")
    )


def _get_earliest_times(times: DataFrame) -> DataFrame:
    return times.groupBy("message_id").agg(
        F.min("deadline").alias("deadline"), F.min("settled_at").alias("settled_at")
    )


def _filter_undelivered(times: DataFrame) -> DataFrame:
    is_pending_or_late = col("settled_at").isNull() | (
        col("settled_at") > col("deadline")
    )
    return times.filter(col("deadline").isNotNull() & is_pending_or_late).select(
        "message_id", "deadline"
    )
