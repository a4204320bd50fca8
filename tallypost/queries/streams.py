"""Streaming queries. Each call processes all available input and returns the resulting table.

Rerunning with the same ``output`` resumes from the checkpoint and reads only new files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallypost.jobs.warehouse import Warehouse
from tallypost.queries.common import resolve_run_time, table
from tallypost.sources.registry import SourceRegistry
from tallypost.sources.schemas import STATUSES
from tallypost.streaming.duplicates import StreamingDuplicateAlerts
from tallypost.streaming.exports import StreamingExportArchive
from tallypost.streaming.history import StreamingMessageHistory, StreamingMessageIssues
from tallypost.streaming.receipts import (
    StreamingHourlyCounts,
    StreamingUndeliveredAlerts,
)


def stream_load_statuses(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Land new or changed receipt exports and load each file once, quarantining invalid rows."""
    warehouse = Warehouse.at(spark, output)
    exports = table(spark, folder, STATUSES.source)
    warehouse.landing.land_changed(STATUSES, exports)
    streaming_table = StreamingExportArchive(
        spark, warehouse.path("live_statuses"), STATUSES, warehouse.landing
    )
    return streaming_table.catch_up(warehouse.landing.read_stream(STATUSES))


def stream_message_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the message history from the message and status streams."""
    streaming_table = StreamingMessageHistory(
        spark, Warehouse.at(spark, output).path("live_history")
    )
    return streaming_table.catch_up(
        *_read_streams(spark, folder, "messages", "statuses")
    )


def stream_open_issues(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the currently open ordering and routing issues."""
    streaming_table = StreamingMessageIssues(
        spark, Warehouse.at(spark, output).path("live_issues")
    )
    return streaming_table.catch_up(
        *_read_streams(spark, folder, "messages", "statuses")
    )


def stream_duplicate_alerts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return one alert for each message that duplicates an earlier one within ten seconds."""
    streaming_table = StreamingDuplicateAlerts(
        spark, Warehouse.at(spark, output).path("live_duplicates")
    )
    return streaming_table.catch_up(*_read_streams(spark, folder, "messages"))


def stream_hourly_status_counts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Count distinct receipts per hour and status."""
    streaming_table = StreamingHourlyCounts(
        spark, Warehouse.at(spark, output).path("live_hourly_counts")
    )
    return streaming_table.catch_up(*_read_streams(spark, folder, "statuses"))


def stream_undelivered_messages(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Return outbound messages with no delivered, read or failed receipt within 24 hours, as of ``run_time``."""
    streaming_table = StreamingUndeliveredAlerts(
        spark, Warehouse.at(spark, output).path("live_undelivered")
    )
    streaming_table.catch_up(*_read_streams(spark, folder, "messages", "statuses"))
    return streaming_table.overdue(resolve_run_time(run_time))


def _read_streams(
    spark: SparkSession, folder: str, *source_names: str
) -> list[DataFrame]:
    registry = SourceRegistry.at(spark, folder)
    return [registry.read_stream(name) for name in source_names]
