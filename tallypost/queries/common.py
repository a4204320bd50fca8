"""Input readers and default values shared by the query entry points."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallypost.functions.times import utc_date
from tallypost.jobs.warehouse import HISTORY
from tallypost.plans.history import latest_messages, message_history
from tallypost.sources.registry import SourceRegistry
from tallypost.sources.sheets import export_dates, filter_by_export_date


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return SourceRegistry.at(spark, folder).read(name)


def read_loaded_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the ``messages`` and ``statuses`` (receipts) tables."""
    return table(spark, folder, "messages"), table(spark, folder, "statuses")


def get_message_history(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Read the message history if it is a registered source, otherwise build it with only the given message fields."""
    sources = SourceRegistry.at(spark, folder)
    if HISTORY in sources.locations:
        return sources.read(HISTORY)
    return message_history(sources.read("messages"), sources.read("statuses"), fields)


def get_latest_messages(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Like :func:`get_message_history`, for callers that do not need receipt timestamps."""
    sources = SourceRegistry.at(spark, folder)
    return (
        sources.read(HISTORY)
        if HISTORY in sources.locations
        else latest_messages(sources.read("messages"), fields)
    )


def read_last_two_exports(
    spark: SparkSession, folder: str, source: str
) -> tuple[DataFrame, DataFrame]:
    """Return the raw rows of a sheet's previous and latest exports. A missing export yields an empty DataFrame."""
    exports = table(spark, folder, source)
    previous_date, latest_date = [None, None, *export_dates(exports)][-2:]
    return filter_by_export_date(exports, previous_date).drop(
        "export_date"
    ), filter_by_export_date(exports, latest_date).drop("export_date")


def resolve_run_time(run_time: datetime | None) -> datetime:
    """Return ``run_time``, defaulting to the current UTC time. Pass a value to make a run reproducible."""
    return run_time or datetime.now(UTC)


def period(
    df: DataFrame, start: date | None, end: date | None, date_col: Column | None = None
) -> tuple[date, date]:
    """Return the start date (inclusive) and end date (exclusive) of a daily report.

    Missing bounds are inferred from the min and max of ``date_col``, which defaults to the UTC date of ``inserted_at``.
    """
    if start and end:
        return start, end
    date_col = utc_date("inserted_at") if date_col is None else date_col
    min_date, max_date = df.agg(F.min(date_col), F.max(date_col)).first()
    start = start or min_date or resolve_run_time(None).date()
    return start, end or (max_date + timedelta(days=1) if max_date else start)
