"""Entry points for the daily job and the models it builds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallypost.functions.times import as_utc, instant, is_in_time_range
from tallypost.jobs import models, retention
from tallypost.jobs.contacts import ContactDimension
from tallypost.jobs.history import StoredHistory
from tallypost.jobs.refresh import refresh
from tallypost.jobs.warehouse import AUDIT_LOG, DIMENSION, HISTORY, Warehouse
from tallypost.operators.series import empty_dataframe
from tallypost.parallel import map_concurrently
from tallypost.plans import audit, history, reconciliation, staging, timeline
from tallypost.queries.common import read_loaded_tables, resolve_run_time, table
from tallypost.sources.incremental import DEFAULT_IDS_PER_RANGE
from tallypost.sources.registry import SourceRegistry
from tallypost.sources.schemas import MESSAGES, SHEETS, Sheet
from tallypost.sources.sheets import export_dates


def daily_refresh(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the daily job on the latest exports and return the dimension with each message's logged audit issues.

    If an export is rejected or missing, nothing is built and the result is empty.
    """
    warehouse = Warehouse.at(spark, output)
    if (
        refresh(spark, folder, warehouse.root, resolve_run_time(run_time)).outcome
        != "refreshed"
    ):
        return audit.with_audit_checks(*_empty_marts(spark))
    return audit.with_audit_checks(
        warehouse.table(DIMENSION).read(), warehouse.table(AUDIT_LOG).read()
    )


def daily_refresh_restart(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Simulate failure recovery: run the daily job for every export date, interrupting and resuming the last run.

    Returns the audit log, which is identical to that of uninterrupted runs.
    """
    warehouse = Warehouse.at(spark, output)
    dates = export_dates(table(spark, folder, MESSAGES.source))
    for export_date in dates:
        if export_date == dates[-1]:
            refresh(
                spark,
                folder,
                warehouse.root,
                as_utc(export_date),
                export_date=export_date,
                last_layer="intermediate",
            )
        refresh(
            spark,
            folder,
            warehouse.root,
            as_utc(export_date),
            export_date=export_date,
            resume=True,
        )
    audit_log = warehouse.table(AUDIT_LOG)
    return audit_log.read() if audit_log.exists else _empty_marts(spark)[1]


def build_models(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Build all five models from previously loaded tables and report each model's type and row count."""
    build = models.Build(
        SourceRegistry.at(spark, folder),
        Warehouse.at(spark, output),
        resolve_run_time(run_time),
    )
    return models.row_counts(models.build_models(build))


def stage_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the ``stage_messages`` view: the loaded messages with columns renamed for clarity."""
    return _register_view(
        staging.stage_messages(table(spark, folder, "messages")), "stage_messages"
    )


def stage_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the ``stage_statuses`` view: each message's receipts, numbered chronologically."""
    hot_keys = SourceRegistry.at(spark, folder).hot_messages("statuses")
    return _register_view(
        staging.stage_statuses(table(spark, folder, "statuses"), hot_keys),
        "stage_statuses",
    )


def message_history(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the history table (one row per message with its receipt timestamps) and publish it as the dimension."""
    warehouse = Warehouse.at(spark, output)
    history_df = warehouse.replace(
        HISTORY, history.message_history(*read_loaded_tables(spark, folder))
    )
    return warehouse.replace(DIMENSION, history_df)


def message_history_incremental(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    borders: Sequence[datetime] = (),
    ids_per_range: int = DEFAULT_IDS_PER_RANGE,
) -> DataFrame:
    """Merge rows into the history table in batches, using ``borders`` as ``inserted_at`` boundaries.

    To merge newly arrived data as a single batch, pass its folder with the same ``output`` and omit ``borders``.
    """
    history_table = StoredHistory(
        spark, Warehouse.at(spark, output).path("merged_history"), ids_per_range
    )
    messages, statuses = read_loaded_tables(spark, folder)
    for batch_filter in _batch_conditions(borders):
        history_table.merge(
            messages.filter(batch_filter), statuses.filter(batch_filter)
        )
    return history_table.read()


def contact_dimension_upsert(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    borders: Sequence[datetime] = (),
) -> DataFrame:
    """Upsert into the contact dimension (one row per contact), batched as in :func:`message_history_incremental`."""
    dimension = ContactDimension(
        spark, Warehouse.at(spark, output).path("contact_dimension")
    )
    messages, statuses = read_loaded_tables(spark, folder)
    for batch_filter in _batch_conditions(borders):
        dimension.merge(messages.filter(batch_filter), statuses.filter(batch_filter))
    return dimension.read()


def history_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily message and receipt row counts against the history, with reasons for excluded rows."""
    return reconciliation.reconcile_row_counts(*read_loaded_tables(spark, folder))


def reclaim_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate retention cleanup: land and refresh repeatedly in a temporary warehouse, then vacuum superseded data.

    Returns the visible and stored row counts for each export and table, which match after the vacuum.
    """
    warehouse = Warehouse.at(spark)
    dates_by_source = {
        sheet.source: export_dates(table(spark, folder, sheet.source))
        for sheet in SHEETS
    }

    def land_sheet(sheet: Sheet) -> None:
        warehouse.landing.land(
            sheet, table(spark, folder, sheet.source), dates_by_source[sheet.source]
        )

    for _ in range(2):
        map_concurrently(spark, land_sheet, SHEETS)
    message_dates = dates_by_source[MESSAGES.source]
    for export_date in [*message_dates, *message_dates[-1:]]:
        refresh(
            spark, folder, warehouse.root, as_utc(export_date), export_date=export_date
        )
    retention.vacuum_warehouse(warehouse)
    return retention.storage_report(warehouse, list(warehouse.sources.locations))


def message_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return all message rows as a single timeline, numbered 1 to n in chronological order."""
    return timeline.message_timeline(table(spark, folder, "messages"))


def clean_messages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Rebuild the table of numbered messages with the length of each body and a flag for omitted media."""
    cleaned_df = timeline.clean_messages(table(spark, folder, "messages"))
    return Warehouse.at(spark, output).replace("clean_messages", cleaned_df)


def _register_view(rows: DataFrame, name: str) -> DataFrame:
    rows.createOrReplaceTempView(name)
    return rows


def _batch_conditions(borders: Sequence[datetime]) -> list[Column]:
    """Return one filter condition per batch. Rows with a null ``inserted_at`` go in the last batch."""
    if not borders:
        return [lit(True)]
    inserted_at = col("inserted_at")
    range_conditions = [
        is_in_time_range(inserted_at, start, end)
        for start, end in zip(borders, borders[1:])
    ]
    return [
        inserted_at < instant(borders[0]),
        *range_conditions,
        (inserted_at >= instant(borders[-1])) | inserted_at.isNull(),
    ]


def _empty_marts(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return empty DataFrames with the schemas of the dimension and the audit log."""
    messages, statuses = (
        empty_dataframe(spark, sheet.table_schema) for sheet in SHEETS
    )
    dimension = history.message_history(messages, statuses)
    return dimension, audit.build_audit_entries(
        messages, dimension, resolve_run_time(None)
    )
