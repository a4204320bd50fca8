"""Ingest raw sheet exports into landing files and typed tables."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallypost.jobs.archive import ExportArchive, upsert_exports
from tallypost.jobs.loading import (
    ExportSchemaError,
    land_all_exports,
    land_export,
    load_latest_export,
)
from tallypost.jobs.snapshot import snapshot_exports
from tallypost.jobs.warehouse import Warehouse
from tallypost.operators.columns import nullify_empty_text
from tallypost.operators.compare import changed_keys
from tallypost.operators.series import empty_dataframe
from tallypost.operators.union import union_all
from tallypost.queries.common import read_last_two_exports, table
from tallypost.sources.registry import SourceRegistry
from tallypost.sources.schemas import EXPORT_DATE, MESSAGES, SHEETS, STATUSES, Sheet
from tallypost.sources.sheets import validate_cells


def land_exports(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write every export of both sheets as dated TSV files and return statistics for each export."""
    return land_all_exports(
        SourceRegistry.at(spark, folder), Warehouse.at(spark, output)
    )


def load_messages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Land and load the latest message export. If schema or cell validation fails, reject it and return no rows."""
    return _land_and_load(
        SourceRegistry.at(spark, folder), Warehouse.at(spark, output), MESSAGES
    )


def load_statuses(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Land and load the latest receipt export. If schema or cell validation fails, reject it and return no rows."""
    return _land_and_load(
        SourceRegistry.at(spark, folder), Warehouse.at(spark, output), STATUSES
    )


def validate_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the loads: count null and invalid cells per export and column, and flag which exports are loadable."""

    def validate_sheet(sheet: Sheet) -> DataFrame:
        exports, schema_mismatches = SourceRegistry.at(spark, folder).read_exports(
            sheet
        )
        is_loadable = col("loadable") & ~col(EXPORT_DATE).isin(*schema_mismatches)
        return validate_cells(exports, sheet).withColumn("loadable", is_loadable)

    return union_all(map(validate_sheet, SHEETS))


def backfill_with_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill all message exports, quarantine invalid rows, and return the outcome for each row."""
    archive = ExportArchive(
        spark, Warehouse.at(spark, output).path("message_archive"), MESSAGES
    )
    archive.backfill(table(spark, folder, MESSAGES.source))
    return archive.outcomes(["id", "uuid", "inserted_at"])


def upsert_exports_by_key(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert the message exports in order, keeping each id's rows from the latest export that contains it."""
    path = Warehouse.at(spark, output).path("message_cells")
    return upsert_exports(table(spark, folder, MESSAGES.source), MESSAGES, path)


def export_snapshots(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Snapshot each distinct message sheet row, valid from the export that added it until the one that removed it."""
    path = Warehouse.at(spark, output).path("message_snapshots")
    return snapshot_exports(table(spark, folder, MESSAGES.source), MESSAGES, path)


def export_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the message ids that were added, removed or changed in the latest export."""
    previous_df, latest_df = map(
        nullify_empty_text, read_last_two_exports(spark, folder, MESSAGES.source)
    )
    return changed_keys(previous_df, latest_df, "id")


def _land_and_load(
    sources: SourceRegistry, warehouse: Warehouse, sheet: Sheet
) -> DataFrame:
    with suppress(ExportSchemaError):
        land_export(sources, warehouse, sheet)
        if not load_latest_export(warehouse, sheet).refused:
            return warehouse.table(sheet.table).read()
    return empty_dataframe(sources.spark, sheet.table_schema)
