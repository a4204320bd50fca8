"""Land sheet exports as files and load them into typed tables on an all-or-nothing basis."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    replace,
)

from tallypost.functions.numbers import safe_add
from tallypost.jobs.warehouse import Warehouse
from tallypost.operators.lookups import single_value
from tallypost.operators.skew import HotKeys, frequent_keys, select_hot_keys
from tallypost.operators.union import union_all
from tallypost.parallel import map_concurrently
from tallypost.sources.landing import Export, export_name
from tallypost.sources.registry import HOT_MESSAGES_METADATA_KEY, SourceRegistry
from tallypost.sources.schemas import EXPORT_DATE, SHEETS, SchemaMismatch, Sheet
from tallypost.sources.sheets import (
    BAD_COLUMNS,
    MALFORMED,
    filter_by_export_date,
    is_blank_row,
    parse_cells,
)
from tallypost.sources.stored import StagedRows, StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Validation result for an export: its row count and invalid cell counts per column, or its schema mismatch."""

    export_name: str
    rows: int = 0
    invalid_cells: Mapping[str, int] = field(default_factory=dict)
    misfit: SchemaMismatch = SchemaMismatch()
    hot_messages: HotKeys = HotKeys()

    @property
    def refused(self) -> bool:
        return bool(self.invalid_cells or self.misfit)

    def __str__(self) -> str:
        if self.misfit:
            return f"{self.export_name}: missing columns {[*self.misfit.missing]}, extra columns {[*self.misfit.extra]}"
        return f"{self.export_name}: {self.rows} rows, invalid cells {dict(self.invalid_cells)}"


class ExportSchemaError(ValueError):
    """Raised when an export cannot be landed because its columns do not match the sheet's schema."""

    def __init__(self, report: LoadReport) -> None:
        super().__init__(str(report))
        self.report = report


def land_export(
    sources: SourceRegistry, warehouse: Warehouse, sheet: Sheet, day: date | None = None
) -> Export | None:
    """Land a sheet's export for ``day`` (default: the latest). Return ``None`` if there is no such export."""
    exports_df, schema_mismatches = sources.read_exports(sheet)
    export_date = single_value(
        filter_by_export_date(exports_df, day).select(EXPORT_DATE)
        if day
        else exports_df.agg(F.max(EXPORT_DATE))
    )
    if export_date in schema_mismatches:
        report = LoadReport(
            export_name(sheet, export_date), misfit=schema_mismatches[export_date]
        )
        log.warning("refused %s", report)
        raise ExportSchemaError(report)
    return (
        warehouse.landing.land(sheet, exports_df, [export_date])[0]
        if export_date
        else None
    )


def land_all_exports(sources: SourceRegistry, warehouse: Warehouse) -> DataFrame:
    """Land every export of both sheets and return per-export counts of dropped blank rows and landed data."""

    def land_sheet(sheet: Sheet) -> DataFrame:
        exports_df = sources.read(sheet.source)
        cells_df = warehouse.landing.read(
            sheet, warehouse.landing.land(sheet, exports_df)
        )
        dropped_counts_df = exports_df.groupBy(EXPORT_DATE).agg(
            count_if(is_blank_row(sheet)).alias("rows_dropped")
        )
        landed_counts_df = cells_df.groupBy(EXPORT_DATE).agg(
            count("*").alias("rows_landed"),
            F.sum(
                safe_add([col(name).isNotNull().cast("int") for name in sheet.columns])
            ).alias("filled_cells"),
            F.sum(safe_add([length(name) for name in sheet.columns])).alias(
                "total_chars"
            ),
        )
        name_col = concat(
            lit(f"{sheet.table}_"), replace(col(EXPORT_DATE).cast("string"), lit("-"))
        )
        return (
            dropped_counts_df.join(landed_counts_df, EXPORT_DATE, "left")
            .select(name_col.alias("export_name"), "*")
            .drop(EXPORT_DATE)
        )

    return union_all(map_concurrently(sources.spark, land_sheet, SHEETS)).fillna(0)


def load_exports(
    warehouse: Warehouse,
    exports: Sequence[Export],
    notes: Mapping[str, Any] | None = None,
) -> list[LoadReport]:
    """Overwrite each sheet's raw table with its export, unless any export has a schema mismatch or an invalid cell.

    Cells are cast, validated and staged in one pass. The rows are published only after all exports pass validation.
    """
    tables = [warehouse.table(export.sheet.table) for export in exports]
    staging_results = map_concurrently(
        warehouse.spark, lambda pair: _stage(warehouse, *pair), zip(exports, tables)
    )
    reports = [report for report, _ in staging_results]
    rejections = [report for report in reports if report.refused]
    for report in rejections:
        log.warning("refused %s", report)
    if not rejections:
        for table, (report, staged) in zip(tables, staging_results):
            load_metadata = {
                "export": report.export_name,
                HOT_MESSAGES_METADATA_KEY: astuple(report.hot_messages),
            }
            table.publish(staged, table.partitions, {**load_metadata, **(notes or {})})
    return reports


def load_latest_export(warehouse: Warehouse, sheet: Sheet) -> LoadReport:
    """Load the landed export with the latest date. Raise an error if none has been landed."""
    return load_exports(warehouse, [warehouse.landing.newest(sheet)])[0]


def _stage(
    warehouse: Warehouse, export: Export, table: StoredTable
) -> tuple[LoadReport, StagedRows | None]:
    if schema_mismatch := warehouse.landing.misfit(export):
        return LoadReport(export.name, misfit=schema_mismatch), None
    sheet, observation = export.sheet, Observation()
    check_names = [*sheet.typed_columns, MALFORMED]
    error_counts = [
        count_if(array_contains(BAD_COLUMNS, name)).alias(name) for name in check_names
    ]
    parsed_df = parse_cells(warehouse.landing.read(sheet, [export]), sheet)
    summary_aggs = count("*").alias("rows"), frequent_keys(
        warehouse.spark, [sheet.message_key]
    ).alias("frequent")
    staged = table.stage(
        parsed_df.observe(observation, *summary_aggs, *error_counts).select(
            *sheet.columns
        )
    )
    metrics = observation.get
    invalid_cells = {name: metrics[name] for name in check_names if metrics[name]}
    hot_keys = select_hot_keys(
        warehouse.spark, metrics["rows"], dict(metrics["frequent"])
    )
    return (
        LoadReport(export.name, metrics["rows"], invalid_cells, hot_messages=hot_keys),
        staged,
    )
