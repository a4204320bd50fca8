"""Daily job that builds the message dimension and the audit log from raw sheet exports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import SparkSession

from tallypost.jobs.loading import (
    LoadReport,
    ExportSchemaError,
    land_export,
    load_exports,
)
from tallypost.jobs.models import Build, ModelResult, build_models
from tallypost.jobs.warehouse import Warehouse
from tallypost.parallel import map_concurrently
from tallypost.sources.registry import SourceRegistry
from tallypost.sources.schemas import SHEETS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    """Outcome of a run: ``refreshed``, or no tables changed because an export was ``missing`` or ``refused``."""

    outcome: str
    loads: Sequence[LoadReport] = ()
    models: Sequence[ModelResult] = ()


def refresh(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_time: datetime,
    *,
    export_date: date | None = None,
    last_layer: str = "marts",
    resume: bool = False,
) -> RefreshReport:
    """Land and load both sheets' exports for ``export_date`` (default: the latest), then build the models.

    An interrupted run is safe to retry. With ``resume`` and the same ``run_time``, steps that
    already completed are skipped.
    """
    sources = SourceRegistry.at(spark, input_folder)
    warehouse = Warehouse.at(spark, output_folder)
    build = Build(warehouse.sources, warehouse, run_time, resume)
    load_reports: list[LoadReport] = []
    if not all(build.has_written(sheet.table) for sheet in SHEETS):
        try:
            exports = map_concurrently(
                spark,
                lambda sheet: land_export(sources, warehouse, sheet, export_date),
                SHEETS,
            )
        except ExportSchemaError as error:
            return RefreshReport("refused", [error.report])
        if not all(exports):
            missing_sources = [
                sheet.source for sheet, export in zip(SHEETS, exports) if not export
            ]
            log.warning(
                "nothing is refreshed: %s has no export for %s",
                " and ".join(missing_sources),
                export_date or "any day",
            )
            return RefreshReport("missing")
        load_reports = load_exports(warehouse, exports, build.notes)
        if any(report.refused for report in load_reports):
            return RefreshReport("refused", load_reports)
    model_results = build_models(build, last_layer)
    warehouse.write_source_list()
    return RefreshReport("refreshed", load_reports, model_results)
