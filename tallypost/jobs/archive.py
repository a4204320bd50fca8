"""Tables that ingest every export of a sheet rather than only the latest."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, concat_ws, lit, when

from tallypost.operators.series import empty_dataframe
from tallypost.sources.incremental import IdRangePartitioning, UpsertTable
from tallypost.sources.landing import REVISION, LandingZone
from tallypost.sources.schemas import EXPORT_DATE, Sheet
from tallypost.sources.sheets import (
    BAD_COLUMNS,
    RAW,
    export_dates,
    filter_by_export_date,
    parse_cells,
    clean_cells,
)
from tallypost.sources.stored import StagedRows, StoredTable

LOADED, QUARANTINED = "loaded", "quarantined"


class _Partition(NamedTuple):
    day: str
    revision: int
    outcome: str


class ExportArchive:
    """Archive of parsed rows, partitioned by export date. Rows with invalid cells are quarantined, not rejected.

    Loaded and quarantined rows are partitions of one table, so they are written in one pass and published atomically.
    """

    def __init__(self, spark: SparkSession, path: str, sheet: Sheet) -> None:
        self.sheet = sheet
        self._table = StoredTable(spark, path)
        self._landed_rows: dict[str, int] = {}

    def backfill(self, exports: DataFrame) -> None:
        """Load raw exports, overwriting their export dates and leaving other dates unchanged."""
        revisions = {day.isoformat(): 0 for day in export_dates(exports)}
        staged = self._stage(
            clean_cells(exports, self.sheet).withColumn(REVISION, lit(0))
        )
        self._show(revisions, staged, self._of_days(revisions))

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch of landed rows unless ``batch_id`` was already applied.

        The rows are not visible to readers until :meth:`show_complete` publishes their revision.
        """
        if batch_id > self._table.notes.get("batch", -1):
            self._table.publish(self._stage(batch_df), (), {"batch": batch_id})

    def show_complete(self, landing: LandingZone) -> None:
        """Publish each fully ingested revision, even an empty one, replacing older revisions of its export date."""
        if not self._table.exists:
            return
        for export in landing.exports(self.sheet):
            day = export.export_date.isoformat()
            if export.revision <= self._shown.get(day, -1):
                continue
            partitions = self._of_days([day])
            labels = [
                label
                for label, partition in partitions.items()
                if partition.revision == export.revision
            ]
            if export.path not in self._landed_rows:
                self._landed_rows[export.path] = landing.read(
                    self.sheet, [export]
                ).count()
            if self._table.read(labels).count() == self._landed_rows[export.path]:
                superseded = [
                    label
                    for label, partition in partitions.items()
                    if partition.revision < export.revision
                ]
                self._show(
                    {day: export.revision},
                    StagedRows(self._table.read([]).schema, {}),
                    superseded,
                )

    def loaded(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Return the successfully parsed rows for the given export dates (all dates by default)."""
        return self._read([LOADED], dates).select(EXPORT_DATE, *self.sheet.columns)

    def quarantined(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Return the rows that failed parsing, with their raw values and ``bad_columns``."""
        return self._read([QUARANTINED], dates).select(
            EXPORT_DATE, f"{RAW}.*", BAD_COLUMNS
        )

    def outcomes(self, columns: Sequence[str]) -> DataFrame:
        """Return each row's raw id and load outcome, plus the parsed ``columns`` (null for quarantined rows)."""
        parsed = [
            when(col("outcome") == LOADED, col(name)).alias(name) for name in columns
        ]
        return self._read([LOADED, QUARANTINED]).select(
            EXPORT_DATE, "raw_id", "outcome", BAD_COLUMNS, *parsed
        )

    @property
    def _shown(self) -> dict[str, int]:
        """The revision visible to readers for each export date."""
        return self._table.notes.get("shown", {})

    def _show(
        self,
        revisions: Mapping[str, int],
        staged: StagedRows,
        replaced_labels: Iterable[str],
    ) -> None:
        self._table.publish(
            staged, replaced_labels, {"shown": {**self._shown, **revisions}}
        )

    def _stage(self, raw_df: DataFrame) -> StagedRows:
        return self._table.stage(
            self._sorted_out(raw_df), concat_ws("_", EXPORT_DATE, REVISION, "outcome")
        )

    def _sorted_out(self, raw_df: DataFrame) -> DataFrame:
        """Parse rows and tag each as loaded or quarantined. Only quarantined rows retain all their raw values."""
        is_invalid = array_size(BAD_COLUMNS) > 0
        outcome = when(is_invalid, QUARANTINED).otherwise(LOADED)
        return parse_cells(raw_df, self.sheet).withColumns(
            {
                "outcome": outcome,
                "raw_id": col(RAW)["id"],
                RAW: when(is_invalid, col(RAW)),
            }
        )

    def _read(
        self, outcomes: Sequence[str], dates: Sequence[date] | None = None
    ) -> DataFrame:
        if not self._table.exists:
            return self._sorted_out(
                empty_dataframe(self._table.spark, self.sheet.export_schema)
            )
        partitions = self._of_days(
            self._shown if dates is None else [day.isoformat() for day in dates]
        )
        visible = {
            _Partition(day, revision, outcome)
            for day, revision in self._shown.items()
            for outcome in outcomes
        }
        return self._table.read(
            label for label, partition in partitions.items() if partition in visible
        )

    def _of_days(self, dates: Collection[str]) -> dict[str, _Partition]:
        parts = ((label, *label.split("_")) for label in self._table.partitions)
        return {
            label: _Partition(day, int(rev), outcome)
            for label, day, rev, outcome in parts
            if day in dates
        }


def upsert_exports(
    exports: DataFrame, sheet: Sheet, path: str, key: str = "id"
) -> DataFrame:
    """Upsert each export newer than the last one applied to the table at ``path``, and return the table.

    An export replaces all rows for the keys it contains. Keys removed from the sheet are retained.
    """
    table = UpsertTable(exports.sparkSession, path, IdRangePartitioning(key))
    for export_date in export_dates(exports):
        table.upsert(
            clean_cells(filter_by_export_date(exports, export_date), sheet),
            export_date.toordinal(),
        )
    return (
        table.read()
        if table.stored.exists
        else empty_dataframe(exports.sparkSession, exports.schema)
    )
