"""Landing zone for sheet exports, stored as dated TSV files.

An export is a folder of part files, such as ``messages_20250722/r0001/``. Cells may contain line
breaks, so files are not splittable and a large export needs many files to load in parallel.
Landing a date again creates a new revision, which supersedes the previous one once marked complete.
A single file written by an external tool, such as ``messages_20250722.tsv``, is treated as revision 0.
"""

from __future__ import annotations

import csv
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_date, substr, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from tallypost.functions.arguments import any_of
from tallypost.functions.keys import rows_checksum
from tallypost.sources.delimited import READ_OPTIONS, TSV_DIALECT
from tallypost.sources.files import HadoopFileSystem
from tallypost.sources.schemas import EXPORT_DATE, SHEETS, SchemaMismatch, Sheet
from tallypost.sources.sheets import MALFORMED, export_dates, clean_cells

REVISION = "revision"
ROWS_PER_FILE = 100_000

_COMPLETE = "_SUCCESS"
_READ_OPTIONS = {
    **TSV_DIALECT,
    **READ_OPTIONS,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": MALFORMED,
}


class ExportNotFoundError(LookupError):
    """Raised when there is no export to load."""


@dataclass(frozen=True)
class Export:
    """One complete export of a sheet."""

    sheet: Sheet
    export_date: date
    path: str
    revision: int = 0

    @property
    def name(self) -> str:
        return export_name(self.sheet, self.export_date)


def export_name(sheet: Sheet, day: date) -> str:
    return f"{sheet.table}_{day.isoformat().replace('-', '')}"


class LandingZone:
    """Reads and writes sheet exports under a root folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._spark = spark
        self._files = HadoopFileSystem(spark, self.path)

    def land(
        self, sheet: Sheet, exports_df: DataFrame, days: Sequence[date] | None = None
    ) -> list[Export]:
        """Write the exports for ``days`` (all dates by default) in a single pass, dropping blank rows."""
        return self._land(
            sheet,
            exports_df,
            dict.fromkeys(export_dates(exports_df) if days is None else days, ""),
        )

    def land_changed(self, sheet: Sheet, exports_df: DataFrame) -> list[Export]:
        """Like :meth:`land`, but skip exports whose checksum is unchanged since this method last landed them."""
        checksums = (
            exports_df.groupBy(EXPORT_DATE)
            .agg(rows_checksum(list(sheet.columns)).cast("string"))
            .collect()
        )
        versioned_exports = (
            export for export in self.exports(sheet) if export.revision
        )
        landed_checksums = {
            (export.export_date, self._files.read_text(f"{export.path}/{_COMPLETE}"))
            for export in versioned_exports
        }
        return self._land(
            sheet, exports_df, dict(sorted({*map(tuple, checksums)} - landed_checksums))
        )

    def exports(self, sheet: Sheet) -> list[Export]:
        """Return the current revision of every landed export, oldest first."""
        return [
            export for day in self._days(sheet) if (export := self._current(sheet, day))
        ]

    def newest(self, sheet: Sheet) -> Export:
        """Return the landed export with the latest export date."""
        for day in reversed(self._days(sheet)):
            if export := self._current(sheet, day):
                return export
        raise ExportNotFoundError(f"no {sheet.table} export has landed in {self.path}")

    def revisions(self, export: Export) -> list[Export]:
        """Return the export's earlier revisions that still exist (excluding revision 0), then the export itself."""
        folder = f"{self.path}/{export.name}"
        earlier = (
            revision
            for revision in self._revisions(folder)
            if revision < export.revision
        )
        return [
            *(
                replace(export, path=f"{folder}/r{revision:04d}", revision=revision)
                for revision in earlier
            ),
            export,
        ]

    def unused_paths(self) -> list[str]:
        """Return the paths of superseded revisions and leftover staging folders."""
        exports = (export for sheet in SHEETS for export in self.exports(sheet))
        staging_paths = (
            f"{self.path}/_incoming/{name}"
            for name in self._files.names_in(f"{self.path}/_incoming")
        )
        return [
            *(
                superseded.path
                for export in exports
                for superseded in self.revisions(export)[:-1]
            ),
            *staging_paths,
        ]

    def misfit(self, export: Export) -> SchemaMismatch:
        """Compare the header of an export's first file with the declared schema. Other files are validated on read."""
        part_files = (
            f"{export.path}/{name}"
            for name in self._files.names_in(export.path)
            if name.endswith(".tsv")
        )
        header = self._files.first_line(
            next(part_files) if export.revision else export.path
        )
        return export.sheet.misfit(next(csv.reader([header], delimiter="\t")))

    def read(self, sheet: Sheet, exports: Sequence[Export]) -> DataFrame:
        """Read the raw cells of the given exports, adding ``export_date`` and ``revision`` columns."""
        reader = self._spark.read.schema(_landed_schema(sheet)).options(**_READ_OPTIONS)
        return _with_source_metadata(
            reader.csv([export.path for export in exports]), sheet
        )

    def read_stream(
        self, sheet: Sheet, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but stream the files of all exports and revisions as they arrive."""
        reader = self._spark.readStream.schema(_landed_schema(sheet)).options(
            **_READ_OPTIONS
        )
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        export_glob = f"{self.path}/{sheet.table}_{'[0-9]' * 8}*"
        return _with_source_metadata(
            reader.csv(export_glob, recursiveFileLookup=True, pathGlobFilter="*.tsv"),
            sheet,
        )

    def _land(
        self, sheet: Sheet, exports_df: DataFrame, days: Mapping[date, str]
    ) -> list[Export]:
        """Stage and publish exports. ``days`` maps each export date to the content of its success marker."""
        if not days:
            return []
        staging_path = f"{self.path}/_incoming/{uuid.uuid4().hex}"
        cleaned_df = clean_cells(
            exports_df.filter(col(EXPORT_DATE).isin(*days)).select(
                EXPORT_DATE, *sheet.columns
            ),
            sheet,
        )
        writer = cleaned_df.write.options(
            **TSV_DIALECT, extension="tsv", maxRecordsPerFile=ROWS_PER_FILE
        )
        writer.partitionBy(EXPORT_DATE).csv(staging_path)
        return [
            self._publish(
                sheet, day, f"{staging_path}/{EXPORT_DATE}={day}", marker_text
            )
            for day, marker_text in days.items()
        ]

    def _publish(
        self, sheet: Sheet, day: date, staging_path: str, marker_text: str
    ) -> Export:
        folder = f"{self.path}/{export_name(sheet, day)}"
        revision = max(self._revisions(folder), default=0) + 1
        export = Export(sheet, day, f"{folder}/r{revision:04d}", revision)
        if not self._files.exists(staging_path):
            self._files.create(
                f"{staging_path}/part-00000.tsv", "\t".join(sheet.columns) + "\n"
            )
        self._files.rename(staging_path, export.path)
        self._files.create(f"{export.path}/{_COMPLETE}", marker_text)
        return export

    def _days(self, sheet: Sheet) -> list[date]:
        pattern = re.compile(rf"{re.escape(sheet.table)}_([0-9]{{8}})(\.tsv)?")
        matches = filter(None, map(pattern.fullmatch, self._files.names_in(self.path)))
        return sorted(
            {datetime.strptime(match[1], "%Y%m%d").date() for match in matches}
        )

    def _revisions(self, folder: str) -> list[int]:
        return sorted(
            int(name[1:])
            for name in self._files.names_in(folder)
            if re.fullmatch(r"r[0-9]+", name)
        )

    def _current(self, sheet: Sheet, day: date) -> Export | None:
        folder = f"{self.path}/{export_name(sheet, day)}"
        for revision in reversed(self._revisions(folder)):
            if self._files.exists(f"{folder}/r{revision:04d}/{_COMPLETE}"):
                return Export(sheet, day, f"{folder}/r{revision:04d}", revision)
        return (
            Export(sheet, day, f"{folder}.tsv")
            if self._files.exists(f"{folder}.tsv")
            else None
        )


def _landed_schema(sheet: Sheet) -> StructType:
    return StructType([*sheet.cell_schema, StructField(MALFORMED, StringType())])


def _with_source_metadata(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Add the export date and revision from each row's file path, and drop blank rows left by external tools."""
    # Either "20250722.tsv" or "20250722/r0001/<file>". Parse by position for speed, since this runs for every row.
    path_suffix = substring_index("_metadata.file_path", f"/{sheet.table}_", -1)
    year, month, day = (
        path_suffix.substr(start, length).cast("int")
        for start, length in ((1, 4), (5, 2), (7, 2))
    )
    revision = substring_index(substr(path_suffix, lit(11)), "/", 1)
    return df.select(
        make_date(year, month, day).alias(EXPORT_DATE),
        coalesce(revision.try_cast("int"), lit(0)).alias(REVISION),
        *sheet.columns,
        MALFORMED,
    ).filter(any_of(col(name).isNotNull() for name in [*sheet.columns, MALFORMED]))
