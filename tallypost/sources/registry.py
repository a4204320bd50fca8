"""Registry of named sources that decouples jobs from table locations."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from datetime import date
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallypost.operators.skew import HotKeys
from tallypost.sources.delimited import read_delimited
from tallypost.sources.files import HadoopFileSystem, read_parquet_footers
from tallypost.sources.schemas import (
    DECLARED_SCHEMAS,
    EXPORT_DATE,
    SHEETS,
    SchemaMismatch,
    Sheet,
)
from tallypost.sources.sheets import export_dates
from tallypost.sources.stored import TableNotFoundError, StoredTable

CATALOG_PREFIX = "table:"
STORED_PREFIX = "stored:"
CSV_PREFIX = "csv:"
HOT_MESSAGES_METADATA_KEY = "hot_messages"


class MissingColumnsError(ValueError):
    """Raised when a file is missing columns from its source's declared schema."""


class SourceRegistry:
    """Maps source names to locations: a Parquet path, ``table:<catalog name>``, ``stored:<path>`` or ``csv:<path>``.

    Unregistered names fall back to ``<folder>/<name>.parquet``. CSV downloads of a sheet belong
    in partition folders such as ``export_date=2025-07-22``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        locations: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.locations = dict(locations or {})
        self._folder = folder

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> SourceRegistry:
        """Create a registry from a folder of tables or a ``.json`` config with ``folder`` and ``locations`` keys."""
        if path.endswith(".json"):
            return cls(
                spark, **json.loads(HadoopFileSystem(spark, path).read_text(path))
            )
        return cls(spark, path)

    def location(self, name: str) -> str:
        if name in self.locations:
            return self.locations[name]
        if self._folder is None:
            raise TableNotFoundError(
                f"no source is named {name!r}; there are {sorted(self.locations)}"
            )
        return f"{self._folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str, declared: bool = True) -> DataFrame:
        """Read a source as a batch DataFrame.

        Parquet sources use their declared schema, if any, which avoids a schema inference job. Spark would
        fill missing columns with nulls, so this raises instead. It checks every file of a sheet, but only the
        first and last files of a loaded table. Pass ``declared=False`` to read with the files' actual schema.
        """
        df = self._open(name, declared)
        for sheet in SHEETS:
            if (
                declared
                and name in (sheet.source, sheet.table)
                and self._is_parquet(name)
            ):
                files = sorted(df.inputFiles())
                for file, mismatch in self._misfits(
                    sheet, files if name == sheet.source else {*files[:1], *files[-1:]}
                ):
                    if mismatch.missing:
                        raise MissingColumnsError(
                            f"{file} lacks the columns {', '.join(mismatch.missing)}"
                        )
        return df

    def read_exports(
        self, sheet: Sheet
    ) -> tuple[DataFrame, dict[date, SchemaMismatch]]:
        """Return all exports of a sheet with its declared columns, plus any schema mismatches by export date."""
        df = self._open(sheet.source, declared=True)
        if not self._is_parquet(sheet.source):
            mismatch = sheet.misfit(df.columns)
            aligned_df = df.withColumns(
                dict.fromkeys(mismatch.missing, lit(None).cast("string"))
            )
            return aligned_df, dict.fromkeys(
                export_dates(df) if mismatch else (), mismatch
            )
        mismatches = {
            urlparse(file).path: mismatch
            for file, mismatch in self._misfits(sheet, df.inputFiles())
        }
        file_dates = (
            df.select("_metadata.file_path", EXPORT_DATE).distinct().collect()
            if mismatches
            else []
        )
        return df, {
            day: mismatch
            for file, day in file_dates
            if (mismatch := mismatches.get(urlparse(file).path))
        }

    def read_stream(
        self, name: str, max_files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a source as a stream of its existing and newly arriving files."""
        location = self.location(name)
        reader = self.spark.readStream
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        if location.startswith(CATALOG_PREFIX):
            return reader.table(location.removeprefix(CATALOG_PREFIX))
        if location.startswith((STORED_PREFIX, CSV_PREFIX)):
            raise ValueError(
                f"only Parquet files and catalog tables can be read as a stream, not {location}"
            )
        parent, _, basename = location.rstrip("/").rpartition("/")
        # Use a glob pattern so the path can be either a single file or a folder.
        return reader.schema(self.read(name).schema).parquet(
            f"{parent or '.'}/{{{basename}}}"
        )

    def hot_messages(self, name: str) -> HotKeys | None:
        """Return a loaded table's hot keys (skewed message UUIDs), if they were recorded at load time."""
        location = self.location(name)
        if not location.startswith(STORED_PREFIX):
            return None
        metadata = StoredTable(
            self.spark, location.removeprefix(STORED_PREFIX)
        ).notes.get(HOT_MESSAGES_METADATA_KEY)
        return metadata and HotKeys(tuple(metadata[0]), metadata[1])

    def _is_parquet(self, name: str) -> bool:
        return not self.location(name).startswith(
            (STORED_PREFIX, CSV_PREFIX, CATALOG_PREFIX)
        )

    def _misfits(
        self, sheet: Sheet, files: Collection[str]
    ) -> list[tuple[str, SchemaMismatch]]:
        footers = zip(files, read_parquet_footers(self.spark, files))
        return [
            (file, mismatch)
            for file, footer in footers
            if (mismatch := sheet.misfit(footer.columns))
        ]

    def _open(self, name: str, declared: bool) -> DataFrame:
        location = self.location(name)
        if location.startswith(STORED_PREFIX):
            return StoredTable(self.spark, location.removeprefix(STORED_PREFIX)).read()
        if location.startswith(CSV_PREFIX):
            return read_delimited(self.spark, location.removeprefix(CSV_PREFIX))
        if location.startswith(CATALOG_PREFIX):
            table = location.removeprefix(CATALOG_PREFIX)
            if self.spark.catalog.tableExists(table):
                return self.spark.table(table)
        elif HadoopFileSystem(self.spark, location).exists(location):
            reader = self.spark.read
            if declared and name in DECLARED_SCHEMAS:
                reader = reader.schema(DECLARED_SCHEMAS[name])
            return reader.parquet(location)
        raise TableNotFoundError(f"the source {name!r} does not exist at {location}")
