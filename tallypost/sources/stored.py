"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before rewriting it, so a concurrent read or a failed write
can expose partial data. Here, each write goes to a new folder under ``data/`` and is committed by a
small numbered manifest under ``versions/`` that lists the table's folders. Nothing is deleted:
:meth:`StoredTable.unused_folders` lists what a retention policy may remove.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from tallypost.operators.series import empty_dataframe
from tallypost.sources.files import HadoopFileSystem

PARTITION_COLUMN = "_part"
# A partition is due for compaction once it has this many segments (one per write).
MAX_PIECES = 32
_UNPARTITIONED, _NULL_LABEL = "all", "none"
_WRITE_ID_PATTERN = re.compile("[0-9a-f]{32}")


class TableNotFoundError(LookupError):
    """Raised when a requested table does not exist."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has committed to the table since this writer opened it."""


@dataclass(frozen=True)
class StagedRows:
    """The schema and per-partition folders of rows that are written but not yet committed."""

    schema: StructType
    folders: Mapping[str, str]


def partition_value_as_string(partition_expr: Column) -> Column:
    """Convert a partition expression to the string that identifies the partition in the manifest."""
    return coalesce(partition_expr.cast("string"), lit(_NULL_LABEL))


class StoredTable:
    """A snapshot of the table at ``path``, taken when opened and updated by this instance's own commits.

    ``notes`` holds small JSON metadata values, such as job progress, committed atomically with the data.
    Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark, self.path)
        names = self._files.names_in(f"{self.path}/versions")
        self.version = max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )
        self._manifest: dict[str, Any] = {"schema": None, "folders": {}, "notes": {}}
        if self.exists:
            self._manifest = json.loads(
                self._files.read_text(self._manifest_path(self.version))
            )

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._manifest["notes"]

    @property
    def partitions(self) -> list[str]:
        return sorted(self._manifest["folders"])

    def pieces(self, partition: str) -> int:
        """Return the number of segments (separate writes) in a partition."""
        return len(self._manifest["folders"][partition])

    def read(
        self, partitions: Iterable[str] | None = None, last_piece_only: bool = False
    ) -> DataFrame:
        """Read the whole table or only the given partitions. Files in pruned partitions are not listed or opened."""
        if not self.exists:
            raise TableNotFoundError(f"there is no table at {self.path}")
        schema = StructType.fromJson(self._manifest["schema"])
        folders = self._manifest["folders"]
        selected = folders if partitions is None else set(partitions)
        segment_slice = slice(-1 if last_piece_only else 0, None)
        paths = [
            f"{self.path}/{folder}"
            for partition in sorted(selected)
            for folder in folders.get(partition, [])[segment_slice]
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, schema)
        )

    def read_every_file(self) -> DataFrame | None:
        """Read all data files, even unreferenced ones, with an empty schema. Return ``None`` if nothing was written."""
        if not self._files.exists(f"{self.path}/data"):
            return None
        return self.spark.read.schema(StructType()).parquet(
            f"{self.path}/data", recursiveFileLookup=True
        )

    def replace(
        self,
        df: DataFrame,
        partition_expr: Column | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the whole table with ``df``."""
        self.publish(self.stage(df, partition_expr), self.partitions, notes)

    def append(
        self,
        df: DataFrame,
        partition_expr: Column | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Append ``df`` to the table."""
        self.publish(self.stage(df, partition_expr), (), notes)

    def stage(
        self, df: DataFrame, partition_expr: Column | None = None, cluster: bool = False
    ) -> StagedRows:
        """Write ``df`` to a new data folder that is invisible to readers until committed.

        ``cluster`` first rebalances rows by partition to produce a few evenly sized files;
        adaptive query execution splits any partition that is too large for one task.
        """
        folder = f"data/{uuid.uuid4().hex}"
        if partition_expr is None:
            df.write.parquet(f"{self.path}/{folder}")
            return StagedRows(df.schema, {_UNPARTITIONED: folder})
        output_df = df.withColumn(
            PARTITION_COLUMN, partition_value_as_string(partition_expr)
        )
        if cluster:
            output_df = output_df.hint("rebalance", PARTITION_COLUMN)
        output_df.write.partitionBy(PARTITION_COLUMN).parquet(f"{self.path}/{folder}")
        names = self._partition_folders(folder)
        return StagedRows(
            df.schema,
            {unquote(name.split("=", 1)[1]): f"{folder}/{name}" for name in names},
        )

    def publish(
        self,
        staged: StagedRows,
        overwrite_partitions: Iterable[str],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically clear ``overwrite_partitions``, commit the staged rows and update the ``notes`` metadata."""
        dropped = set(overwrite_partitions)
        folders = {
            partition: list(segments)
            for partition, segments in self._manifest["folders"].items()
            if partition not in dropped
        }
        if (
            folders
            and StructType.fromJson(self._manifest["schema"]).simpleString()
            != staged.schema.simpleString()
        ):
            raise ValueError(
                f"the new rows do not have the columns of the table at {self.path}"
            )
        for partition, folder in staged.folders.items():
            folders.setdefault(partition, []).append(folder)
        manifest = {
            "schema": staged.schema.jsonValue(),
            "folders": folders,
            "notes": {**self.notes, **(notes or {})},
        }
        try:
            self._files.publish(
                self._manifest_path(self.version + 1), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"the table at {self.path} changed after version {self.version}"
            ) from error
        self.version, self._manifest = self.version + 1, manifest

    def unused_folders(self) -> list[str]:
        """Return data folders this version does not reference: overwritten data and partitions, and failed writes."""
        referenced = {
            folder
            for folders in self._manifest["folders"].values()
            for folder in folders
        }
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced} - {
            "data"
        }
        write_folders = [
            f"data/{name}"
            for name in self._files.names_in(f"{self.path}/data")
            if _WRITE_ID_PATTERN.fullmatch(name)
        ]
        partition_folders = [
            f"{parent}/{name}"
            for parent in referenced_parents
            for name in self._partition_folders(parent)
        ]
        return [
            f"{self.path}/{folder}"
            for folder in sorted(
                {*write_folders, *partition_folders} - referenced - referenced_parents
            )
        ]

    def old_manifests(self) -> list[str]:
        """Return the manifest paths of earlier versions, which are never read again."""
        paths = (
            f"{self.path}/versions/{name}"
            for name in self._files.names_in(f"{self.path}/versions")
        )
        return [
            path
            for path in paths
            if path.endswith(".json") and path < self._manifest_path(self.version)
        ]

    def _partition_folders(self, write_folder: str) -> list[str]:
        return [
            name
            for name in self._files.names_in(f"{self.path}/{write_folder}")
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:08d}.json"
