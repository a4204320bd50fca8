"""Storage layout for the files and tables that the jobs write."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallypost.scratch import new_work_folder
from tallypost.sources.files import HadoopFileSystem
from tallypost.sources.landing import LandingZone
from tallypost.sources.registry import STORED_PREFIX, SourceRegistry
from tallypost.sources.schemas import SHEETS
from tallypost.sources.stored import StoredTable

HISTORY = "message_history"
DIMENSION = "message_dimension"
AUDIT_LOG = "audit_log"
SOURCE_LIST = "sources.json"
AREAS = ("raw", "intermediate", "marts")

# Storage area of each internal table. All other tables are marts.
_AREAS = {**{sheet.table: "raw" for sheet in SHEETS}, HISTORY: "intermediate"}


@dataclass(frozen=True)
class Warehouse:
    """A root folder with ``landing``, ``raw``, ``intermediate`` and ``marts`` areas.

    ``is_scratch`` is true if the folder was created by this run rather than provided by the caller.
    """

    spark: SparkSession
    root: str
    is_scratch: bool = False

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Warehouse:
        """Open the warehouse at ``root`` or, if omitted, create an empty scratch one in the shared work folder."""
        if root:
            return cls(spark, HadoopFileSystem(spark, root).absolute(root))
        return cls(spark, new_work_folder(spark, "warehouse"), is_scratch=True)

    @property
    def landing(self) -> LandingZone:
        return LandingZone(self.spark, f"{self.root}/landing")

    @property
    def sources(self) -> SourceRegistry:
        """Registry of the daily job's tables, keyed by name."""
        names = [*_AREAS, DIMENSION, AUDIT_LOG]
        return SourceRegistry(
            self.spark,
            locations={name: STORED_PREFIX + self.path(name) for name in names},
        )

    def write_source_list(self) -> None:
        """Write :attr:`sources` to a JSON file at the root, if absent, for any query to use as its input."""
        path = f"{self.root}/{SOURCE_LIST}"
        fs = HadoopFileSystem(self.spark, path)
        if not fs.exists(path):
            fs.publish(
                path, json.dumps({"locations": self.sources.locations}, indent=1)
            )

    def path(self, name: str) -> str:
        return f"{self.root}/{_AREAS.get(name, 'marts')}/{name}"

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.path(name))

    def replace(
        self, name: str, df: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the data read back from storage."""
        table = self.table(name)
        table.replace(df, notes=notes)
        return table.read()
