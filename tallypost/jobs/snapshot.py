"""SCD Type 2 snapshots of sheet exports, storing rows once per change instead of once per export."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallypost.functions.arguments import named
from tallypost.operators.series import empty_dataframe
from tallypost.sources.schemas import EXPORT_DATE, Sheet
from tallypost.sources.sheets import export_dates, filter_by_export_date, clean_cells
from tallypost.sources.stored import StoredTable

_CURRENT, _PROGRESS = "current", "last_copy"


class Snapshot:
    """History of the distinct rows in a table's successive full exports, each with a validity date range.

    Expired rows are partitioned by their ``valid_to`` date, and later updates never read or rewrite them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path)

    def record(self, export_df: DataFrame, day: date) -> None:
        """Merge the full export for ``day``, unless that date or a later one is already recorded."""
        if day.isoformat() <= self.table.notes.get(_PROGRESS, ""):
            return
        combined_df = export_df.withColumn("valid_from", lit(day))
        if self.table.exists:
            combined_df = combined_df.unionByName(
                self.table.read([_CURRENT]).drop("valid_to")
            )
        merged_df = combined_df.groupBy(*map(named, export_df.columns)).agg(
            F.min("valid_from").alias("valid_from"),
            when(F.max("valid_from") < day, day).alias("valid_to"),
        )
        partition = coalesce(col("valid_to").cast("string"), lit(_CURRENT))
        self.table.publish(
            self.table.stage(merged_df, partition),
            [_CURRENT],
            {_PROGRESS: day.isoformat()},
        )

    def as_of(self, day: date) -> DataFrame:
        """Return the distinct rows of the latest export on or before ``day``."""
        unexpired_partitions = [
            label
            for label in self.table.partitions
            if label == _CURRENT or label > day.isoformat()
        ]
        return (
            self.table.read(unexpired_partitions)
            .filter(col("valid_from") <= day)
            .drop("valid_from", "valid_to")
        )


def snapshot_exports(exports_df: DataFrame, sheet: Sheet, path: str) -> DataFrame:
    """Record each export that is newer than the snapshot at ``path``, and return the full snapshot history."""
    snapshot = Snapshot(exports_df.sparkSession, path)
    cells_df = clean_cells(exports_df, sheet)
    for day in export_dates(exports_df):
        snapshot.record(filter_by_export_date(cells_df, day).drop(EXPORT_DATE), day)
    if snapshot.table.exists:
        return snapshot.table.read()
    return empty_dataframe(
        exports_df.sparkSession,
        sheet.cell_schema.add("valid_from", "date").add("valid_to", "date"),
    )
