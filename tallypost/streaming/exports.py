"""Streaming ingestion of export files from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallypost.jobs.archive import ExportArchive
from tallypost.sources.landing import LandingZone
from tallypost.sources.schemas import Sheet
from tallypost.streaming.live import StreamingTable


class StreamingExportArchive(StreamingTable):
    """An :class:`ExportArchive` streamed from ``landing``. An export becomes visible once fully ingested."""

    def __init__(
        self, spark: SparkSession, path: str, sheet: Sheet, landing: LandingZone
    ) -> None:
        super().__init__(path)
        self.archive = ExportArchive(spark, f"{self.path}/archive", sheet)
        self._landing = landing

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return raw_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.archive.append(batch_df, batch_id)
        self.archive.show_complete(self._landing)

    def read(self) -> DataFrame:
        return self.archive.loaded()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, publish completed exports and return the result.

        An export may be marked complete after its last file was read, which does not trigger a micro-batch.
        """
        super().catch_up(*streams)
        self.archive.show_complete(self._landing)
        return self.read()
