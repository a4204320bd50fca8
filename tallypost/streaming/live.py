"""Base class for streaming tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamingTable(ABC):
    """Tables written by a single streaming query and stored under ``path`` along with its checkpoint.

    After a restart, Spark may replay the last micro-batch with the same batch ID, so :meth:`apply`
    must be idempotent for every table.
    """

    def __init__(self, path: str) -> None:
        self.path = path.rstrip("/")

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into one stream containing only the data the tables need."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of prepared rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query with trigger interval ``every``, such as ``"5 minutes"``.

        Without an interval, the query processes all available input and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.apply)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{self.path}/checkpoint")

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()
