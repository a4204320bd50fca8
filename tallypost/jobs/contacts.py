"""Contact dimension with one row per contact, updated incrementally as messages and receipts arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tallypost.jobs.history import StoredHistory
from tallypost.operators.dedupe import keep_first
from tallypost.plans.contacts import contact_messages, summarize_contacts
from tallypost.plans.history import history_from_aggregates
from tallypost.sources.incremental import (
    DEFAULT_HASH_PARTITIONS,
    DEFAULT_IDS_PER_RANGE,
    AggregateTable,
    HashPartitioning,
    UpsertTable,
)


class ContactDimension:
    """Maintains the contact dimension by propagating each batch through three tables.

    The history table, keyed by message id, identifies the affected messages and their current and previous contacts.
    The index table, keyed by contact, provides those contacts' other messages. Only the affected contacts are
    then re-aggregated and upserted into the dimension table (delete + insert).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ids_per_range: int = DEFAULT_IDS_PER_RANGE,
        partitions: int = DEFAULT_HASH_PARTITIONS,
    ) -> None:
        partitioning = HashPartitioning("contact_key", partitions)
        self._history = StoredHistory(spark, f"{path}/history", ids_per_range)
        self._index = AggregateTable(
            spark, f"{path}/index", partitioning, _get_latest_entries
        )
        self.table = UpsertTable(spark, f"{path}/contacts", partitioning)

    def merge(self, messages: DataFrame, statuses: DataFrame) -> None:
        """Finish any interrupted batch, then merge a new one. Merging the same rows again is idempotent."""
        self._follow_history()
        self._history.merge(messages, statuses)
        self._follow_history()

    def read(self) -> DataFrame:
        return self.table.read()

    def _follow_history(self) -> None:
        history = self._history.table
        batch_id = self._history.table.last_batch
        if not self._index.has_applied(batch_id):
            versions = history.stored_rows_of(history.last_batch_rows().select("id"))
            historical = contact_messages(history_from_aggregates(versions)).withColumn(
                "is_current", lit(False)
            )
            latest = contact_messages(
                history_from_aggregates(history.combine(versions))
            ).withColumn("is_current", lit(True))
            self._index.merge(
                historical.union(latest).withColumn("batch", lit(batch_id)), batch_id
            )
        if not self.table.has_applied(batch_id):
            affected_keys = (
                self._index.last_batch_rows().select("contact_key").distinct()
            )
            current_messages = self._index.combine(
                self._index.stored_rows_of(affected_keys)
            ).filter("is_current")
            self.table.upsert(
                summarize_contacts(current_messages), batch_id, deleted=affected_keys
            )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return keep_first(
        entries, ["contact_key", "original_id"], [desc("batch"), desc("is_current")]
    )
