"""Incrementally maintained tables whose update cost is proportional to the batch size.

Writes are append-only: a batch adds one segment to each partition it touches. Upserts and
aggregations are resolved at read time (merge-on-read). A partition is compacted once it has
accumulated too many segments.

Batch IDs increase monotonically and are committed together with the batch's rows. Writes are
therefore idempotent: a batch replayed after a restart is skipped if it was already applied.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from tallypost.functions.arguments import named
from tallypost.functions.numbers import floor_divide
from tallypost.functions.times import parts_since_epoch
from tallypost.operators.lookups import collect_bounded
from tallypost.operators.skew import salted_join
from tallypost.operators.spans import semi_join
from tallypost.scratch import materialize
from tallypost.sources.stored import MAX_PIECES, StoredTable, partition_value_as_string

DEFAULT_IDS_PER_RANGE = 1 << 22
DEFAULT_HASH_PARTITIONS = 16
MAX_PARTITIONS = 4_096

_BATCH = "_batch"
_DELETED = "_deleted"
_NEWEST = "_newest"


@dataclass(frozen=True)
class HashPartitioning:
    """Hash partitioning for keys with no useful ordering, such as digests."""

    column: str
    partitions: int = DEFAULT_HASH_PARTITIONS

    def partition(self) -> Column:
        return pmod(xxhash64(named(self.column)), min(self.partitions, MAX_PARTITIONS))


@dataclass(frozen=True)
class IdRangePartitioning:
    """Range partitioning by ID. IDs increase over time, so new rows go to the latest few partitions.

    Set ``width`` to roughly one day's worth of IDs. Ranges wrap around to bound the partition count.
    Non-numeric keys are hashed into a separate set of partitions.
    """

    column: str
    width: int = DEFAULT_IDS_PER_RANGE

    def partition(self) -> Column:
        range_partition = pmod(
            floor_divide(named(self.column).try_cast("long"), self.width),
            MAX_PARTITIONS,
        )
        return coalesce(
            range_partition, MAX_PARTITIONS + HashPartitioning(self.column).partition()
        )


@dataclass(frozen=True)
class TimeRangePartitioning:
    """Range partitioning by intervals of ``days`` UTC days. Ranges wrap around as in :class:`IdRangePartitioning`."""

    column: str
    days: int = 7

    def partition(self) -> Column:
        return pmod(
            floor_divide(parts_since_epoch("day", named(self.column)), self.days),
            MAX_PARTITIONS,
        )


PartitionLayout = HashPartitioning | IdRangePartitioning | TimeRangePartitioning


class IncrementalTable:
    """A :class:`StoredTable` with a fixed partition ``layout`` and idempotent appends keyed by batch ID."""

    def __init__(self, spark: SparkSession, path: str, layout: PartitionLayout) -> None:
        self.stored = StoredTable(spark, path)
        self.layout = layout
        stored_layout = self.stored.notes.get("layout", repr(layout))
        if stored_layout != repr(layout):
            raise ValueError(
                f"the table at {path} is laid out as {stored_layout}, not as {layout}"
            )

    @property
    def last_batch(self) -> int:
        """The ID of the last applied batch, or -1 if there is none."""
        return self.stored.notes.get("batch", -1)

    def has_applied(self, batch_id: int) -> bool:
        return batch_id <= self.last_batch

    def read(self) -> DataFrame:
        """Read the table, merging only the partitions that have multiple segments."""
        fragmented = self._in_pieces(2)
        compacted_df = self.stored.read(set(self.stored.partitions) - set(fragmented))
        return (
            compacted_df.unionByName(self.combine(self.stored.read(fragmented)))
            if fragmented
            else compacted_df
        )

    def last_batch_rows(self) -> DataFrame:
        """Return the rows appended by the last batch. Downstream tables use them as a change feed."""
        return self.stored.read(self.stored.notes["changed"], last_piece_only=True)

    def stored_rows_of(self, keys: DataFrame) -> DataFrame:
        """Semi-join the unmerged stored rows with ``keys`` on all of its columns.

        ``keys`` must include the layout column and be cheap to read. Non-matching partitions are pruned.
        """
        partitions = collect_bounded(
            keys.select(partition_value_as_string(self.layout.partition())).distinct(),
            2 * MAX_PARTITIONS,
        )
        return semi_join(
            self.stored.read(partition for (partition,) in partitions), keys
        )

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append rows unless this batch has already been applied."""
        if self.has_applied(batch_id):
            return
        if fragmented := self._in_pieces(MAX_PIECES):
            compacted_df = self.combine(self.stored.read(fragmented))
            self.stored.publish(
                self.stored.stage(compacted_df, self.layout.partition(), cluster=True),
                fragmented,
            )
        staged = self.stored.stage(rows, self.layout.partition(), cluster=True)
        self.stored.publish(
            staged,
            (),
            {
                "layout": repr(self.layout),
                "batch": batch_id,
                "changed": [*staged.folders],
            },
        )

    def add_distinct(self, rows: DataFrame, batch_id: int) -> None:
        """Deduplicate rows and append those not already in the table, using null-safe equality."""
        if self.has_applied(batch_id):
            return
        rows = rows.distinct()
        if self.stored.exists:
            rows = materialize(rows)
            rows = rows.subtract(self.stored_rows_of(rows))
        self.append(rows, batch_id)

    def combine(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple batches. The base implementation returns them unchanged."""
        return rows

    def _in_pieces(self, min_segments: int) -> Sequence[str]:
        return [
            partition
            for partition in self.stored.partitions
            if self.stored.pieces(partition) >= min_segments
        ]


class AggregateTable(IncrementalTable):
    """A table of aggregates. ``fold`` must give the same result in a single pass as over partial aggregates."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionLayout,
        fold: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, layout)
        self._fold = fold

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.append(self._fold(batch), batch_id)

    def read_changed(self) -> DataFrame:
        """Like :meth:`read`, but limited to the layout column values present in the last batch.

        Batches are pre-aggregated on write, so single-segment partitions need no further aggregation.
        """
        changed = set(self.stored.notes["changed"])
        fragmented = changed.intersection(self._in_pieces(2))
        keys = self.stored.read(fragmented, last_piece_only=True).select(
            named(self.layout.column)
        )
        return self.stored.read(changed - fragmented).unionByName(
            self.combine(self.stored_rows_of(keys))
        )

    def combine(self, rows: DataFrame) -> DataFrame:
        return self._fold(rows)


class UpsertTable(IncrementalTable):
    """A table keyed by the layout column, where each batch replaces all existing rows for its keys."""

    def upsert(
        self, batch: DataFrame, batch_id: int, deleted: DataFrame | None = None
    ) -> None:
        """Delete existing rows whose key appears in ``batch`` or ``deleted``, then insert the batch.

        Null keys never match, and duplicate keys within the batch are preserved.
        """
        rows = batch.withColumn(_DELETED, lit(False))
        if deleted is not None and self.stored.exists:
            rows = rows.unionByName(
                deleted.withColumn(_DELETED, lit(True)), allowMissingColumns=True
            )
        self.append(rows.withColumn(_BATCH, lit(batch_id).cast("long")), batch_id)

    def read(self) -> DataFrame:
        return super().read().filter(~col(_DELETED)).drop(_BATCH, _DELETED)

    def combine(self, rows: DataFrame) -> DataFrame:
        return self._newest(rows, nulls_match=False)

    def _newest(self, rows: DataFrame, nulls_match: bool) -> DataFrame:
        key = self.layout.column
        batch_range_df = rows.groupBy(named(key)).agg(
            F.min(_BATCH).alias(_BATCH), F.max(_BATCH).alias(_NEWEST)
        )
        updated_keys_df = batch_range_df.filter(col(_BATCH) < col(_NEWEST)).drop(_BATCH)
        joined_df = salted_join(
            rows.filter(~col(_DELETED)), updated_keys_df, [key], nulls_match=nulls_match
        )
        return joined_df.filter(
            col(_NEWEST).isNull() | (col(_NEWEST) == col(_BATCH))
        ).drop(_NEWEST)


class DerivedTable(UpsertTable):
    """A table derived per key from an :class:`AggregateTable`. Key matching is null-safe."""

    def follow(
        self, upstream: AggregateTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Recompute the keys changed by the last batch of ``upstream``. Must be called after every batch."""
        if not self.has_applied(upstream.last_batch):
            keys = upstream.last_batch_rows().select(named(upstream.layout.column))
            self.upsert(
                transform(upstream.read_changed()),
                upstream.last_batch,
                keys.toDF(self.layout.column),
            )

    def combine(self, rows: DataFrame) -> DataFrame:
        return self._newest(rows, nulls_match=True)
