"""Audit log that records each issue once, with the time of the run that first detected it."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    shiftright,
    struct,
)

from tallypost.functions.keys import rows_checksum
from tallypost.functions.times import as_utc
from tallypost.operators.spans import semi_join
from tallypost.plans.audit import AUDITED_FIELDS, build_audit_entries
from tallypost.plans.duplicates import time_bucket
from tallypost.plans.history import message_history
from tallypost.scratch import materialize
from tallypost.sources.stored import MAX_PIECES, StoredTable

# Changes are detected and audited in blocks of 2**8 consecutive message ids.
_ID_BLOCK_BITS = 8
_PROGRESS = "audited_until"


class AuditLog:
    """Append-only audit table. Each run's entries and run time are committed atomically."""

    def __init__(self, table: StoredTable) -> None:
        self._table = table

    @property
    def audited_until(self) -> datetime | None:
        """The latest run time of :meth:`audit_new_rows`, whether or not it found any issues."""
        watermark = self._table.notes.get(_PROGRESS)
        return datetime.fromisoformat(watermark) if watermark else None

    def read(self) -> DataFrame:
        return self._table.read()

    def add(self, entries: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Append entries whose ``audit_id`` is not yet logged. Only logged ids that match an entry are shuffled."""
        if sum(map(self._table.pieces, self._table.partitions)) >= MAX_PIECES:
            self._table.replace(self.read().orderBy("audit_id"))
        if self._table.exists:
            entries = materialize(entries)
            existing_ids = semi_join(
                self.read().select("audit_id"), entries.select("audit_id")
            )
            entries = entries.join(existing_ids, "audit_id", "left_anti")
        self._table.append(entries, notes=notes)

    def audit_new_rows(
        self, messages: DataFrame, statuses: DataFrame, run_time: datetime
    ) -> None:
        """Incrementally audit data that changed since the last run, logging the same entries as a full audit.

        Rows can arrive weeks late or be updated without a new timestamp, so no time column works as a
        watermark. Instead, changes are detected with a checksum per id block and per time bucket, which
        requires a scan but no row-level shuffle. Checksums are written last, so an interrupted run is safe to retry.
        """
        checksum_table = StoredTable(self._table.spark, f"{self._table.path}/audited")
        checksums = materialize(_compute_block_checksums(messages, statuses))
        duplicate_candidates = messages
        if checksum_table.exists:
            all_checksums = checksums.union(checksum_table.read())
            changed = materialize(
                all_checksums.groupBy(*all_checksums.columns)
                .count()
                .filter("count = 1")
            )
            # Duplicates can span adjacent time buckets, so include the previous and next buckets.
            time_buckets = changed.filter("kind = 'slot'").select(
                explode(expr("sequence(block - 1, block + 1)"))
            )
            id_blocks = changed.filter("kind != 'slot'").select("block")
            duplicate_candidates = _filter_to_blocks(
                messages, time_bucket(), time_buckets
            )
            messages = _filter_to_blocks(messages, _id_block("id"), id_blocks)
            statuses = _filter_to_blocks(statuses, _id_block("message_id"), id_blocks)

        run_time = as_utc(run_time)
        entries = build_audit_entries(
            duplicate_candidates,
            message_history(messages, statuses, AUDITED_FIELDS),
            run_time,
        )
        self.add(
            entries,
            {_PROGRESS: max(run_time, self.audited_until or run_time).isoformat()},
        )
        checksum_table.replace(checksums)


def _compute_block_checksums(messages: DataFrame, statuses: DataFrame) -> DataFrame:
    def checksum_by_block(rows: DataFrame, **block_exprs: Column) -> DataFrame:
        block_keys = (
            struct(lit(kind).alias("kind"), block.alias("block"))
            for kind, block in block_exprs.items()
        )
        exploded_df = rows.select(struct("*").alias("row"), inline(array(*block_keys)))
        fields = [col("row")[name] for name in rows.columns]
        return exploded_df.groupBy("kind", "block").agg(
            rows_checksum(fields).alias("checksum")
        )

    receipts = statuses.select("message_id", "status", "timestamp")
    return checksum_by_block(
        messages, versions=_id_block("id"), slot=time_bucket()
    ).union(checksum_by_block(receipts, receipts=_id_block("message_id")))


def _id_block(column: str) -> Column:
    return shiftright(column, _ID_BLOCK_BITS)


def _filter_to_blocks(
    rows: DataFrame, block: Column, blocks_df: DataFrame
) -> DataFrame:
    return semi_join(rows.withColumn("_block", block), blocks_df.toDF("_block")).drop(
        "_block"
    )
