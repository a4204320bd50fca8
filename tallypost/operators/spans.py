"""Filter a large table by a set of ids or other keys before it is shuffled."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, shiftright

from tallypost.functions.arguments import all_of, any_of, named
from tallypost.operators.lookups import RowLimitExceeded, collect_bounded
from tallypost.operators.skew import salted_join

MAX_SPANS = 32
MAX_BROADCAST_IDS = 1_000_000
# Ids are first grouped into blocks of 2**24 consecutive values.
_BLOCK_BITS = 24
_MAX_BLOCKS = 100_000

Span = tuple[int, int]
_EVERY_ID = (-(1 << 63), (1 << 63) - 1)


@dataclass(frozen=True)
class IdRangeFilter:
    """Ranges (``spans``) covering a set of ids, plus the ``ids`` themselves if small enough to broadcast."""

    spans: list[Span]
    has_null: bool
    ids: DataFrame | None = None

    def narrow(self, df: DataFrame, column: str) -> DataFrame:
        """Keep all rows of the covered ids without a shuffle. Other ids may also pass, each with all its rows."""
        key = named(column)
        in_ranges = any_of(key.between(low, high) for low, high in self.spans)
        filtered_df = df.filter(
            in_ranges | key.isNull() if self.has_null else in_ranges
        )
        if self.ids is None:
            return filtered_df
        covered_ids = self.ids.select(coalesce("id", lit(0)).alias("_covered"))
        return filtered_df.join(
            broadcast(covered_ids),
            coalesce(key, lit(0)) == col("_covered"),
            "left_semi",
        )


def build_id_range_filter(df: DataFrame, column: str) -> IdRangeFilter:
    """Build a range filter covering a column's integer ids, treating null as an id.

    Ids increase over time, so recent ones are clustered in a few files and range predicates enable file skipping.
    """
    ids = df.select(named(column).alias("id"))
    per_block = ids.groupBy(shiftright("id", _BLOCK_BITS))
    try:
        blocks = collect_bounded(
            per_block.agg(F.min("id"), F.max("id"), count("*")), _MAX_BLOCKS
        )
    except RowLimitExceeded:
        return IdRangeFilter([_EVERY_ID], has_null=True)
    ranges = sorted((low, high) for block, low, high, _ in blocks if block is not None)
    can_broadcast = sum(row_count for *_, row_count in blocks) <= MAX_BROADCAST_IDS
    return IdRangeFilter(
        _merge_spans(ranges), len(ranges) < len(blocks), ids if can_broadcast else None
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``, using null-safe equality.

    ``keys`` should be narrow and cheap to count. If it is small enough to broadcast, ``rows`` is not shuffled.
    """
    if keys.count() > MAX_BROADCAST_IDS:
        return salted_join(
            rows, keys.distinct(), keys.columns, "left_semi", nulls_match=True
        )
    lookup_df = keys.toDF(
        *(f"_wanted_{position}" for position in range(len(keys.columns)))
    )
    condition = all_of(
        named(name).eqNullSafe(col(alias))
        for name, alias in zip(keys.columns, lookup_df.columns)
    )
    return rows.join(broadcast(lookup_df), condition, "left_semi")


def _merge_spans(ranges: list[Span]) -> list[Span]:
    """Merge sorted ranges across the smallest gaps until at most :data:`MAX_SPANS` remain."""
    if len(ranges) <= MAX_SPANS:
        return ranges
    gaps = [(left[1], right[0]) for left, right in zip(ranges, ranges[1:])]
    widest_gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_SPANS - 1])
    bounds = [
        ranges[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        ranges[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))
