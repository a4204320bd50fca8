"""Skew-tolerant window functions for groups of any size, including a whole table as one group.

A standard window sends each group to one task. Here, oversized groups are range-partitioned into
slices and the window runs per slice. The state a slice needs from the others (its row offset or the
adjacent boundary value) is one small row, which is broadcast.

``keys`` are column names, compared null-safely. ``order`` lists columns, all sorted ascending with
nulls last; ties should occur only between interchangeable rows. The input is read more than once,
so it must be deterministic, and building the plan triggers a job to detect hot keys. If the input
is expensive, pass a cheap scan as ``upstream``, with columns that form groups at least as large.
Detection then runs there first, and the input is materialized, once, only if hot keys are found.
Pass ``hot`` to skip detection when the hot keys are already known.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from tallypost.functions.arguments import ColumnLike, all_of, as_column, named
from tallypost.functions.keys import sort_key
from tallypost.operators.skew import HotKeys, find_hot_keys
from tallypost.operators.slices import SLICE, with_range_slice
from tallypost.scratch import materialize

_CARRY, _CARRY_TO = "_carry", "_carry_to"


def ascending(*columns: ColumnLike) -> list[Column]:
    """Return ascending sort expressions with nulls last."""
    return [as_column(column).asc_nulls_last() for column in columns]


def descending(*columns: ColumnLike) -> list[Column]:
    """Return descending sort expressions with nulls first."""
    return [as_column(column).desc_nulls_first() for column in columns]


def in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    upstream: DataFrame | None = None,
    hot: HotKeys | None = None,
) -> OrderedGroups:
    """Prepare the groups of ``df`` for one of the window functions of :class:`OrderedGroups`."""
    key_columns, order = [named(key) for key in keys], [
        as_column(column) for column in order
    ]
    if not keys:
        return OrderedGroups(
            with_range_slice(df, order, lit(True), df.count()), [], order
        )
    if hot is None:
        hot = (
            find_hot_keys(df, keys)
            if upstream is None
            else find_hot_keys(upstream, upstream.columns)
        )
        if hot and upstream is not None:
            df = materialize(df)
            hot = find_hot_keys(df, keys)
    if hot:
        hash_prefix = [xxhash64(*key_columns)] if len(hot.hashes) > 1 else []
        df = with_range_slice(
            df, [*hash_prefix, *order], hot.contain(key_columns), hot.rows
        )
    return OrderedGroups(df, keys, order, hot)


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows, with large groups split into slices. Each method adds the column ``name``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column]
    hot: HotKeys = HotKeys()

    def with_row_number(self, name: str) -> DataFrame:
        """Add a 1-based, 64-bit row number within each group."""
        numbered = self.rows.withColumn(
            name, row_number().over(self._window).cast("long")
        )
        if not self._is_sliced:
            return numbered
        with_carry = self._with_carry(
            numbered,
            F.count("*"),
            lambda count, window: F.sum(count).over(window) - count,
        )
        return with_carry.withColumn(name, named(name) + coalesce(_CARRY, lit(0))).drop(
            _CARRY
        )

    def with_previous(self, name: str, value: ColumnLike) -> DataFrame:
        """Add the previous row's ``value`` (lag), or null for a group's first row.

        Pass a struct to fetch several columns, or to distinguish a first row from one that follows a null.
        """
        return self._with_neighbour(name, as_column(value), lag, max_by)

    def with_next(self, name: str, value: ColumnLike) -> DataFrame:
        """Add the next row's ``value`` (lead), or null for a group's last row."""
        return self._with_neighbour(name, as_column(value), lead, min_by)

    def with_last_seen(self, name: str, value: ColumnLike) -> DataFrame:
        """Add the last non-null ``value`` from preceding rows. On a union of two tables, this is an as-of join."""

        def last_preceding(column: Column, window: WindowSpec) -> Column:
            return last(column, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        value = as_column(value)
        filled = self.rows.withColumn(name, last_preceding(value, self._window))
        if not self._is_sliced:
            return filled
        last_in_slice = max_by(value, when(value.isNotNull(), sort_key(self.order)))
        with_carry = self._with_carry(filled, last_in_slice, last_preceding)
        return with_carry.withColumn(name, coalesce(named(name), _CARRY)).drop(_CARRY)

    @property
    def _is_sliced(self) -> bool:
        return bool(self.hot) or not self.keys

    @property
    def _window(self) -> WindowSpec:
        partition_keys = [*self.keys, SLICE] if self._is_sliced else self.keys
        return Window.partitionBy(*map(named, partition_keys)).orderBy(
            *ascending(*self.order)
        )

    def _with_neighbour(
        self,
        name: str,
        value: Column,
        shift: Callable[[Column], Column],
        edge_agg: Callable[[Column, Column], Column],
    ) -> DataFrame:
        if not self._is_sliced:
            return self.rows.withColumn(name, shift(value).over(self._window))
        non_null_struct = struct(value.alias("value"))
        shifted = self.rows.withColumn(name, shift(non_null_struct).over(self._window))
        boundary_value = edge_agg(non_null_struct, sort_key(self.order))
        with_carry = self._with_carry(
            shifted, boundary_value, lambda column, window: shift(column).over(window)
        )
        return with_carry.withColumn(name, coalesce(named(name), _CARRY)["value"]).drop(
            _CARRY
        )

    def _with_carry(
        self,
        result: DataFrame,
        summary: Column,
        carry_fn: Callable[[Column, WindowSpec], Column],
    ) -> DataFrame:
        """Add each slice's carry-over value, computed from the ``summary`` aggregates of its group's other slices.

        There is one summary row per slice, plus at most one per hot key. This bounds the size of both
        the window over the summaries and the broadcast, regardless of the input row count.
        """
        key_columns = [named(key) for key in self.keys]
        join_keys = [*self.keys, SLICE]
        sliced = (
            self.rows.filter(self.hot.contain(key_columns)) if self.hot else self.rows
        )
        group_window = Window.partitionBy(*key_columns or [col(SLICE) >= 0]).orderBy(
            SLICE
        )
        carry_values = (
            sliced.groupBy(*key_columns, SLICE)
            .agg(summary.alias(_CARRY))
            .select(
                struct(*key_columns, SLICE).alias(_CARRY_TO),
                carry_fn(col(_CARRY), group_window).alias(_CARRY),
            )
        )
        join_condition = all_of(
            named(column).eqNullSafe(col(_CARRY_TO)[column]) for column in join_keys
        )
        return result.join(broadcast(carry_values), join_condition, "left").drop(
            _CARRY_TO, SLICE
        )
