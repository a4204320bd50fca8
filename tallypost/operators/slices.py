"""Range partitioning of large ordered groups into slices that each fit in a task.

Range boundaries are sampled and then embedded in the plan as literals. A row's slice therefore depends
only on its values: it is deterministic across scans and retries, and nothing needs to be materialized.
Poor boundaries cause skewed slices, but never an incorrect order. Boundaries store only a prefix of long
strings, unless more rows than a task should handle differ only after that prefix.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    collect_list,
    from_json,
    get,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType

from tallypost.functions.keys import sort_key
from tallypost.operators.skew import min_hot_rows, shuffle_tasks
from tallypost.scratch import materialize

SLICE = "_slice"
MAX_SLICES = 1 << 15

# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
_SLICES_PER_TASK = 16
_SAMPLED_ROWS_PER_SLICE = 256
_MAX_SAMPLED_ROWS = 1 << 18
_CUT_TEXT_LENGTH = 128
# This many leading columns usually all but determine the sort order, so only those need to be sampled.
_LEADING_COLUMNS = 2
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_PLACE = "_place"


def with_range_slice(
    df: DataFrame, order: Sequence[Column], condition: Column, rows: int
) -> DataFrame:
    """Add a ``_slice`` index that is non-decreasing in ``order`` (ascending, nulls last).

    Only rows matching ``condition`` are sliced; ``rows`` is their estimated count. All others go to slice 0.
    If too many rows tie on the full sort key, they are spread over several slices and the result is materialized.
    """
    spark = df.sparkSession
    tie_limit = max(
        min_hot_rows(spark),
        rows / min(shuffle_tasks(spark), MAX_SLICES // _SLICES_PER_TASK),
    )
    truncated_keys = _truncate_sort_keys(df, order)
    attempts = [(truncated_keys[:_LEADING_COLUMNS], False)] * (
        len(order) > _LEADING_COLUMNS
    )
    for columns, has_all_columns in [*attempts, (truncated_keys, True), (order, True)]:
        keyed_df = df.withColumn(_PLACE, when(condition, sort_key(columns)))
        bounds = _sample_cuts(keyed_df, rows)
        skewed_bounds = [
            bound
            for bound, n in Counter(bounds).items()
            if (n - 1) * rows / (len(bounds) + 1) >= tie_limit
        ]
        if not skewed_bounds:
            return _binary_search_boundaries(keyed_df, bounds).drop(_PLACE)
        if has_all_columns and _can_split_ties(keyed_df, bounds, order):
            break
    return materialize(
        _distribute_ties(_binary_search_boundaries(keyed_df, bounds), bounds).drop(
            _PLACE
        )
    )


def _truncate_sort_keys(df: DataFrame, order: Sequence[Column]) -> list[Column]:
    """Truncate long strings in the sort keys. Keys after such a string become null, so no two rows swap order."""
    columns, is_untruncated = [], lit(True)
    for column, field in zip(order, df.select(*order).schema):
        is_string = isinstance(field.dataType, StringType)
        columns.append(
            when(
                is_untruncated,
                substring(column, 1, _CUT_TEXT_LENGTH) if is_string else column,
            )
        )
        if is_string:
            is_untruncated &= column.isNull() | (length(column) < _CUT_TEXT_LENGTH)
    return columns


def _sample_cuts(placed: DataFrame, rows: int) -> list[str]:
    """Sample boundaries for a power-of-two number of evenly sized slices and return them in order as JSON.

    Only the boundaries are collected to the driver.
    """
    target_slices = min(
        shuffle_tasks(placed.sparkSession) * _SLICES_PER_TASK,
        math.isqrt(rows) // 8,
        MAX_SLICES,
    )
    num_slices = 1 << max(target_slices - 1, 1).bit_length()
    sample_size = min(num_slices * _SAMPLED_ROWS_PER_SLICE, _MAX_SAMPLED_ROWS)
    sample_df = (
        placed.select(_PLACE)
        .sample(min(1.0, sample_size / max(rows, 1)), seed=0)
        .agg(sort_array(collect_list(_PLACE)).alias("sample"))
    )

    def get_bound(index: Column) -> Column:
        return to_json(
            get("sample", (index / num_slices * array_size("sample")).cast("int")),
            _JSON_OPTIONS,
        )

    ((bounds,),) = sample_df.select(
        transform(sequence(lit(1), lit(num_slices - 1)), get_bound)
    ).collect()
    return [bound for bound in bounds if bound is not None]


def _can_split_ties(
    placed: DataFrame, bounds: Sequence[str], order: Sequence[Column]
) -> bool:
    """Check whether rows at each duplicate boundary tie on the full sort key, and so can go to any of its slices."""
    duplicate_bounds = _boundaries_as_literal(
        [bound for bound, n in Counter(bounds).items() if n > 1], placed
    )
    tie_groups = placed.filter(array_contains(duplicate_bounds, col(_PLACE))).groupBy(
        _PLACE
    )
    full_key_hash = xxhash64(sort_key(order))
    return (
        tie_groups.agg((F.min(full_key_hash) < F.max(full_key_hash)).alias("differ"))
        .filter("differ")
        .isEmpty()
    )


def _binary_search_boundaries(placed: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Set each row's slice to the number of boundaries below it, by binary search with one projection per bit."""
    placed = placed.withColumn(SLICE, lit(0))
    step = (len(bounds) + 1) // 2
    while step:
        is_above = get(
            _boundaries_as_literal(bounds[step - 1 :: 2 * step], placed), SLICE
        ) < col(_PLACE)
        placed = placed.withColumn(
            SLICE, col(SLICE) * 2 + when(is_above, 1).otherwise(0)
        )
        step //= 2
    return placed


def _distribute_ties(sliced_df: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Distribute rows equal to a duplicate boundary round-robin, using the empty slices between its copies."""
    bound_counts = Counter(bounds)
    slice_counts = from_json(
        lit(str([bound_counts[bound] for bound in bounds])), "array<int>"
    )
    is_tied = col(_PLACE) == get(_boundaries_as_literal(bounds, sliced_df), SLICE)
    offset = (monotonically_increasing_id() + spark_partition_id()) % get(
        slice_counts, SLICE
    )
    return sliced_df.withColumn(
        SLICE, col(SLICE) + when(is_tied, offset).otherwise(0).cast("int")
    )


def _boundaries_as_literal(bounds: Sequence[str], placed: DataFrame) -> Column:
    return from_json(
        lit(f"[{','.join(bounds)}]"),
        ArrayType(placed.schema[_PLACE].dataType),
        _JSON_OPTIONS,
    )
