"""Bin-pack document pieces into as few training sequences as possible, with a provable lower bound.

Pieces are hash-partitioned, and each partition is packed with best-fit decreasing. Lower bounds from
dual feasible functions then either certify a partition's sequence count or show an optimality gap.
Partitions with a gap release all their underfilled sequences; the others release only their least
filled one. In each *exchange* round, released sequences are repartitioned and repacked, and the new
packing is accepted if it uses fewer sequences. This repeats until the overall packing reaches its
lower bound or a round brings no improvement.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallypost.llm.documents import temp_column_name
from tallypost.llm.runtime import prepare_workers, checkpoint_and_clean_shuffle
from tallypost.llm.words import offsets

# Maximum number of steps in the candidate staircase functions.
_MAX_STEPS = 20

_PLACEMENT_SCHEMA = "partition long, key long, length long, sequence_id long, offset long, lower_bound long, offered boolean"


@dataclass(frozen=True)
class PackingResult:
    """The packed ``pieces``, the number of ``sequences`` used, and a ``lower_bound`` on that number for any packing.

    ``certificates`` has the ``sequences`` and ``lower_bound`` of each partition after each zero-based ``exchange`` round.
    """

    pieces: DataFrame
    sequences: int
    lower_bound: int
    certificates: DataFrame


def pack_sequences(
    pieces: DataFrame,
    max_tokens: int = 4096,
    partition_pieces: int = 50_000,
    max_exchanges: int = 6,
) -> PackingResult:
    """Assign each row a ``sequence_id`` and the ``offset`` at which its ``length`` tokens start in that sequence.

    Pieces are laid out contiguously from offset 0, and no sequence exceeds ``max_tokens``. Packing uses
    only the lengths, with about ``partition_pieces`` pieces per task; other columns are passed through.
    Duplicate rows are each placed separately. Raises ``ValueError`` if a length is null, below 1 or
    above ``max_tokens``.
    """
    prepare_workers(pieces.sparkSession)
    key_col = temp_column_name()
    pieces = checkpoint_and_clean_shuffle(
        pieces.drop("sequence_id", "offset").withColumn(
            key_col, monotonically_increasing_id()
        )
    )
    histogram = _histogram(pieces, max_tokens)
    weights = best_dual_feasible_weights(histogram)
    global_lower_bound = lower_bound(histogram, weights)

    def repack(table):
        return _repack_partition(table, weights)

    pending = pieces.selectExpr(
        f"{key_col} AS key",
        "CAST(length AS long) AS length",
        f"{key_col} AS sequence_id",
    )
    n_sequences = n_pending = int(histogram.sum())
    finalised = []
    certificates = []
    total_finalised = 0
    for exchange in range(max_exchanges + 1):
        n_partitions = max(1, math.ceil(n_pending / partition_pieces))
        partitioned = pending.withColumn(
            "partition", pmod(xxhash64("sequence_id", lit(exchange)), lit(n_partitions))
        )
        packed = checkpoint_and_clean_shuffle(
            partitioned.groupBy("partition").applyInArrow(repack, _PLACEMENT_SCHEMA)
        )
        pending = packed.filter("offered")
        finalised.append(packed.filter("NOT offered"))

        is_first = col("offset") == 0
        is_released = col("offered")
        by_partition = packed.groupBy(
            lit(exchange).alias("exchange"), "partition", "lower_bound"
        )
        certificates.append(by_partition.agg(count_if(is_first).alias("sequences")))
        n_packed, n_finalised, n_pending = packed.agg(
            *map(count_if, [is_first, is_first & ~is_released, is_released])
        ).first()
        prev_n_sequences = n_sequences
        n_sequences = total_finalised + n_packed
        total_finalised = total_finalised + n_finalised
        if n_partitions == 1 or n_sequences in (global_lower_bound, prev_n_sequences):
            break

    placements = reduce(DataFrame.union, finalised, pending).select(
        col("key").alias(key_col), "sequence_id", "offset"
    )
    return PackingResult(
        pieces.join(placements, key_col).drop(key_col),
        n_sequences,
        global_lower_bound,
        reduce(DataFrame.union, certificates),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into training rows with ``sequence_id``, ``token_ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate(
                "parts.token_ids", lit(b""), lambda acc, tokens: concat(acc, tokens)
            ).alias("token_ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin id. Items are placed longest first into the fullest bin that fits them."""
    bin_ids = np.empty(len(lengths), np.int64)
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(residuals, length)
        if best_fit_idx == len(residuals):
            residual = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            residual = residuals[best_fit_idx]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_idx]
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
        bin_ids[item_idx] = bin_id
    return bin_ids


def best_dual_feasible_weights(histogram: np.ndarray) -> np.ndarray:
    """Return the dual feasible function with the tightest lower bound, as a weight for each length up to the capacity.

    ``histogram`` holds the item count for each length. Under a dual feasible function, the total weight
    of any items that fit in one bin is at most the weight of a full bin. The candidates are the identity
    and the staircase functions of Fekete and Schepers (2001), each tried with every threshold: items
    shorter than the threshold get weight zero, and items longer than the capacity minus the threshold
    get the weight of a full bin.
    """
    capacity = len(histogram) - 1
    lengths = np.arange(capacity + 1)
    thresholds = np.arange((capacity + 1) // 2 + 1)
    n_large = histogram.sum() - offsets(histogram)[capacity - thresholds + 1]

    def build_staircase(n_steps: int) -> np.ndarray:
        step, remainder = np.divmod(lengths * (n_steps + 1), capacity)
        return np.where(remainder == 0, lengths * n_steps, step * capacity)

    def apply_best_threshold(weights: np.ndarray) -> np.ndarray:
        prefix_sums = offsets(histogram * weights)
        full_bin_weight = weights[capacity]
        threshold = np.argmax(
            n_large * full_bin_weight
            + prefix_sums[capacity - thresholds + 1]
            - prefix_sums[thresholds]
        )
        return np.select(
            [lengths < threshold, lengths > capacity - threshold],
            [0, full_bin_weight],
            weights,
        )

    candidates = map(
        apply_best_threshold, [lengths, *map(build_staircase, range(1, _MAX_STEPS + 1))]
    )
    return max(
        candidates,
        key=lambda weights: Fraction(int(histogram @ weights), int(weights[capacity])),
    )


def lower_bound(histogram: np.ndarray, weights: np.ndarray | None = None) -> int:
    """Return a lower bound on the number of bins needed. ``weights`` defaults to the best dual feasible weights."""
    weights = best_dual_feasible_weights(histogram) if weights is None else weights
    return math.ceil(Fraction(int(histogram @ weights), int(weights[-1])))


def _histogram(pieces: DataFrame, max_tokens: int) -> np.ndarray:
    valid_length = when(col("length").between(1, max_tokens), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have between 1 and {max_tokens} tokens"
        )
    return np.array([counts.get(length, 0) for length in range(max_tokens + 1)])


def _repack_partition(table: pa.Table, weights: np.ndarray) -> pa.Table:
    """Repack a partition if that saves sequences, compute its lower bound, and flag released pieces as ``offered``.

    The optimality gap uses the corpus-wide ``weights`` because they are additive across partitions:
    a partition that meets this bound contributes less than one sequence to the global gap.
    """
    table = table.sort_by("key")
    capacity = len(weights) - 1
    keys = table["key"].to_numpy()
    lengths = table["length"].to_numpy()
    prev_bin_ids = np.unique(table["sequence_id"].to_numpy(), return_inverse=True)[1]
    bin_ids = min(prev_bin_ids, best_fit_decreasing(lengths, capacity), key=np.max)
    bin_loads = np.bincount(bin_ids, lengths)
    piece_counts = np.bincount(bin_ids)
    histogram = np.bincount(lengths, minlength=capacity + 1)
    underfilled_bins = np.argsort(bin_loads, kind="stable")[
        : np.count_nonzero(bin_loads < capacity)
    ]
    released_bins = (
        underfilled_bins
        if len(bin_loads) > lower_bound(histogram, weights)
        else underfilled_bins[:1]
    )

    order = np.argsort(bin_ids, kind="stable")
    keys = keys[order]
    lengths = lengths[order]
    bin_ids = bin_ids[order]
    first_piece_idx = offsets(piece_counts)[bin_ids]
    token_offsets = offsets(lengths)[:-1]
    return pa.table(
        {
            "partition": table["partition"],
            "key": keys,
            "length": lengths,
            "sequence_id": keys[first_piece_idx],
            "offset": token_offsets - token_offsets[first_piece_idx],
            "lower_bound": np.full(len(keys), lower_bound(histogram)),
            "offered": np.isin(bin_ids, released_bins),
        }
    )
