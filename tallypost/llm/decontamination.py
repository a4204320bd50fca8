"""Detect exact and approximate matches of benchmark test items in training documents.

By the pigeonhole principle, if an item is split into k + 1 segments and occurs with at most k edits,
at least one segment matches exactly. Exact segment matches therefore identify every candidate
position, and edit distance is computed only for those candidates.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    size,
    transform,
    xxhash64,
)

from tallypost.llm.documents import map_text_batches, identity, text_or_empty
from tallypost.llm.runtime import checkpoint_and_clean_shuffle
from tallypost.llm.words import Words, find_hashes, concat_ranges

# Bytes of benchmark items per broadcast index. A larger benchmark requires multiple passes over the documents.
SHARD_BYTES = 16_000_000
# Longer segments are looked up by a prefix of this many words, which still finds every occurrence.
_MAX_KEY_WORDS = 8

_LEAKS_TYPE = "array<struct<item_id: long, distance: int, stop: long, short: boolean>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("distance", pa.int32()),
            ("stop", pa.int64()),
            ("short", pa.bool_()),
        ]
    )
)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    max_error_rate: float = 0.25,
    min_words: int = 8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``leaks``: the ``benchmark`` items (``item_id``, ``text``) that it contains.

    Texts are compared as alphanumeric words, ignoring case, punctuation and whitespace. An item of
    n words has leaked if a span of the document differs from it by at most
    ``floor(max_error_rate * n)`` word insertions, deletions or substitutions. Each leak has the
    ``item_id``, the minimum edit ``distance``, and the exclusive end offset, in words, of the first
    best-matching span (``stop``). The list is sorted and deduplicated.

    Items shorter than ``min_words`` must match exactly. They may match by chance, so they are reported
    separately in ``short_leaks``. Null items and items with no words match nothing. An uncontaminated,
    empty or null text gets two empty lists. Each row is evaluated on its own text.
    """
    sharded = _ShardedBenchmark(benchmark, max_error_rate, min_words, shard_bytes)
    if len(sharded.shards) == 1:
        return _split_short_leaks(
            documents.select("doc_id", array_distinct(sharded.leaks(0)).alias("leaks"))
        )

    def find_shard_leaks(shard: int) -> DataFrame:
        return checkpoint_and_clean_shuffle(
            documents.select(
                identity().alias("identity"),
                explode(sharded.leaks(shard)).alias("leak"),
            )
        )

    leaks_df = reduce(DataFrame.union, map(find_shard_leaks, sharded.shards))
    doc_leaks_df = checkpoint_and_clean_shuffle(
        leaks_df.groupBy("identity").agg(collect_set("leak").alias("leaks"))
    )
    joined_df = documents.select("doc_id", identity().alias("identity")).join(
        doc_leaks_df, "identity", "left"
    )
    return _split_short_leaks(
        joined_df.select(
            "doc_id", coalesce("leaks", array().cast(_LEAKS_TYPE)).alias("leaks")
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    max_error_rate: float = 0.25,
    min_words: int = 8,
    shard_bytes: int = SHARD_BYTES,
    *,
    keep_short_leaks: bool = False,
) -> DataFrame:
    """Return the full rows in which :func:`find_leaks` finds no leaks. Duplicate rows are all kept or all dropped.

    With ``keep_short_leaks``, matches of short items are ignored. Use this when those items are common phrases.
    """
    sharded = _ShardedBenchmark(benchmark, max_error_rate, min_words, shard_bytes)
    for shard in sharded.shards:
        leaks = (
            F.filter(sharded.leaks(shard), lambda leak: ~leak["short"])
            if keep_short_leaks
            else sharded.leaks(shard)
        )
        documents = (
            checkpoint_and_clean_shuffle(documents) if shard else documents
        ).filter(size(leaks) == 0)
    return documents


def _split_short_leaks(doc_leaks_df: DataFrame) -> DataFrame:
    """Sort each row's ``leaks`` and move matches of short items to ``short_leaks``."""

    def select_leaks(short: bool) -> Column:
        leaks = F.filter("leaks", lambda leak: leak["short"] == short)
        return array_sort(transform(leaks, lambda leak: leak.dropFields("short")))

    return doc_leaks_df.select(
        "doc_id",
        select_leaks(short=False).alias("leaks"),
        select_leaks(short=True).alias("short_leaks"),
    )


def find_best_match(pattern: Sequence[int], text: Iterable[int]) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the end of the first such span.

    Uses the bit-vector algorithm of Myers (1999), which stores a column of the distance matrix as bitmasks
    of its positive and negative vertical deltas. Python's arbitrary-precision integers allow any pattern length.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for stop, symbol in enumerate(text, start=1):
        eq_mask = symbol_masks.get(symbol, 0) | vertical_neg
        diagonal_zero = (
            ((eq_mask & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | eq_mask
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_mask) - bool(
            horizontal_neg & last_row_mask
        )
        vertical_pos = (
            horizontal_neg << 1 | ~(diagonal_zero | horizontal_pos << 1)
        ) & full_mask
        vertical_neg = diagonal_zero & horizontal_pos << 1 & full_mask
        best = min(best, (distance, stop))
    return best


class PieceIndex:
    """An index of benchmark item segments, sorted by fingerprint."""

    def __init__(self, items: pa.Table, max_error_rate: float, min_words: int) -> None:
        words = Words.normalised(items["text"].combine_chunks())
        self._item_ids = items["item_id"].to_pylist()
        self._symbols = words.hashes()
        self._bounds = words.bounds
        self._short = words.per_text < min_words
        self._budgets = np.where(
            self._short, 0, np.floor(words.per_text * max_error_rate)
        ).astype(np.int64)

        n_segments = np.where(words.per_text > 0, self._budgets + 1, 0)
        item_indices = np.repeat(np.arange(len(items)), n_segments)
        segment_indices = concat_ranges(np.zeros_like(n_segments), n_segments)
        starts, stops = (
            boundary * words.per_text[item_indices] // n_segments[item_indices]
            for boundary in (segment_indices, segment_indices + 1)
        )
        lengths = np.minimum(stops - starts, _MAX_KEY_WORDS)
        keys = words.fingerprints(words.bounds[item_indices] + starts, lengths)
        sort_order = np.argsort(keys)
        self._keys = keys[sort_order]
        self._items = item_indices[sort_order]
        self._starts = starts[sort_order]
        self._lengths = np.unique(lengths).tolist()

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the leaks found in each text."""
        words = Words.normalised(texts)
        hits = defaultdict(list)
        for length in self._lengths:
            starts = words.phrase_starts(length)
            matched, key_starts = find_hashes(
                words.fingerprints(starts, length), self._keys
            )
            key_stops = np.searchsorted(self._keys, self._keys[key_starts], "right")
            for start, *key_range in zip(
                starts[matched].tolist(), key_starts.tolist(), key_stops.tolist()
            ):
                hits[words.text_of[start]].append((start, slice(*key_range)))
        leaks = [
            (
                list(self._verify(words, text_index, hits[text_index]))
                if text_index in hits
                else []
            )
            for text_index in range(len(texts))
        ]
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _verify(
        self, words: Words, text_index: int, hits: list[tuple[int, slice]]
    ) -> Iterator[tuple]:
        candidate_starts = defaultdict(set)
        for start, segments in hits:
            for item_index, offset in zip(
                self._items[segments].tolist(), self._starts[segments].tolist()
            ):
                candidate_starts[item_index].add(start - offset)
        text_start, text_stop = words.bounds[text_index : text_index + 2].tolist()
        for item_index, positions in candidate_starts.items():
            pattern = self._symbols[
                self._bounds[item_index] : self._bounds[item_index + 1]
            ].tolist()
            max_edits = self._budgets[item_index]
            matches = []
            for start, stop in _merge_candidate_windows(
                sorted(positions), max_edits, len(pattern) + max_edits
            ):
                start = max(start, text_start)
                stop = min(stop, text_stop)
                distance, match_end = find_best_match(
                    pattern, words.fingerprints(np.arange(start, stop), 1).tolist()
                )
                matches.append((distance, start + match_end - text_start))
            if min(matches)[0] <= max_edits:
                yield self._item_ids[item_index], *min(matches), bool(
                    self._short[item_index]
                )


def _merge_candidate_windows(
    positions: Sequence[int], before: int, after: int
) -> Iterator[tuple[int, int]]:
    """Yield the windows around the sorted ``positions``, merging any that overlap."""
    start = positions[0]
    for position, next_position in zip(positions, [*positions[1:], math.inf]):
        if next_position - before > position + after:
            yield start - before, position + after
            start = next_position


class _ShardedBenchmark:
    """A benchmark hash-partitioned into ``shards`` that are small enough to broadcast."""

    def __init__(
        self,
        benchmark: DataFrame,
        max_error_rate: float,
        min_words: int,
        shard_bytes: int,
    ) -> None:
        if not 0 <= max_error_rate < 1:
            raise ValueError("the share of errors must be at least 0 and below 1")
        self._error_share = max_error_rate
        self._min_words = min_words
        text = make_valid_utf8(text_or_empty()).alias("text")
        self._items = benchmark.select(col("item_id").cast("long"), text).distinct()
        n_bytes = self._items.agg(F.sum(octet_length("text") + 8)).first()[0]
        self.shards = range(math.ceil((n_bytes or 1) / shard_bytes))

    def leaks(self, shard: int) -> Column:
        """Broadcast one shard's index and return a column with that shard's leaks in each document."""
        spark = self._items.sparkSession
        shard_df = self._items.filter(
            pmod(xxhash64("item_id", "text"), lit(len(self.shards))) == shard
        )
        index = spark.sparkContext.broadcast(
            PieceIndex(shard_df.toArrow(), self._error_share, self._min_words)
        )
        return map_text_batches(
            spark, lambda texts: index.value.search(texts), _LEAKS_TYPE
        )
