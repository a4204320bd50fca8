"""Exact substring deduplication of a corpus using Aho-Corasick automata.

A single automaton of all duplicate passages would not fit on one machine, and scanning every
document with many automata would take quadratic time. The automata are therefore partitioned like
the documents, and each block compiles only the passages that can occur in it:

1. All window fingerprints are grouped by hash. For each duplicate fingerprint, its block of
   documents is assigned a peer block that also contains it.
2. Each block selects enough of its duplicate windows to cover them all, and requests their text
   from the peer blocks.
3. Each block compiles the returned passages and scans all its documents with the automata, which
   find every exact match.

Only step 3 removes words, so a fingerprint collision can never remove unique text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallypost.llm.blocks import (
    LOOKUP_RESULT_SCHEMA,
    Block,
    BlockedCorpus,
    flatten_keys,
    build_lookup_results,
    lookup_values_in_key_order,
    key_counts,
)
from tallypost.llm.runtime import checkpoint_and_clean_shuffle
from tallypost.llm.words import (
    Words,
    find_hashes,
    offsets,
    concat_ranges,
    run_lengths,
    sort_hashes,
)

# Maximum total passage words per automaton. Each word uses about 300 bytes.
AUTOMATON_WORDS = 350_000

_CHARS_PER_WORD = 3
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, stop: long>>, text string"


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, ``removed`` spans and deduplicated ``text``.

    Words are split on whitespace and compared without normalisation. A word is removed if it is in
    a sequence of ``window`` words that also starts at another position, in the same document or a
    different one. All occurrences are removed, including the first. Spans are zero-based word
    offsets with an exclusive ``stop``. The remaining words are joined by single spaces.

    No words are removed from texts shorter than ``window`` words, including empty or null ones.
    Passages in duplicate rows count as repeats. Ids are not compared, so they may be null or duplicated.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = BlockedCorpus.of(documents)
    window_hashes = blocks.explode(
        lambda block: _hash_windows(Words(block.texts), window)[1]
    ).drop("counts")
    peer_blocks = checkpoint_and_clean_shuffle(
        window_hashes.groupBy("bucket").applyInArrow(
            lambda rows: _assign_peer_blocks(rows), LOOKUP_RESULT_SCHEMA
        )
    )
    requests = blocks.meet(
        peer_blocks,
        partial(_request_passages, window=window),
        "block long, asker long, key long",
    )
    passages = blocks.meet(
        requests,
        partial(_extract_requested_passages, window=window),
        "block long, own boolean, passage binary",
    )
    return blocks.meet(
        passages, partial(_remove_passages, window=window), _RESULT_SCHEMA
    )


def _hash_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    starts = words.phrase_starts(window)
    return starts, words.fingerprints(starts, window)


def _assign_peer_blocks(rows: pa.Table) -> pa.Table:
    """Assign peers in a ring among blocks that share a window, so no single block serves every request for it.

    Each lookup result is the peer block's number plus one, or 0 if there is no peer.
    """
    order, is_first = sort_hashes(flatten_keys(rows))
    duplicate_indices = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    positions = order[duplicate_indices]
    is_first = is_first[duplicate_indices]
    blocks = np.repeat(rows["block"].to_numpy(), key_counts(rows))[positions]
    next_blocks = np.roll(blocks, -1)
    next_blocks[np.roll(is_first, -1)] = blocks[is_first]
    peer_blocks = np.zeros(len(order), np.int64)
    peer_blocks[positions] = next_blocks + 1
    return build_lookup_results(rows, peer_blocks)


def _request_passages(block: Block, answers: pa.Table, window: int) -> pa.Table:
    """Request passages covering each run of duplicate windows: non-overlapping windows, plus the run's last one."""
    starts, fingerprints = _hash_windows(Words(block.texts), window)
    order, is_first = sort_hashes(fingerprints)
    counts = run_lengths(is_first)
    peer_blocks = np.empty_like(starts)
    peer_blocks[order] = np.repeat(
        np.where(counts > 1, block.number, lookup_values_in_key_order(answers) - 1),
        counts,
    )
    duplicate_indices = np.flatnonzero(peer_blocks >= 0)
    starts = starts[duplicate_indices]
    run_start = np.maximum.accumulate(
        np.where(np.diff(starts, prepend=-2) != 1, starts, 0)
    )
    covering_indices = duplicate_indices[
        ((starts - run_start) % window == 0) | (np.diff(starts, append=-1) != 1)
    ]
    keys, first_indices = np.unique(fingerprints[covering_indices], return_index=True)
    requester = np.full(len(keys), block.number)
    return pa.table(
        {
            "block": peer_blocks[covering_indices[first_indices]],
            "asker": requester,
            "key": keys.view(np.int64),
        }
    )


def _extract_requested_passages(
    block: Block, requests: pa.Table, window: int
) -> pa.Table:
    words = Words(block.texts)
    starts, fingerprints = _hash_windows(words, window)
    keys, inverse_indices = np.unique(
        requests["key"].to_numpy().view(np.uint64), return_inverse=True
    )
    match_indices, key_indices = find_hashes(fingerprints, keys)
    passage_starts = starts[
        match_indices[np.unique(key_indices, return_index=True)[1]]
    ][inverse_indices]
    word_counts = np.full(len(passage_starts), window)
    passages = _join_words(
        words.spellings().take(concat_ranges(passage_starts, word_counts)), word_counts
    )
    return pa.table(
        {
            "block": requests["asker"],
            "own": pc.equal(requests["asker"], block.number),
            "passage": passages,
        }
    )


def _remove_passages(block: Block, quotes: pa.Table, window: int) -> pa.Table:
    words = Words(block.texts)
    tokens = words.spellings()
    passage_tokens = (
        pc.split_pattern(quotes["passage"].combine_chunks(), b" ")
        .flatten()
        .cast(tokens.type)
    )
    encoded = _dictionary_encode_words(pa.concat_arrays([tokens, passage_tokens]))
    text_length = len(words) * _CHARS_PER_WORD
    passage_length = window * _CHARS_PER_WORD
    text = encoded[:text_length]
    passages = [
        encoded[start : start + passage_length]
        for start in range(text_length, len(encoded), passage_length)
    ]

    is_duplicate_start = np.zeros(len(words), bool)
    batch_size = max(1, AUTOMATON_WORDS // window)
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(passages), batch_size)
    ):
        ends, passage_indices = _find_occurrences(passages[batch], text)
        stops = (ends + 1) // _CHARS_PER_WORD
        in_same_document = words.text_of[stops - window] == words.text_of[stops - 1]
        stops = stops[in_same_document]
        passage_indices = passage_indices[in_same_document]
        # A passage extracted from this block always matches itself, so it needs a second match.
        is_local = quotes["own"][batch].to_numpy()
        is_confirmed = np.bincount(passage_indices, minlength=len(is_local)) > is_local
        is_duplicate_start[stops[is_confirmed[passage_indices]] - window] = True

    positions = np.arange(len(words))
    is_removed = positions < np.maximum.accumulate(
        np.where(is_duplicate_start, positions + window, 0)
    )
    n_removed = words.sum_per_text(is_removed)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": words.per_text,
            "n_removed": n_removed,
            "removed": _build_removed_spans(words, is_removed),
            "text": _join_words(
                tokens.filter(~is_removed), words.per_text - n_removed
            ).view(pa.string()),
        }
    )


def _dictionary_encode_words(tokens: pa.Array) -> str:
    """Encode each word as three characters: the digits of its index in a dictionary built from ``tokens``.

    The three positions use disjoint character ranges, so matches always align with word boundaries.
    """
    encoded = tokens.dictionary_encode()
    word_ids = np.arange(len(encoded.dictionary))
    base = int(len(encoded.dictionary) ** (1 / _CHARS_PER_WORD)) + 1
    digits = [
        word_ids // base**position % base + position * base + 1
        for position in range(_CHARS_PER_WORD)
    ]
    return (
        np.column_stack(digits)
        .astype("<u2")
        .take(encoded.indices.to_numpy(), axis=0)
        .tobytes()
        .decode("utf-16-le")
    )


def _find_occurrences(passages: Sequence[str], text: str) -> np.ndarray:
    """Return the inclusive end offset and the passage index of every match in ``text``."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for index, passage in enumerate(passages):
        automaton.add_word(passage, index)
    automaton.make_automaton()
    return np.fromiter(automaton.iter(text), (np.int64, 2)).T


def _join_words(tokens: pa.Array, word_counts: np.ndarray) -> pa.Array:
    """Split ``tokens`` into consecutive groups sized by ``word_counts`` and join each group with spaces."""
    groups = pa.LargeListArray.from_arrays(offsets(word_counts), tokens)
    return pc.binary_join(groups, pa.scalar(b" ", pa.large_binary())).cast(pa.binary())


def _build_removed_spans(words: Words, is_removed: np.ndarray) -> pa.Array:
    labels = np.where(is_removed, words.text_of + 1, 0)
    starts = np.flatnonzero(is_removed & (np.diff(labels, prepend=0) != 0))
    stops = np.flatnonzero(is_removed & (np.diff(labels, append=0) != 0)) + 1
    document_starts = words.bounds[words.text_of[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - document_starts, stops - document_starts], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.bounds).astype(np.int32), spans
    )
