"""Tests for tokenization against the reference tokenizer, and sequence packing against lower bounds and the optimum."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallypost.llm import tokenizing
from tallypost.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack_sequences,
)
from tallypost.llm.tokenizing import TOKEN_TYPE, Encoder, tokenize_documents
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_words

TOKENIZER_EDGE_CASES = [
    "It's 42 'll\n's",
    "é ́e ΟΔΟΣ İ",
    "a<|endoftext|>b <|startoftext|>",
    "a b\u0085c",
]


def brute_force_min_bins(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = [
        (*bin_loads, first),
        *(
            (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
            for i, load in enumerate(bin_loads)
        ),
    ]
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def assert_contiguous(pieces, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        pieces.select("sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(1, 24).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=7)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity, lengths = case
    items = np.array(lengths, np.int64)
    bin_loads = np.bincount(best_fit_decreasing(items, capacity), items)
    assert all(bin_loads <= capacity)
    bound = lower_bound(np.bincount(items, minlength=capacity + 1))
    assert (
        sum(lengths) / capacity
        <= bound
        <= brute_force_min_bins(lengths, capacity)
        <= len(bin_loads)
    )


@pytest.mark.parametrize(
    "lengths, bins", [([51] * 10, 10), ([34] * 12, 6), ([70] * 4 + [31] * 6, 6)]
)
def test_lower_bound_accounts_for_unusable_capacity(lengths, bins):
    assert lower_bound(np.bincount(lengths, minlength=101)) == bins


def test_exchange_rounds_reduce_padding_from_small_partitions(frame):
    rng = random.Random(0)
    rows = [(doc_id, rng.randint(1, 100)) for doc_id in range(2000)]
    packing = pack_sequences(
        frame("doc_id long, length long", rows), max_tokens=100, partition_pieces=100
    )
    assert collect_sorted_rows(packing.pieces.select("doc_id", "length")) == rows
    assert assert_contiguous(packing.pieces, 100) == packing.sequences

    certificates = packing.certificates.collect()
    assert all(row.lower_bound <= row.sequences for row in certificates)
    n_initial_sequences = sum(
        row.sequences for row in certificates if row.exchange == 0
    )
    assert packing.lower_bound <= packing.sequences < n_initial_sequences
    assert packing.sequences <= 1.03 * packing.lower_bound


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(frame, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack_sequences(frame("length long", [(5,), (length,)]), max_tokens=10)


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_document_tokens_round_trip_through_packed_sequences(
    corpus, tokenizer_dir, file
):
    rng = random.Random(1)
    texts = [" ".join(generate_words(rng, rng.randrange(60))) for _ in range(60)] + [
        "a " * 63,
        "a " * 64,
    ]
    texts += EDGE_CASE_TEXTS + TOKENIZER_EDGE_CASES
    pieces = pack_sequences(
        tokenize_documents(
            corpus(texts), str(tokenizer_dir / file), end_id=1, max_tokens=64
        ),
        64,
        40,
    ).pieces
    assert_contiguous(pieces, 64)

    assembled = assemble_sequences(pieces).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, TOKEN_TYPE) for row in assembled
    }
    reconstructed = defaultdict(list)
    for row in pieces.orderBy("doc_id", "piece").collect():
        assert row.start == len(reconstructed[row.doc_id]) == 64 * row.piece
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / file))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert reconstructed == dict(enumerate(expected))


def test_word_and_stem_caching_matches_full_text_tokenization(tokenizer_dir):
    tokenizer_json = (tokenizer_dir / "word_bpe_49k.json").read_text()
    rng = random.Random(3)
    symbols = [
        *map(chr, range(256)),
        *"aJsİΣ..,,'    \n\u0301\u030c\u2003" * 12,
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(symbols, k=rng.randrange(60))) for _ in range(5000)]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_str(tokenizer_json).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    ids, counts = Encoder(tokenizer_json).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, counts.cumsum()[:-1])] == expected


def test_word_cache_eviction_does_not_change_token_ids(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(tokenizing, "WORD_MEMORY_BYTES", 5000)
    tokenizer_json = (tokenizer_dir / "word_bpe_49k.json").read_text()
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    rng = random.Random(2)
    for text in [
        "",
        *(" ".join(generate_words(rng, 500, vocabulary=600)) for _ in range(6)),
    ]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
