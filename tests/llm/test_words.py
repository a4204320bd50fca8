"""Tests for word tokenization and fingerprinting against plain Python splitting and comparison."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallypost.llm.words import Words, find_hashes, slice_by_bytes, sort_hashes
from tests.llm.made_up import words_of

TEXTS_STRATEGY = st.lists(st.text("ab\x00é \t\n\x0b\x1c", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_splits_words_on_whitespace(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    assert words.per_text.tolist() == [len(words_of(text)) for text in texts]
    assert words.spellings().to_pylist() == [
        word.encode() for text in texts for word in words_of(text)
    ]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 3))
def test_fingerprints_are_equal_iff_ngrams_are_equal(texts, n):
    words = Words(pa.array(texts, pa.string()))
    ngrams = [
        tuple(tokens[i : i + n])
        for tokens in map(words_of, texts)
        for i in range(len(tokens) - n + 1)
    ]
    fingerprints = words.fingerprints(words.phrase_starts(n), n).tolist()
    assert (
        len(set(ngrams))
        == len(set(fingerprints))
        == len(set(zip(ngrams, fingerprints, strict=True)))
    )


def test_long_word_hashes_depend_on_every_byte_and_chunk_order():
    long_words = [
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "a" * 8,
        "a" * 8 + "\0",
        "a" * 999 + "b",
        "a" * 1000,
    ]
    assert len(set(Words(pa.array(long_words)).hashes())) == len(long_words)


def test_normalised_words_ignore_case_and_punctuation():
    words = Words.normalised(pa.array(["L’ÉTÉ—«chaud», 42! 中文"]))
    assert [word.decode() for word in words.spellings().to_pylist()] == [
        "l",
        "été",
        "chaud",
        "42",
        "中",
        "文",
    ]


def test_slice_by_bytes_keeps_every_text_intact():
    texts = pa.array(["aa", "bb", "c" * 50, "", "d"])
    assert [texts[batch].to_pylist() for batch in slice_by_bytes(texts, 6)] == [
        ["aa", "bb"],
        ["c" * 50],
        ["", "d"],
    ]


def test_find_hashes_returns_indices_of_matching_keys():
    keys = np.array([7, 2**63 + 1, 3, 2**40 + 3], np.uint64)
    assert [
        indices.tolist()
        for indices in find_hashes(keys, np.array([3, 2**63 + 1], np.uint64))
    ] == [[1, 2], [1, 0]]
    assert [indices.tolist() for indices in find_hashes(keys, keys[:0])] == [[], []]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20) | st.integers(2**64 - 20, 2**64 - 1)))
def test_sort_hashes_is_stable_when_only_low_bits_differ(values):
    order, is_new = sort_hashes(np.array(values, np.uint64))
    assert order.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert [values[index] for index in order[is_new]] == sorted(set(values))
