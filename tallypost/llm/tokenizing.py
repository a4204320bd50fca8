"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import AddedToken, Tokenizer

from tallypost.llm.documents import text_or_empty
from tallypost.llm.runtime import prepare_workers
from tallypost.llm.words import Words, offsets, concat_ranges, slice_by_bytes

TOKEN_TYPE = np.dtype("<u4")
# Per-worker size limit for the word-to-token-ids cache. When exceeded, the newest half is evicted.
WORD_MEMORY_BYTES = 48_000_000

_WORDS_PER_CALL = 200
_PLAIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PIECES = "doc_id long, piece int, start long, length long, token_ids binary"


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = 4096
) -> DataFrame:
    """Return one row per document piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``token_ids``.

    Each text is encoded in full using a ``tokenizers`` file, without special tokens, and ``end_id`` is
    appended. Only documents longer than ``max_tokens`` are split, into full pieces and a remainder.
    ``start`` is the piece's token offset in the document, and ``token_ids`` holds its ids as
    little-endian unsigned 32-bit integers. The tokenizer file is read on the driver.

    Empty or null text yields one piece containing only ``end_id``. Rows are processed independently, regardless of id.
    """
    if max_tokens < 1:
        raise ValueError("a piece needs room for at least one token")
    spark = documents.sparkSession
    prepare_workers(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_bc = spark.sparkContext.broadcast(_TokenizerDefinition(file.read()))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            ids, counts = tokenizer_bc.value.encoder.encode(rows["text"])
            yield _split_into_pieces(
                rows["doc_id"],
                np.insert(ids, counts.cumsum(), end_id),
                counts + 1,
                max_tokens,
            )
        pa.default_memory_pool().release_unused()

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(tokenize_batches, _PIECES)


class Encoder:
    """A batch tokenizer with a per-word cache.

    If the tokenizer discards whitespace, a word's token ids are independent of its position. Most words
    in a corpus repeat, so encoding each distinct word once is many times faster. If the tokenizer is also
    case-insensitive and splits off punctuation, a word of Latin-1 letters has the same stem at the start
    or end of a sentence, and that stem can be passed directly to the tokenizer's model.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._reads_as(
            " It's\ttwo \r\n words,  1 ! ", ["It's", "two", "words,", "1", "!"]
        )
        self._letters = self._plain_letters() if self._by_word else {}
        if self._by_word:
            # Words never contain a newline, so this token can delimit each word's ids.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._words = pa.array([], pa.large_string())
        self._word_ids = np.empty(0, TOKEN_TYPE)
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._by_word:
            encoded = [
                np.array(self._ids([text])[0], TOKEN_TYPE) for text in texts.to_pylist()
            ]
            return np.concatenate(encoded), np.array([len(ids) for ids in encoded])
        words = Words(texts)
        distinct = words.spellings().dictionary_encode()
        parts = self._stems_and_endings(
            distinct.dictionary.cast(pa.large_string())
        ).dictionary_encode()
        cache_indices = self._entries(parts.dictionary)[parts.indices.to_numpy()]
        ids, counts = _take_runs(
            self._word_ids, self._bounds, cache_indices.reshape(2, -1).T.ravel()
        )
        ids, counts = _take_runs(ids, offsets(counts)[::2], distinct.indices.to_numpy())
        return ids, np.diff(offsets(counts)[words.bounds])

    def _reads_as(self, text: str, parts: list[str]) -> bool:
        return self._ids([text]) == [list(chain.from_iterable(self._ids(parts)))]

    def _plain_letters(self) -> dict[int, str]:
        """Map Latin-1 letters to their model input form. Empty unless direct model calls match the full tokenizer."""
        normaliser = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        if not (
            normaliser
            and splitter
            and self._reads_as("Unheard, CAFÉS.", ["unheard", ",", "cafÉs", "."])
        ):
            return {}
        char_map = {
            ord(ch): splitter.pre_tokenize_str(normaliser.normalize_str(ch))[0][0]
            for ch in _PLAIN_LETTERS
        }
        model_ids = [
            token.id
            for token in self._tokenizer.model.tokenize(
                _PLAIN_LETTERS.translate(char_map)
            )
        ]
        return char_map if [model_ids] == self._ids([_PLAIN_LETTERS]) else {}

    def _stems_and_endings(self, words: pa.Array) -> pa.Array:
        """Return all stems, then all punctuation suffixes. Words ineligible for direct model calls stay whole."""
        is_plain = pc.and_(
            pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+[.,]?$"),
            bool(self._letters),
        )
        stems = pc.if_else(is_plain, pc.ascii_lower(pc.ascii_rtrim(words, ".,")), words)
        has_suffix = pc.less(pc.binary_length(stems), pc.binary_length(words))
        return pa.concat_arrays(
            [stems, pc.if_else(has_suffix, pc.utf8_slice_codeunits(words, -1), "")]
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if (
            self._words.nbytes + self._word_ids.nbytes + self._bounds.nbytes
            > WORD_MEMORY_BYTES
        ):
            half = len(self._words) // 2
            self._words, self._bounds = self._words[:half], self._bounds[: half + 1]
            self._word_ids = self._word_ids[: self._bounds[-1]]
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        misses = np.flatnonzero(cache_indices < 0)
        new_words = words.take(misses)
        is_stem = np.asarray(
            pc.match_substring_regex(new_words, f"^[{_PLAIN_LETTERS}]+$")
        ) & bool(self._letters)
        cache_indices[np.r_[misses[is_stem], misses[~is_stem]]] = len(
            self._words
        ) + np.arange(len(misses))
        self._learn(new_words.filter(is_stem), new_words.filter(~is_stem))
        return cache_indices

    def _learn(self, stems: pa.Array, other_words: pa.Array) -> None:
        tokenize = self._tokenizer.model.tokenize
        delimiter_id = self._tokenizer.token_to_id("\n")
        token_ids = []
        for stem in stems.to_pylist():
            token_ids += [token.id for token in tokenize(stem.translate(self._letters))]
            token_ids.append(delimiter_id)
        for start in range(0, len(other_words), _WORDS_PER_CALL):
            token_ids += self._ids(
                [
                    "\n".join(
                        [*other_words[start : start + _WORDS_PER_CALL].to_pylist(), ""]
                    )
                ]
            )[0]
        words = pa.concat_arrays([stems, other_words])
        ids = np.array(token_ids, TOKEN_TYPE)
        is_delimiter = ids == delimiter_id
        self._bounds = np.r_[
            self._bounds,
            self._bounds[-1] + np.flatnonzero(is_delimiter) - np.arange(len(words)),
        ]
        self._word_ids = np.r_[self._word_ids, ids[~is_delimiter]]
        self._words = pa.concat_arrays([self._words, words])

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


@dataclass(frozen=True)
class _TokenizerDefinition:
    """Tokenizer file contents. Workers retain the broadcast value and its cached encoder only while tasks use it."""

    text: str

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self.text)


def _take_runs(
    values: np.ndarray, bounds: np.ndarray, run_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the selected runs and the length of each run."""
    starts = bounds[run_indices]
    lengths = bounds[1:][run_indices] - starts
    return values[concat_ranges(starts, lengths)], lengths


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    n_pieces = -(-counts // max_tokens)
    doc_idx = np.repeat(np.arange(len(counts)), n_pieces)
    piece_idx = concat_ranges(np.zeros_like(counts), n_pieces)
    lengths = np.minimum(counts[doc_idx] - piece_idx * max_tokens, max_tokens)
    buffers = [
        None,
        pa.py_buffer(offsets(lengths * TOKEN_TYPE.itemsize, np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_tokens,
            "length": lengths,
            "token_ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
