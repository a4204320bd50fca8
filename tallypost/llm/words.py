"""Vectorized word splitting and n-gram fingerprinting for batches of text."""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000

# Byte translation tables that map word delimiters to spaces.
WHITE_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
WHITE_SPACE_AND_CASE = WHITE_SPACE.lower()
_NON_ALNUM_TO_SPACE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
)

# Matches non-ASCII punctuation and symbols, or a character from a script written without spaces.
_UNICODE_BREAK_PATTERN = r"[^\x00-\x7f\pL\pN\pM]|([\p{Han}\p{Hiragana}\p{Katakana}])"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_HASH_BASE = 0x9E3779B97F4A7C15
_WORDS_IN_CACHE = 1 << 14

# After freeing a block this large, glibc reuses array memory between slices
# instead of returning it to the OS and page-faulting it back in.
np.empty(31_000_000, np.uint8)


class Words:
    """The words in a batch of non-null texts, indexed consecutively across the batch.

    Text ``t`` spans word indices ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, translation: bytes = WHITE_SPACE) -> None:
        raw = texts.cast(pa.large_binary())
        # Pad so that an 8-byte read from any offset in a word stays in bounds.
        self._bytes = b" ".join([*raw.to_pylist(), b" " * 8]).translate(translation)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(self._bytes, np.uint8) != ord(" "), prepend=False)
        )
        self._starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(
            self._starts, offsets(pc.binary_length(raw).to_numpy() + 1)
        )
        self.per_text = np.diff(self.bounds)

    @classmethod
    def normalised(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase alphanumeric words. Each Chinese or Japanese character is its own word."""
        return cls(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), _UNICODE_BREAK_PATTERN, r" \1 "
            ),
            _NON_ALNUM_TO_SPACE,
        )

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(offsets(self.lengths)),
            pa.py_buffer(self._bytes.translate(None, b" ")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        sums = np.bincount(self.text_of, values, len(self.per_text))
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)

    def flags(self, byte_flags: bytes) -> np.ndarray:
        """Return the bitwise OR of each word's byte flags, from a 256-entry lookup table. Space must map to 0."""
        return np.bitwise_or.reduceat(
            np.frombuffer(self._bytes.translate(byte_flags), np.uint8), self._starts
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across processes."""
        hashes = self._hash_chunks(self._starts, self.lengths)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        starts = self._starts[long_word_idx]
        lengths = self.lengths[long_word_idx]
        n_extra_chunks = (lengths - 1) >> 3
        chunk_starts = concat_ranges(starts + 8, n_extra_chunks, step=8)
        chunk_hashes = self._hash_chunks(
            chunk_starts, np.repeat(starts + lengths, n_extra_chunks) - chunk_starts
        )
        hashes[long_word_idx] += np.add.reduceat(
            chunk_hashes, offsets(n_extra_chunks)[:-1]
        )
        return hashes

    def stems(self, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words with at least ``n_bytes`` bytes (max 8) and a hash of each such prefix."""
        word_idx = np.flatnonzero(self.lengths >= n_bytes)
        return word_idx, ~self._hash_chunks(
            self._starts[word_idx], np.full(len(word_idx), n_bytes)
        )

    def phrase_starts(self, n_words: int) -> np.ndarray:
        """Return the start index of every n-gram of ``n_words`` that does not cross a text boundary."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.per_text - n_words + 1, 0)
        )

    def fingerprints(self, starts: np.ndarray, n_words: int | np.ndarray) -> np.ndarray:
        """Return a 64-bit polynomial hash of the ``n_words`` at each of ``starts``, in constant time per n-gram."""
        fingerprints = self._sums[starts + n_words]
        fingerprints -= self._sums[starts]
        fingerprints *= _hash_base_powers(-1, len(self).bit_length())[starts]
        return fingerprints

    @cached_property
    def _sums(self) -> np.ndarray:
        return offsets(
            self.hashes() * _hash_base_powers(1, len(self).bit_length())[: len(self)],
            np.uint64,
        )

    def _hash_chunks(
        self, chunk_starts: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        """Hash up to 8 bytes at each offset, mixing in the number of bytes ``remaining`` in the word."""
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))
        hashes = uint64_view[chunk_starts]
        for start in range(0, len(hashes), _WORDS_IN_CACHE):
            values = hashes[start : start + _WORDS_IN_CACHE]
            bytes_left = remaining[start : start + _WORDS_IN_CACHE]
            values &= _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            values += bytes_left.view(np.uint64) * np.uint64(_HASH_BASE)
            # SplitMix64 finaliser.
            for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
                values ^= values >> np.uint64(shift)
                values *= np.uint64(factor)
            values ^= values >> np.uint64(31)
        return hashes


@lru_cache(maxsize=6)
def _hash_base_powers(sign: int, bits: int) -> np.ndarray:
    return np.full(1 << bits, pow(_HASH_BASE, sign, 2**64), np.uint64).cumprod()


def offsets(sizes: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    prefix_sums = np.zeros(len(sizes) + 1, dtype)
    np.cumsum(sizes, dtype=dtype, out=prefix_sums[1:])
    return prefix_sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range ``i`` has ``sizes[i]`` values beginning at ``starts[i]``."""
    range_offsets = offsets(sizes) * step
    values = np.arange(0, range_offsets[-1], step)
    values += np.repeat(starts - range_offsets[:-1], sizes)
    return values


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield batch slices of at most ``max_bytes`` without splitting texts. An oversized text gets its own slice."""
    byte_offsets = offsets(pc.binary_length(texts).to_numpy() + 1)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def find_hashes(
    hashes: np.ndarray, known_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up 64-bit ``hashes`` in the sorted ``known_hashes`` and return the matching indices in both arrays."""
    mask = np.uint64(2 ** min(len(known_hashes).bit_length() + 5, 24) - 1)
    prefilter = np.zeros(int(mask) + 1, bool)
    prefilter[(known_hashes & mask).view(np.int64)] = True
    candidates = np.flatnonzero(prefilter[(hashes & mask).view(np.int64)])
    known_idx = np.minimum(
        np.searchsorted(known_hashes, hashes[candidates]), len(known_hashes) - 1
    )
    is_match = known_hashes[known_idx] == hashes[candidates]
    return candidates[is_match], known_idx[is_match]


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of 64-bit hashes and a mask of where each distinct value starts in that order.

    Sorting values is much faster than argsort, so each hash's index is packed into its low bits.
    The rare hashes that differ only in those bits are reordered afterwards.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[order]
    return order, run_starts(sorted_hashes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def run_lengths(is_start: np.ndarray) -> np.ndarray:
    """Return the length of each run in a :func:`run_starts` mask."""
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def distinct_per_text(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted distinct hashes and distinct (text index, hash index) pairs. Input must be in text order."""
    order, is_new_hash = sort_hashes(hashes)
    reordered_text_idx = text_idx[order]
    is_new_pair = is_new_hash | run_starts(reordered_text_idx)
    return (
        hashes[order[is_new_hash]],
        reordered_text_idx[is_new_pair],
        is_new_hash[is_new_pair].cumsum() - 1,
    )
