"""Count WordPiece tokens per document without materializing the tokens.

The automaton is LinMaxMatch, from Song et al., "Fast WordPiece tokenization" (2021).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tallypost.llm.documents import map_text_batches
from tallypost.llm.words import Words

_WORD_START, _WORD_INSIDE, _DEAD_END = 0, 1, -1
# SentencePiece prefix for word-initial pieces.
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """A subword vocabulary, split into word-initial and continuation pieces."""

    initial: frozenset[str]
    continuing: frozenset[str]

    @cached_property
    def automaton(self) -> LongestMatchAutomaton:
        return LongestMatchAutomaton(self)

    @classmethod
    def from_word_pieces(cls, pieces: Iterable[str], prefix: str = "##") -> Vocabulary:
        """Build a vocabulary from a WordPiece list whose continuation pieces start with ``prefix``."""
        all_pieces = frozenset(pieces)
        prefixed = {
            piece
            for piece in all_pieces
            if piece.startswith(prefix) and piece != prefix
        }
        return cls(
            all_pieces - prefixed,
            frozenset(piece.removeprefix(prefix) for piece in prefixed),
        )

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> Vocabulary:
        """Load a vocabulary from a SentencePiece model, excluding control, unknown and byte pieces."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special_checks = (model.is_control, model.is_unknown, model.is_byte)
        pieces = {
            model.id_to_piece(i)
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        }
        prefixed = {piece for piece in pieces if piece.startswith(_SPACE_MARK)}
        return cls(
            frozenset(piece.removeprefix(_SPACE_MARK) for piece in prefixed),
            frozenset(pieces - prefixed),
        )


def count_word_pieces(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row.

    Text is split on whitespace, and each word is tokenized by greedy longest-prefix matching. A word
    that cannot be fully tokenized counts as one token and is included in ``n_unknown``. Matching is
    linear in word length, so there is no length limit. Empty or null text has no tokens.
    Rows are counted independently, regardless of id, and without a shuffle.
    """
    spark = documents.sparkSession
    vocab_bc = spark.sparkContext.broadcast(vocabulary)

    def count_batch(texts: pa.Array) -> pa.Array:
        words = Words(texts)
        encoded = words.spellings().dictionary_encode()
        counts = np.fromiter(
            map(vocab_bc.value.automaton.count, encoded.dictionary.to_pylist()),
            np.int64,
        )
        counts = counts[encoded.indices.to_numpy()]
        columns = [
            words.per_text,
            words.sum_per_text(np.maximum(counts, 1)),
            words.sum_per_text(counts == 0),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_tokens", "n_unknown"])

    counts = map_text_batches(
        spark, count_batch, "n_words long, n_tokens long, n_unknown long"
    )
    return documents.select("doc_id", counts.alias("counts")).select(
        "doc_id", "counts.*"
    )


class LongestMatchAutomaton:
    """A byte-level trie with separate roots for word-initial and continuation pieces.

    When a byte has no transition, greedy matching emits some pieces and resumes from the remaining
    suffix. Each node stores the number of pieces emitted and a failure link to the node for that
    suffix, so matching never backtracks.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._edges: list[dict[int, int]] = [{}, {}]
        terminal_nodes = {
            self._insert(_WORD_START, piece) for piece in vocabulary.initial if piece
        }
        terminal_nodes |= {
            self._insert(_WORD_INSIDE, piece)
            for piece in vocabulary.continuing
            if piece
        }
        self._failure = [_DEAD_END] * len(self._edges)
        self._popped = [0] * len(self._edges)

        queue = deque([_WORD_START, _WORD_INSIDE])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                link = (
                    (_WORD_INSIDE, 1)
                    if node in terminal_nodes
                    else self._link_after(parent, byte)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if it cannot be tokenized."""
        edges = self._edges
        failure = self._failure
        popped = self._popped
        node, n_pieces = _WORD_START, 0
        for byte in word:
            while byte not in edges[node]:
                n_pieces += popped[node]
                node = failure[node]
                if node == _DEAD_END:
                    return 0
            node = edges[node][byte]
        while node not in (_WORD_INSIDE, _DEAD_END):
            n_pieces += popped[node]
            node = failure[node]
        return n_pieces if node == _WORD_INSIDE else 0

    def _insert(self, node: int, piece: str) -> int:
        for byte in piece.encode():
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _link_after(self, parent: int, byte: int) -> tuple[int, int]:
        node = self._failure[parent]
        n_pieces = self._popped[parent]
        while node != _DEAD_END and byte not in self._edges[node]:
            node, n_pieces = self._failure[node], n_pieces + self._popped[node]
        return (
            (_DEAD_END, 0) if node == _DEAD_END else (self._edges[node][byte], n_pieces)
        )
