"""Tests for the linear-time WordPiece automaton against brute-force longest-match tokenization."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tallypost.llm.token_counts import (
    LongestMatchAutomaton,
    Vocabulary,
    count_word_pieces,
)
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_words, words_of

VOCABULARY_STRATEGY = st.frozensets(st.text("abé", min_size=1, max_size=4), max_size=14)


def brute_force_tokenize(word, vocabulary):
    num_pieces = 0
    while word:
        candidates = vocabulary.continuing if num_pieces else vocabulary.initial
        match_length = max(
            (len(piece) for piece in candidates if word.startswith(piece)), default=0
        )
        if not match_length:
            return 0
        word, num_pieces = word[match_length:], num_pieces + 1
    return num_pieces


@settings(deadline=None, database=None, max_examples=400)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abé", min_size=1, max_size=12), min_size=1),
)
def test_automaton_counts_match_greedy_tokenization(initial, continuing, words):
    vocabulary = Vocabulary(initial, continuing)
    automaton = LongestMatchAutomaton(vocabulary)
    assert [automaton.count(word.encode()) for word in words] == [
        brute_force_tokenize(word, vocabulary) for word in words
    ]


def test_counts_match_word_piece_tokenizer(corpus, tokenizer_dir):
    vocabulary = Vocabulary.from_sentencepiece(
        str(tokenizer_dir / "piece_bpe_32k.model")
    )
    pieces = [
        " unknown ",
        *vocabulary.initial,
        *(f" {piece}" for piece in vocabulary.continuing),
    ]
    piece_to_id = {piece: token_id for token_id, piece in enumerate(pieces)}
    model = WordPiece(
        piece_to_id,
        unk_token=pieces[0],
        continuing_subword_prefix=" ",
        max_input_chars_per_word=1000,
    )
    texts = [
        " ".join(generate_words(random.Random(0), 2000)),
        "Unbelievably, it's 3.14 \U0010fffd!",
        *EDGE_CASE_TEXTS[:-1],
    ]

    def build_expected_row(doc_id, text):
        token_ids = [
            token.id for word in words_of(text) for token in model.tokenize(word)
        ]
        return doc_id, len(words_of(text)), len(token_ids), token_ids.count(0)

    assert collect_sorted_rows(count_word_pieces(corpus(texts), vocabulary)) == [
        build_expected_row(*row) for row in enumerate(texts)
    ]


@pytest.mark.parametrize("ending, tokens, unknown", [("", 250_001, 0), ("c", 1, 1)])
def test_handles_very_long_words(corpus, ending, tokens, unknown):
    vocabulary = Vocabulary.from_word_pieces(["a", "##aa", "##" + "a" * 50 + "b"])
    assert collect_sorted_rows(
        count_word_pieces(corpus(["a" * 500_001 + ending]), vocabulary)
    ) == [(0, 1, tokens, unknown)]
