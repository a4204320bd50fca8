"""Tests for Stupid Backoff scoring against a recursive reference implementation."""

import math
import random
from collections import Counter

import pytest

from tallypost.llm.backoff_scoring import backoff_scores
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, ascii_lower, generate_words, words_of


def brute_force_backoff_score(text, training_texts, order):
    training_docs = [
        words_of(ascii_lower(training_text)) for training_text in training_texts
    ]
    ngram_sizes = range(1, order + 1)
    counts = Counter(
        tuple(doc[start : start + n])
        for doc in training_docs
        for n in ngram_sizes
        for start in range(len(doc) - n + 1)
    )

    def score_ngram(ngram):
        if len(ngram) == 1:
            return (counts[ngram] or 0.4) / max(sum(map(len, training_docs)), 1)
        return (
            counts[ngram] / counts[ngram[:-1]]
            if counts[ngram]
            else 0.4 * score_ngram(ngram[1:])
        )

    words = words_of(ascii_lower(text))
    return sum(
        math.log10(score_ngram(tuple(words[max(0, end - order) : end])))
        for end in range(1, len(words) + 1)
    )


def generate_texts(seed):
    rng = random.Random(seed)
    return [
        " ".join(generate_words(rng, rng.randrange(120), vocabulary=25))
        for _ in range(30)
    ] + EDGE_CASE_TEXTS


@pytest.mark.parametrize("order", [1, 3, 4])
def test_leave_one_out_scores_match_brute_force(corpus, small_blocks, order):
    texts = generate_texts(order)
    scores = dict(
        collect_sorted_rows(
            backoff_scores(corpus(texts), order=order).select("doc_id", "log10_score")
        )
    )
    expected = {
        n: brute_force_backoff_score(text, texts[:n] + texts[n + 1 :], order)
        for n, text in enumerate(texts)
    }
    assert scores == pytest.approx(expected)


@pytest.mark.parametrize("trusted", [generate_texts(7), []], ids=["some", "none"])
def test_uses_ngram_counts_from_reference_corpus(corpus, small_blocks, trusted):
    texts = generate_texts(8)[-12:]
    scores = dict(
        collect_sorted_rows(
            backoff_scores(corpus(texts), corpus(trusted)).select(
                "doc_id", "log10_score"
            )
        )
    )
    assert scores == pytest.approx(
        {n: brute_force_backoff_score(text, trusted, 3) for n, text in enumerate(texts)}
    )


def test_leave_one_out_excludes_scored_row_but_not_its_duplicates(corpus):
    duplicate_row, _, empty_row, unique_row = collect_sorted_rows(
        backoff_scores(corpus([(1, "a b"), (1, "a b"), (2, None), (None, "z z")]))
    )
    assert duplicate_row == pytest.approx((1, 2, 0, math.log10(1 / 4), 2.0))
    assert empty_row == (2, 0, 0, 0.0, None)
    assert unique_row[1:4] == pytest.approx((2, 2, math.log10(0.1 * 0.04)))
