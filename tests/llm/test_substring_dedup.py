"""Tests for substring deduplication against a brute-force count of every sliding window."""

import random
from collections import Counter

import pytest

from tallypost.llm.substring_dedup import remove_repeated_passages
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    words_of,
)


def brute_force_substring_dedup(texts, window):
    word_lists = [words_of(text) for text in texts]
    ngrams_per_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in word_lists
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    for doc_id, (words, ngrams) in enumerate(zip(word_lists, ngrams_per_doc)):
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        shifted = {i + 1 for i in removed}
        spans = zip(sorted(removed - shifted), sorted(shifted - removed))
        yield doc_id, len(words), len(removed), tuple(spans), " ".join(
            w for i, w in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize("window", [1, 4, 35])
def test_substring_dedup_matches_brute_force(corpus, small_blocks, window):
    rng = random.Random(window)
    passage = generate_words(rng, 60)
    original = generate_words(rng, 200)
    intra_doc_repeat = generate_words(rng, 40)
    word_lists = [
        generate_words(rng, rng.randrange(50))
        + passage[rng.randrange(30) :]
        + generate_words(rng, 9)
        for _ in range(25)
    ]
    word_lists += [
        apply_random_edits(rng, original, num_edits) for num_edits in range(6)
    ] + [intra_doc_repeat + generate_words(rng, 3) + intra_doc_repeat]
    word_lists += [generate_words(rng, 80, vocabulary=3) for _ in range(5)] + [
        ["la"] * 35,
        ["lo"] * 36,
        generate_words(rng, 3000),
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(words) for words in word_lists
    ] + EDGE_CASE_TEXTS
    assert collect_sorted_rows(remove_repeated_passages(corpus(texts), window)) == list(
        brute_force_substring_dedup(texts, window)
    )


def test_passages_do_not_cross_document_boundaries(frame):
    texts = ["x a b", "c y", "a b c", "z a b c"]
    cleaned_df = remove_repeated_passages(
        frame("doc_id long, text string", list(enumerate(texts))).coalesce(1), window=3
    )
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (0, "x a b"),
        (1, "c y"),
        (2, ""),
        (3, "z"),
    ]


def test_handles_text_exceeding_automaton_limit_with_very_long_word(corpus):
    long_text = " ".join(
        [*generate_words(random.Random(1), 400_000), "y" * 400_000, "end"]
    )
    cleaned_df = remove_repeated_passages(
        corpus([f"first {long_text}", f"{long_text} last"])
    )
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (0, "first"),
        (1, "last"),
    ]


def test_duplicate_and_null_ids_do_not_affect_deduplication(corpus):
    cleaned_df = remove_repeated_passages(
        corpus([(1, "a b"), (1, "a b"), (1, "c d"), (None, "a b e")]), window=2
    )
    assert collect_sorted_rows(cleaned_df.select("doc_id", "text")) == [
        (1, ""),
        (1, ""),
        (1, "c d"),
        (None, "e"),
    ]
