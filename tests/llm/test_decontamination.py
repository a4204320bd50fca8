"""Tests for benchmark decontamination against a dynamic programming edit distance reference."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallypost.llm.decontamination import (
    SHARD_BYTES,
    find_best_match,
    drop_contaminated,
    find_leaks,
)
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import apply_random_edits, generate_words

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_best_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, text_token in enumerate(text, start=1):
        prev_column, column = column, [0]
        for row, pattern_token in enumerate(pattern):
            column.append(
                min(
                    prev_column[row] + (pattern_token != text_token),
                    prev_column[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_search_finds_minimum_edit_distance(pattern, text):
    assert find_best_match(pattern, text) == brute_force_best_match(pattern, text)


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 500])
def test_finds_exactly_the_items_within_edit_distance_threshold(
    corpus, frame, shard_bytes
):
    rng = random.Random(0)
    items = [
        generate_words(rng, length, vocabulary)
        for length in (8, 11, 30, 80)
        for vocabulary in (4, 5000)
    ]
    word_lists = [generate_words(rng, 150, vocabulary=4) for _ in range(10)] + [
        items[1] + items[3] + items[1],
        items[7][:40],
    ]
    for item in items * 12:
        prefix = generate_words(rng, rng.randrange(9))
        leak = apply_random_edits(rng, item, rng.randrange(len(item) // 2))
        word_lists.append(prefix + leak + generate_words(rng, rng.randrange(3)))

    def find_expected_leaks(words):
        matches = (
            (item_id, *brute_force_best_match(item, words))
            for item_id, item in enumerate(items)
        )
        return tuple(
            match for match in matches if match[1] <= len(items[match[0]]) // 4
        )

    expected = list(enumerate(map(find_expected_leaks, word_lists)))
    documents = corpus(map(" ".join, word_lists))
    benchmark = frame(BENCHMARK_SCHEMA, list(enumerate(map(" ".join, items))))
    assert collect_sorted_rows(
        find_leaks(documents, benchmark, shard_bytes=shard_bytes)
    ) == [(*row, ()) for row in expected]
    clean_df = drop_contaminated(documents, benchmark, shard_bytes=shard_bytes)
    assert collect_sorted_rows(clean_df.select("doc_id")) == [
        (doc_id,) for doc_id, leaks in expected if not leaks
    ]


def test_matching_ignores_case_punctuation_and_null_or_empty_items(corpus, frame):
    question = "Où est la capitale de la France, s'il vous plaît?"
    benchmark = frame(
        BENCHMARK_SCHEMA,
        [
            (1, question),
            (1, question),
            (None, question),
            (2, None),
            (3, ""),
            (4, "la capitale"),
        ],
    )
    reformatted = "Quiz: OÙ!! est — la\ncapitale (de) la FRANCE s’il vous plaît"
    expected_leaks = ((1, 0, 12), (None, 0, 12))
    rows = collect_sorted_rows(
        find_leaks(
            corpus(
                [(1, reformatted), (1, reformatted), (None, "la capitale"), (2, None)]
            ),
            benchmark,
        )
    )
    assert [(row[0], set(row[1])) for row in rows] == [
        (1, {*expected_leaks}),
        (1, {*expected_leaks}),
        (2, set()),
        (None, set()),
    ]
    assert [row[2] for row in rows] == [((4, 0, 5),), ((4, 0, 5),), (), ((4, 0, 2),)]


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 40])
def test_short_items_require_exact_match_and_are_reported_separately(
    corpus, frame, shard_bytes
):
    benchmark = frame(
        BENCHMARK_SCHEMA,
        [(1, "a b c d e f g"), (2, "z"), (3, "k l m n o p q r"), (4, "?!")],
    )
    documents = corpus(
        ["so A, b c d e f G.", "a b c x e f g", "z z", "k l m x o p q r z", "zz ?!"]
    )

    def get_retained_ids(**options):
        return collect_sorted_rows(
            drop_contaminated(
                documents, benchmark, shard_bytes=shard_bytes, **options
            ).select("doc_id")
        )

    assert get_retained_ids() == [(1,), (4,)]
    assert get_retained_ids(keep_short_leaks=True) == [(0,), (1,), (2,), (4,)]
    assert collect_sorted_rows(
        find_leaks(documents, benchmark, shard_bytes=shard_bytes)
    ) == [
        (0, (), ((1, 0, 8),)),
        (1, (), ()),
        (2, (), ((2, 0, 1),)),
        (3, ((3, 1, 8),), ((2, 0, 9),)),
        (4, (), ()),
    ]


def test_empty_benchmark_drops_no_documents(corpus, frame):
    assert (
        drop_contaminated(corpus(["any text"]), frame(BENCHMARK_SCHEMA, [])).count()
        == 1
    )
