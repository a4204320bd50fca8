"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tallypost.llm import jaccard_join
from tallypost.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from tallypost.llm.runtime import prepare_workers
from tallypost.operators.components import connected_components
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    apply_random_edits,
    generate_words,
    words_of,
)


def shingles(text, n):
    words = words_of(ascii_lower(text))
    return (
        {tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def brute_force_jaccard_clusters(texts, n, min_percent):
    shingle_sets = [shingles(text, n) for text in texts]
    labels = list(range(len(shingle_sets)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if (
            set_a
            and labels[a] != labels[b]
            and 100 * len(set_a & set_b) >= min_percent * len(set_a | set_b)
        ):
            low, high = sorted([labels[a], labels[b]])
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def test_components_match_brute_force_for_edited_and_overlapping_texts(
    corpus, small_blocks
):
    rng = random.Random(0)
    boilerplate, word_lists = generate_words(rng, 40), []
    for length in (8, 30, 90, 90, 400):
        original = generate_words(rng, length)
        word_lists += [
            apply_random_edits(rng, original, rng.randrange(1 + length // 20))
            for _ in range(15)
        ] + [original[: length // 2]]
    window_source = generate_words(rng, 500)
    word_lists += [window_source[start : start + 100] for start in range(0, 400, 12)]
    word_lists += [
        generate_words(rng, rng.randrange(25)) + boilerplate for _ in range(30)
    ]
    texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS + ["É", "é"]

    result = find_near_duplicates(corpus(texts))
    assert collect_sorted_rows(
        result.documents.select("doc_id", "n_shingles", "component_id")
    ) == brute_force_jaccard_clusters(texts, 5, 75)
    for doc_id, other_id, similarity in collect_sorted_rows(result.links):
        set_a = shingles(texts[doc_id], 5)
        set_b = shingles(texts[other_id], 5)
        assert similarity == len(set_a & set_b) / len(set_a | set_b) >= 0.75


@pytest.mark.parametrize("percent", [60, 75, 100])
def test_components_match_brute_force_when_all_shingles_are_frequent(
    corpus, monkeypatch, percent
):
    monkeypatch.setattr(jaccard_join, "PARTNER_GROWTH", 5)
    monkeypatch.setattr(jaccard_join, "ENTRIES_PER_SALT", 4)
    rng = random.Random(percent)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqr", rng.randrange(2, 10)))
        for _ in range(200)
    ]
    result = find_near_duplicates(corpus(texts), shingle_words=1, min_percent=percent)
    assert collect_sorted_rows(
        result.documents.select("doc_id", "n_shingles", "component_id")
    ) == brute_force_jaccard_clusters(texts, 1, percent)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(corpus, monkeypatch):
    monkeypatch.setattr(jaccard_join, "ENTRIES_PER_SALT", 4)
    rng = random.Random(1)
    texts = [
        " ".join(rng.sample("abcdefghij", rng.randrange(1, 10))) for _ in range(150)
    ]
    shingle_sets = [shingles(text, 1) for text in texts]
    pairs = combinations(sorted(set(map(shingle_sets.index, shingle_sets))), 2)
    similarities = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in pairs
    )

    result = find_similar_pairs(corpus([*texts, None]), shingle_words=1)
    edges = result.links.selectExpr(
        "least(doc_id, other_id)", "greatest(doc_id, other_id)", "similarity"
    )
    assert collect_sorted_rows(edges) == [
        edge for edge in similarities if edge[2] >= 0.75
    ]
    assert collect_sorted_rows(result.membership) == [
        *enumerate(map(shingle_sets.index, shingle_sets)),
        (150, 150),
    ]


def test_connects_large_cluster_without_materialising_all_pairs(
    corpus, small_keys_are_hot
):
    rng = random.Random(2)
    original = generate_words(rng, 150)
    result = find_near_duplicates(
        corpus([" ".join(apply_random_edits(rng, original, 1)) for _ in range(1000)])
    )
    assert collect_sorted_rows(result.documents.groupBy("component_id").count()) == [
        (0, 1000)
    ]
    assert result.links.count() < 20 * 1000


def test_merges_components_across_partitions_without_coalescing(spark, monkeypatch):
    partition_counts = []

    def connected_components_spy(edges):
        partition_counts.append(edges.rdd.getNumPartitions())
        return connected_components(edges)

    monkeypatch.setattr(jaccard_join, "connected_components", connected_components_spy)
    prepare_workers(spark)
    two_chains = spark.range(0, 38, numPartitions=4).selectExpr(
        "id AS node", "id + 2 AS neighbour"
    )
    labels = dict(collect_sorted_rows(jaccard_join._connected_components(two_chains)))
    assert (
        labels == {node: labels[node % 2] for node in range(40)}
        and labels[0] != labels[1]
    )
    assert partition_counts == [4]


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(corpus):
    rows = [
        (3, "a b c"),
        (3, "a b c"),
        (None, "A  b c"),
        (4, "a b C"),
        (4, "other"),
        (None, "x"),
        (None, "X"),
    ]
    deduplicated_rows = collect_sorted_rows(
        drop_near_duplicates(corpus([*rows, (5, ""), (6, ""), (7, None)]))
    )
    assert deduplicated_rows[:-1] == [
        (3, "a b c"),
        (4, "other"),
        (5, ""),
        (6, ""),
        (7, None),
    ]
    assert deduplicated_rows[-1] in [(None, "x"), (None, "X")]
