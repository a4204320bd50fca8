"""Tests for exact text deduplication."""

import pytest
from pyspark.sql.functions import length

from tallypost.llm import exact_dedup
from tallypost.llm.exact_dedup import drop_exact_duplicates, exact_copies, md5_digest
from tests.comparing import collect_sorted_rows

TEXTS = [
    "same",
    "Same",
    None,
    "same",
    "",
    "same ",
    "same",
    "x" * 300_000,
    "x" * 300_000,
    "x" * 299_999 + "y",
]
KEEP_IDS = [0, 1, 2, 0, 2, 5, 0, 7, 7, 9]
SIZES = [3, 1, 2, 3, 2, 1, 3, 2, 2, 1]


def hash_of_length(content):
    return md5_digest(length(content).cast("string"))


@pytest.mark.parametrize("content_hash", [md5_digest, hash_of_length])
@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_groups_only_byte_identical_texts_despite_hash_collisions(
    corpus, monkeypatch, content_hash, max_broadcast
):
    monkeypatch.setattr(exact_dedup, "MAX_BROADCAST_HASHES", max_broadcast)
    expected = [
        (doc_id, keep_id, size, doc_id == keep_id)
        for doc_id, (keep_id, size) in enumerate(zip(KEEP_IDS, SIZES))
    ]
    assert (
        collect_sorted_rows(exact_copies(corpus(TEXTS), content_hash=content_hash))
        == expected
    )


def test_keeps_largest_id_when_skewed_group_spans_tasks(corpus, small_keys_are_hot):
    result_df = exact_copies(
        corpus(["hot" if doc_id % 2 else str(doc_id) for doc_id in range(300)]),
        keep="largest",
    )
    assert collect_sorted_rows(result_df) == [
        (n, 299, 150, n == 299) if n % 2 else (n, n, 1, True) for n in range(300)
    ]


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_handles_duplicate_rows_and_null_ids(corpus, monkeypatch, max_broadcast):
    monkeypatch.setattr(
        "tallypost.llm.documents.MAX_BROADCAST_DECISIONS", max_broadcast
    )
    documents = corpus(
        [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (2, "a"), (2, "c")]
    )
    assert collect_sorted_rows(exact_copies(documents)) == [
        *[(1, 1, 4, True)] * 2,
        (2, 1, 4, False),
        (2, 2, 1, True),
        (None, 1, 4, False),
        *[(None, None, 2, True)] * 2,
    ]
    assert collect_sorted_rows(drop_exact_duplicates(documents)) == [
        (1, "a"),
        (2, "c"),
        (None, "b"),
    ]


def test_rejects_unknown_keep_strategy(corpus):
    with pytest.raises(ValueError, match="keep"):
        exact_copies(corpus([]), keep="first")
