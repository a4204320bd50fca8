"""Synthetic text data for the corpus tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One",
    "nul\x00byte",
    "no break  em \x1cfs",
    "É é 中文 🙂",
    "x" * 20_000,
]

# Column names that collide with the operators' internal and output columns.
CONFLICTING_COLUMN_NAMES = (
    "score kept keep_id group_size component_id identity leaks counts found kinds block size length offset "
    "_group _content _key _salt dotted.name"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    """Generate words of two to four syllables with a skewed frequency distribution."""
    syllables = "ba de fi go hu ka le mi no pu ra sé ti vo".split()

    def build_word(word_id: int) -> str:
        return (
            build_word(word_id // len(syllables)) if word_id >= len(syllables) else ""
        ) + syllables[word_id % len(syllables)]

    return [
        build_word(len(syllables) + int(vocabulary * rng.random() ** 2))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of the words with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        n_removed, n_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + n_removed] = generate_words(rng, n_added)
    return words


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    conflicting_df = documents.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMN_NAMES}
    )
    return conflicting_df.withColumn(
        "tags", create_map(lit("kind"), lit(None).cast("string"))
    )
