"""Fixtures for building small corpora and splitting them across many blocks."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallypost.llm.blocks import BLOCK_BYTES_SETTING


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that builds a multi-partition DataFrame from texts (auto-numbered) or (doc_id, text) pairs."""

    def make_corpus(texts):
        rows = [
            text if isinstance(text, tuple) else (doc_id, text)
            for doc_id, text in enumerate(texts)
        ]
        return frame("doc_id long, text string", rows).repartition(3)

    return make_corpus


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail("set TOKENIZER_DIR to the folder that holds the tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def small_blocks(spark):
    spark.conf.set(BLOCK_BYTES_SETTING, "1500")
    yield
    spark.conf.unset(BLOCK_BYTES_SETTING)
