"""Corpus preparation pipeline from raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
The first four stages only filter rows and preserve the input schema. Null text is treated as an
empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallypost.llm.decontamination import drop_contaminated
from tallypost.llm.exact_dedup import drop_exact_duplicates
from tallypost.llm.jaccard_join import drop_near_duplicates
from tallypost.llm.queries import TOXIC_FROM, packing_plan, toxicity_model
from tallypost.llm.toxicity import drop_toxic
from tallypost.queries.common import table
from tallypost.scratch import new_work_folder, materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labelled documents in ``sf_dir``.

    Documents with identical text are all kept or all dropped.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXIC_FROM)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the smallest id (nulls last)."""
    return drop_exact_duplicates(docs, keep="smallest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts with no words are never clustered."""
    return drop_near_duplicates(docs, shingle_words=5, min_percent=75)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``.

    Documents with identical text are all kept or all dropped.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4096 tokens, one row per chunk. Empty text counts as one token."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to ``<output>/<stage name>``, which must not already exist,
    and read back for the next stage. ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = output or new_work_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs
