"""Queries that run the corpus operators with production settings on a folder of tables.

The folder contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text). The ``TOKENIZER_DIR`` environment variable sets the default tokenizer directory.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    crc32,
    sha2,
    size,
    xxhash64,
)

from tallypost.llm.backoff_scoring import backoff_scores
from tallypost.llm.decontamination import find_leaks
from tallypost.llm.documents import text_or_empty
from tallypost.llm.exact_dedup import exact_copies
from tallypost.llm.jaccard_join import find_near_duplicates
from tallypost.llm.packing import pack_sequences
from tallypost.llm.pseudonyms import pseudonymise
from tallypost.llm.quality import score_quality, train_quality
from tallypost.llm.substring_dedup import remove_repeated_passages
from tallypost.llm.token_counts import Vocabulary, count_word_pieces
from tallypost.llm.tokenizing import tokenize_documents
from tallypost.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tallypost.queries.common import table

TOXIC_FROM, GOOD_FROM = 0.7, 0.3
SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 1
SEQUENCE_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

PSEUDONYM_KEY_SETTING = "spark.tallypost.llm.pseudonymSecret"
_TRIAL_KEY = "public key for trial runs"


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return packing_plan(table(spark, folder, "documents"), tokenizer_dir)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. One third of the documents are ``held_out`` from training for evaluation."""
    scores = score_toxicity(
        table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return _to_predictions(scores, _in_fold(1, of=3), TOXIC_FROM)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. One fifth of the documents are ``held_out`` from training for evaluation."""
    documents = table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    trusted_ids = table(spark, folder, "labels").filter(~held_out).filter("quality = 1")
    model = train_quality(documents.filter(~held_out), trusted_ids)
    return _to_predictions(score_quality(documents, model), held_out, GOOD_FROM)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag contaminated documents, and count and list their leaked benchmark items. Short items are listed separately."""
    leaks = find_leaks(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    n_leaks = size("leaks") + size("short_leaks")
    return leaks.select(
        "doc_id",
        (n_leaks > 0).alias("contaminated"),
        n_leaks.alias("n_leaks"),
        "leaks",
        "short_leaks",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 35-word passages and return each document's word counts and a digest of the remaining text."""
    cleaned = remove_repeated_passages(table(spark, folder, "documents"), window=35)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, marking the one with the largest id as kept."""
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    return exact_copies(
        table(spark, folder, "documents"), keep="largest", carry=[digest]
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.75 on five-word shingles."""
    result = find_near_duplicates(
        table(spark, folder, "documents"), shingle_words=5, min_percent=75
    )
    return result.documents.select("doc_id", "n_shingles", "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return backoff_scores(table(spark, folder, "documents"), order=3, discount=0.4)


def word_piece_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's word pieces using greedy tokenization with a 32,000-piece vocabulary."""
    vocabulary = Vocabulary.from_sentencepiece(
        _tokenizer_file(PIECE_VOCABULARY, tokenizer_dir)
    )
    return count_word_pieces(table(spark, folder, "documents"), vocabulary)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymise the PII in each document, using the key in the session's :data:`PSEUDONYM_KEY_SETTING`."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _TRIAL_KEY)
    if key == _TRIAL_KEY:
        warnings.warn(
            f"{PSEUDONYM_KEY_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return pseudonymise(table(spark, folder, "documents"), key).withColumn(
        "n_replaced", size("kinds")
    )


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the model for :func:`toxicity_scores`. Non-toxic labels are used only to estimate the class prior."""
    documents, labels = (
        table(spark, folder, name).filter(~_in_fold(1, of=3))
        for name in ("documents", "labels")
    )
    labelled = documents.select(
        "doc_id", xxhash64(text_or_empty()).alias("text_hash")
    ).join(labels, "doc_id")
    text_labels = labelled.groupBy("text_hash").agg(
        bool_or(col("toxic") == 1).alias("toxic")
    )
    n_toxic, n_labelled = text_labels.agg(count_if("toxic"), count("toxic")).first()
    return train_toxicity(
        documents, labels.filter("toxic = 1"), prior=(n_toxic + 1) / (n_labelled + 2)
    )


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack the given documents with the same settings as :func:`packed_sequences`."""
    tokenizer_path = _tokenizer_file(SEQUENCE_TOKENIZER, tokenizer_dir)
    chunks = tokenize_documents(
        documents, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_sequences(
        chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"),
        SEQUENCE_TOKENS,
    ).pieces


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _to_predictions(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
