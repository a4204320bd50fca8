"""Helpers for reading document columns and filtering documents by keep/drop decisions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tallypost.functions.arguments import named
from tallypost.llm.runtime import prepare_workers, checkpoint_and_clean_shuffle
from tallypost.llm.words import slice_by_bytes

# Broadcast the keys of dropped or duplicated documents up to this count, to avoid shuffling text in the join.
MAX_BROADCAST_DECISIONS = 250_000


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def identity() -> Column:
    """Return a composite document key that handles null or duplicate ids. It sorts by id, with nulls last."""
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def map_text_batches(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in batches of a few megabytes.

    ``func`` never receives nulls, and invalid UTF-8 bytes are converted to the replacement character.
    """
    prepare_workers(spark)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in slice_by_bytes(texts)]
        )

    return arrow_udf(apply_in_batches, data_type)(make_valid_utf8(text_or_empty()))


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the full rows marked as ``kept`` in ``decisions``, which must contain each row's :func:`identity`.

    Rows with the same id and text are deduplicated, using a hash of the other columns as the tiebreaker.
    """
    key_col = temp_column_name()
    rank_col = temp_column_name()
    decision_counts = decisions.groupBy(col("identity").alias(key_col), "kept").count()
    dropped_or_duplicated = checkpoint_and_clean_shuffle(
        decision_counts.filter("count > 1 OR NOT kept")
    )
    n_keys, n_duplicated = dropped_or_duplicated.agg(
        count("*"), count_if("kept")
    ).first()
    keyed = documents.withColumn(key_col, identity())

    def join_keys(keys: DataFrame, how: str) -> DataFrame:
        return keyed.join(
            broadcast(keys) if n_keys <= MAX_BROADCAST_DECISIONS else keys, key_col, how
        )

    result = join_keys(dropped_or_duplicated.select(key_col), "left_anti")
    if n_duplicated:
        tiebreak_cols = [
            named(name).cast("string") for name in documents.columns if name != "text"
        ]
        row_number = F.row_number().over(
            Window.partitionBy(key_col).orderBy(xxhash64(*tiebreak_cols))
        )
        duplicates = join_keys(
            dropped_or_duplicated.filter("kept").select(key_col), "left_semi"
        )
        result = result.union(
            duplicates.withColumn(rank_col, row_number)
            .filter(col(rank_col) == 1)
            .drop(rank_col)
        )
    return result.drop(key_col)


def temp_column_name() -> str:
    """Return a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"
