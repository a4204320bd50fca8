"""Exact deduplication of documents by text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    md5,
    unhex,
    xxhash64,
)

from tallypost.llm.documents import identity, filter_kept_documents, text_or_empty
from tallypost.llm.runtime import checkpoint_and_clean_shuffle
from tallypost.operators.skew import salted_join

# Broadcast up to this many duplicate hashes (eight bytes each) so that only the matching texts are shuffled.
MAX_BROADCAST_HASHES = 1_000_000

_KEEPERS = {"smallest": F.min, "largest": F.max}


def md5_digest(content: Column) -> Column:
    return unhex(md5(content))


def exact_copies(
    documents: DataFrame,
    keep: str = "smallest",
    carry: Sequence[Column] = (),
    content_hash: Callable[[Column], Column] = md5_digest,
) -> DataFrame:
    """Find exact duplicates, returning ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each row.

    Rows are grouped by a 128-bit ``content_hash``, and each group's smallest (or largest) id is its
    ``keep_id``. Texts within a group are then compared byte for byte and the group is split if they
    differ, so even a crafted hash collision cannot drop a document. ``carry`` lists extra column
    expressions to evaluate on each row and include in the output.

    Null and empty texts form one group. Duplicate rows all count towards ``group_size`` and share
    the same ``kept`` value. A null id is kept only if its group has no non-null id.
    """
    if keep not in _KEEPERS:
        raise ValueError(f"keep must be one of {sorted(_KEEPERS)}, not {keep!r}")
    content = text_or_empty().cast("binary")
    rows = documents.select(
        "doc_id",
        content.alias("_content"),
        content_hash(content).alias("_group"),
        *carry,
    )

    def group_duplicates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows without their text, and the groups with more than one row."""
        metadata = checkpoint_and_clean_shuffle(rows.drop("_content"))
        agg_exprs = _KEEPERS[keep]("doc_id").alias("keep_id"), count("*").alias(
            "group_size"
        )
        return metadata, checkpoint_and_clean_shuffle(
            metadata.groupBy("_group").agg(*agg_exprs).filter("group_size > 1")
        )

    metadata, duplicate_groups = group_duplicates(rows)
    collisions = checkpoint_and_clean_shuffle(
        _find_hash_collisions(rows, duplicate_groups)
    )
    if not collisions.isEmpty():
        rekeyed = rows.join(collisions, "_group", "left_semi").withColumn(
            "_group", concat("_group", "_content")
        )
        metadata, duplicate_groups = group_duplicates(
            rows.join(collisions, "_group", "left_anti").unionByName(rekeyed)
        )

    keep_id = coalesce("keep_id", "doc_id")
    return salted_join(metadata, duplicate_groups, ["_group"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        *documents.select(*carry).columns,
    )


def drop_exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """Return exactly one full row per distinct text, even if the input has duplicate rows."""
    decisions = exact_copies(documents, keep, [identity().alias("identity")])
    return filter_kept_documents(documents, decisions)


def _find_hash_collisions(rows: DataFrame, duplicate_groups: DataFrame) -> DataFrame:
    """Return the hashes shared by different texts. Each task shuffles only one copy of each distinct text."""
    if duplicate_groups.count() <= MAX_BROADCAST_HASHES:
        duplicate_hashes = broadcast(
            duplicate_groups.select(xxhash64("_group").alias("_repeated"))
        )
        rows = rows.join(
            duplicate_hashes, xxhash64("_group") == col("_repeated"), "left_semi"
        )
    distinct_texts = rows.select("_group", "_content").distinct()
    return distinct_texts.groupBy("_group").count().filter("count > 1").select("_group")
