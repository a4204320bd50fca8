"""Count n-grams across a corpus and join the counts back to their occurrences.

A corpus has as many n-grams as words, so one Spark row per n-gram would take several times its size.
The relations here use a columnar layout instead: each Spark row holds packed arrays of all n-grams
that share the same shuffle keys.

``blocks``  documents in compressed blocks of a few megabytes, checkpointed to be identical on every pass
``ngrams``  (bucket, block, keys, counts): the distinct n-grams of a block, hash-partitioned into buckets
``counts``  (bucket, keys, counts): the count table, partitioned by the same hash
``lookup_results`` (bucket, block, values): one value for each n-gram in the matching row of ``ngrams``

Each n-gram is shuffled at most once per block, as a 64-bit fingerprint, so even the most frequent
cause little bucket skew. IDs and positions are not shuffled with them: each block recovers those from its texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallypost.llm.documents import identity, text_or_empty
from tallypost.llm.runtime import prepare_workers, checkpoint_and_clean_shuffle
from tallypost.llm.words import (
    SLICE_BYTES,
    Words,
    find_hashes,
    offsets,
    run_lengths,
    run_starts,
    slice_by_bytes,
    sort_hashes,
)
from tallypost.operators.skew import shuffle_tasks

# Config key for the bytes of text per block. A bucket holds roughly two blocks' worth of n-grams.
BLOCK_BYTES_SETTING = "spark.tallypost.llm.blockBytes"

# Encoding for mostly small non-negative integers: one byte each, plus eight more for each value that overflows.
_NUMBERS = "struct<small: binary, large: binary>"
_LARGE = 255
LOOKUP_RESULT_SCHEMA = f"bucket long, block long, values {_NUMBERS}"


@dataclass(frozen=True)
class Block:
    """The documents of one block, deserialized within a task."""

    number: int
    identities: pa.StructArray
    texts: pa.Array

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, row_index: int = 0) -> Block:
        documents = pa.ipc.open_stream(
            rows["documents"][row_index].as_buffer()
        ).read_next_batch()
        return cls(
            rows["block"][row_index].as_py(), documents["identity"], documents["text"]
        )

    @property
    def doc_ids(self) -> pa.Array:
        return self.identities.field("doc_id")


@dataclass(frozen=True)
class BlockedCorpus:
    """A corpus split into blocks, with its word count and the number of buckets needed for its n-grams."""

    rows: DataFrame
    n_words: int
    buckets: int

    @classmethod
    def of(cls, documents: DataFrame) -> BlockedCorpus:
        """Serialize the documents into checkpointed blocks in a single pass, without a shuffle."""
        spark = documents.sparkSession
        prepare_workers(spark)
        block_bytes = int(spark.conf.get(BLOCK_BYTES_SETTING, str(SLICE_BYTES)))
        blocks_df = checkpoint_and_clean_shuffle(
            documents.select(
                identity().alias("identity"), text_or_empty().alias("text")
            ).mapInArrow(
                lambda batches: _serialize_blocks(batches, block_bytes),
                "block long, n_words long, documents binary",
            )
        )
        n_words = blocks_df.agg(F.sum("n_words")).first()[0] or 0
        return cls(
            blocks_df,
            n_words,
            max(shuffle_tasks(spark), math.ceil(n_words / (block_bytes / 4))),
        )

    def explode(self, key_fn: Callable[[Block], np.ndarray]) -> DataFrame:
        """Build the ``ngrams`` relation from the fingerprints that ``key_fn`` returns for each block."""
        n_buckets = np.uint64(self.buckets)

        def explode_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                Block.read(batch, row_index)
                for batch in batches
                for row_index in range(len(batch))
            ):
                keys, counts = np.unique(key_fn(block), return_counts=True)
                # Buckets are hash ranges, so sorting a block's rows by bucket also sorts its keys.
                bucket_ids = (keys >> np.uint64(32)) * n_buckets >> np.uint64(32)
                is_new_bucket = run_starts(bucket_ids)
                sizes = run_lengths(is_new_bucket)
                yield pa.record_batch(
                    {
                        "bucket": bucket_ids[is_new_bucket].view(np.int64),
                        "block": np.full(len(sizes), block.number),
                        "keys": _split_to_binary_array(keys, sizes),
                        "counts": _encode_integers(counts, sizes),
                    }
                )

        return self.rows.mapInArrow(
            explode_blocks, f"bucket long, block long, keys binary, counts {_NUMBERS}"
        )

    def meet(
        self,
        df: DataFrame,
        block_fn: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``df`` on the ``block`` column and apply ``block_fn`` to each block and its matching rows."""
        cogrouped = self.rows.groupBy("block").cogroup(df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda serialized, matching_rows: block_fn(
                Block.read(serialized), matching_rows
            ),
            schema,
        )


def build_count_table(ngrams_df: DataFrame, min_count: int = 1) -> DataFrame:
    """Build the ``counts`` relation for n-grams that occur at least ``min_count`` times."""

    def count_bucket(rows):
        keys = flatten_keys(rows)
        sort_order, is_new_key = sort_hashes(keys)
        counts = np.diff(
            offsets(_decode_integers(rows["counts"])[sort_order])[
                np.r_[is_new_key, True]
            ]
        )
        frequent_indices = np.flatnonzero(counts >= min_count)
        keys = keys[sort_order[is_new_key][frequent_indices]]
        counts = counts[frequent_indices]
        sizes = [len(frequent_indices)]
        return pa.table(
            {
                "bucket": rows["bucket"][:1],
                "keys": _split_to_binary_array(keys, sizes),
                "counts": _encode_integers(counts, sizes),
            }
        )

    return ngrams_df.groupBy("bucket").applyInArrow(
        count_bucket, f"bucket long, keys binary, counts {_NUMBERS}"
    )


def join_counts(ngrams_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Left join n-grams to a count table per bucket and return ``lookup_results``. Missing counts default to 0."""

    def join_bucket(ngrams, count_table):
        keys = flatten_keys(ngrams)
        matched, count_indices = find_hashes(keys, flatten_keys(count_table))
        values = np.zeros(len(keys), np.int64)
        values[matched] = _decode_integers(count_table["counts"])[count_indices]
        return build_lookup_results(ngrams, values)

    return (
        ngrams_df.groupBy("bucket")
        .cogroup(counts_df.groupBy("bucket"))
        .applyInArrow(join_bucket, LOOKUP_RESULT_SCHEMA)
    )


def build_lookup_results(ngrams: pa.Table, values: np.ndarray) -> pa.Table:
    """Build the ``lookup_results`` rows for ``ngrams`` from one non-negative integer per key."""
    return ngrams.select(["bucket", "block"]).append_column(
        "values", _encode_integers(values, key_counts(ngrams))
    )


def lookup_values_in_key_order(lookup_results: pa.Table) -> np.ndarray:
    """Return a block's lookup values as one array aligned with its sorted distinct keys."""
    return _decode_integers(lookup_results.sort_by("bucket")["values"])


def key_counts(ngrams: pa.Table) -> np.ndarray:
    """Return the number of keys in each row."""
    return pc.binary_length(ngrams["keys"]).to_numpy() // 8


def flatten_keys(rows: pa.Table) -> np.ndarray:
    """Concatenate the keys of all rows into one array."""
    return _concat_binary_arrays(rows["keys"], np.uint64)


def _decode_integers(encoded: pa.ChunkedArray) -> np.ndarray:
    small, large = encoded.flatten()
    values = _concat_binary_arrays(small, np.uint8).astype(np.int64)
    values[values == _LARGE] = _concat_binary_arrays(large, np.int64)
    return values


def _concat_binary_arrays(arrays: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(arrays.to_pylist()), dtype)


def _encode_integers(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    small = values.astype(np.uint8)
    large_indices = np.flatnonzero(values >= _LARGE)
    small[large_indices] = _LARGE
    large_sizes = np.diff(np.searchsorted(large_indices, offsets(sizes)))
    return pa.StructArray.from_arrays(
        [
            _split_to_binary_array(small, sizes),
            _split_to_binary_array(values[large_indices], large_sizes),
        ],
        ["small", "large"],
    )


def _split_to_binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    byte_offsets = offsets(np.multiply(sizes, values.itemsize), np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"], block_bytes)
    )
    for block_id, documents in enumerate(
        chunks, start=TaskContext.get().partitionId() << 32
    ):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
            writer.write_batch(documents)
        n_words = len(Words(documents["text"]))
        yield pa.record_batch(
            {
                "block": [block_id],
                "n_words": [n_words],
                "documents": [sink.getvalue().to_pybytes()],
            }
        )
