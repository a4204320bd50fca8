"""Cluster near-duplicates in a training sample into families, so each family can be weighted as one text.

Uses MinHash LSH over word shingles: two texts match if any band of their signatures is equal. Recall is
about 80% for pairs that share 75% of their shingles and close to 100% from 85%. A single match adds a
text to a family. Families only determine weights; no text is removed from the sample.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallypost.llm.documents import map_text_batches
from tallypost.llm.words import Words, offsets, concat_ranges

_SHINGLE_WORDS = 5
_BANDS, _HASHES_PER_BAND = 16, 8
# Multiples of this step sum without floating-point error, so totals do not depend on summation order.
_WEIGHT_STEP = 2.0**-24


def assign_families(sample: DataFrame) -> pa.Table:
    """Collect a bounded sample to the driver, sorted by ``doc_id``, with a ``family`` id in place of the text."""
    bands = map_text_batches(sample.sparkSession, _band_keys, "array<long>")
    table = sample.withColumn("bands", bands).drop("text").toArrow().sort_by("doc_id")
    keys, bucket_ids = np.unique(
        table["bands"].combine_chunks().flatten().to_numpy(), return_inverse=True
    )
    labels, prev_labels = np.arange(len(table)), None
    while not np.array_equal(labels, prev_labels):
        bucket_min_labels = np.full(len(keys), len(table))
        np.minimum.at(bucket_min_labels, bucket_ids, np.repeat(labels, _BANDS))
        labels, prev_labels = (
            labels[bucket_min_labels[bucket_ids].reshape(-1, _BANDS).min(axis=1)],
            labels,
        )
    return table.drop_columns("bands").append_column("family", pa.array(labels))


def balanced_group_weights(group_ids: np.ndarray) -> np.ndarray:
    """Return a weight for each element so that each group's weights sum to approximately 1."""
    return np.ceil(1 / _WEIGHT_STEP / np.bincount(group_ids)[group_ids]) * _WEIGHT_STEP


def _band_keys(texts: pa.Array) -> pa.Array:
    words = Words.normalised(texts)
    shingle_lengths = np.minimum(words.per_text, _SHINGLE_WORDS)
    n_shingles = words.per_text - shingle_lengths + 1
    shingles = words.fingerprints(
        concat_ranges(words.bounds[:-1], n_shingles),
        np.repeat(shingle_lengths, n_shingles),
    )
    text_starts = offsets(n_shingles)[:-1]
    keys = np.zeros((len(texts), _BANDS), np.uint64)
    for hash_idx, multiplier in enumerate(
        np.random.PCG64(0).random_raw(_BANDS * _HASHES_PER_BAND) | np.uint64(1)
    ):
        keys[:, hash_idx % _BANDS] += np.minimum.reduceat(
            shingles * multiplier, text_starts
        )
    return pa.ListArray.from_arrays(
        offsets(np.full(len(texts), _BANDS), np.int32), keys.ravel().view(np.int64)
    )
