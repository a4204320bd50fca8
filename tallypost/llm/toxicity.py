"""A toxicity classifier trained on confirmed toxic documents and unlabelled text.

Abuse may be limited to a few words or one paragraph of a long page. The model therefore weights
*cues* (word and word-prefix features) and scores a document by its highest-scoring passage.
There is no built-in word list: cues are the features overrepresented in confirmed toxic documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, when

from tallypost.llm.documents import map_text_batches
from tallypost.llm.families import balanced_group_weights, assign_families
from tallypost.llm.pu_learning import (
    Parameters,
    distinct_text_sample,
    minimise_risk,
    sigmoid,
)
from tallypost.llm.words import (
    Words,
    distinct_per_text,
    find_hashes,
    offsets,
    slice_by_bytes,
)

# Passages overlap by 50%, so any span of half this length is fully contained in one passage.
PASSAGE_WORDS = 200
# Training uses each document's top N passages by cue count. Scoring uses all passages.
TRAINING_PASSAGES = 4

_STEM_BYTES = range(3, 9)
# Cue selection thresholds: minimum lift in confirmed toxic documents and minimum log-likelihood ratio.
_MIN_LIFT, _MIN_EVIDENCE = 3, 6
_BASELINE_LOGIT = -2.0
_RIDGE = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the ``cues``, and the ``weights`` that their occurrences add to a passage's logit."""

    cues: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid(
            _PassageCueHits.of(texts, self.cues).worst(self.weights)[0]
            + _BASELINE_LOGIT
        )

    def column(self, spark: SparkSession) -> Column:
        """Return a column that scores each document's ``text`` from 0 to 1."""
        return map_text_batches(
            spark, lambda texts: pa.array(self.scores(texts)), "double"
        )


def train_toxicity(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    *,
    max_positives: int = 5_000,
    max_unlabelled: int = 20_000,
) -> ToxicityModel:
    """Train a classifier, using documents whose ``doc_id`` is in ``toxic_ids`` as positives.

    Texts are deduplicated, so ``prior`` is the fraction of all distinct texts that are toxic. Training
    samples at most ``max_positives`` positives and ``max_unlabelled`` texts from the whole corpus, and
    uses every cue they support. Near-duplicates share the weight of one text. With no positives, the
    model has no cues and classifies no document as toxic.
    """
    if not 0 < prior < 1:
        raise ValueError("the share of toxic documents must lie between 0 and 1")
    sample = distinct_text_sample(documents, toxic_ids, max_positives, max_unlabelled)
    members = assign_families(sample)
    doc_ids, is_positive, is_unlabelled, family_ids = (
        members[name].to_numpy()
        for name in ("doc_id", "positive", "unlabelled", "family")
    )
    # Within a near-duplicate family, the positives share one unit of weight and the rest share another.
    doc_weights = balanced_group_weights(2 * family_ids + is_positive)
    cues, coverage = _select_cues(
        sample, doc_ids, doc_weights * is_positive, doc_weights * ~is_positive
    )
    if not len(cues):
        return ToxicityModel(cues, np.zeros(0))

    def get_top_passages(texts: pa.Array) -> pa.Array:
        return _PassageCueHits.of(texts, cues).richest(TRAINING_PASSAGES)

    passages_col = map_text_batches(
        documents.sparkSession, get_top_passages, "array<array<int>>"
    ).alias("passages")
    examples = sample.select("doc_id", passages_col).toArrow().sort_by("doc_id")
    passages = _PassageCueHits.from_lists(examples["passages"].combine_chunks())
    loss_weights = balanced_group_weights(family_ids)
    # Convert the class prior from a fraction of texts to a fraction of families.
    prior = min(
        prior * loss_weights[is_positive].mean() / loss_weights[is_unlabelled].mean(),
        max(prior, 0.99),
    )
    # Cues found in few positives could overfit to them, so they get a larger L2 penalty.
    ridge = _RIDGE * prior / coverage**2 / math.sqrt(doc_weights[is_positive].sum())

    def forward(parameters: Parameters):
        weights = np.maximum(parameters[0], 0, out=parameters[0])
        logits, argmax_idx = passages.worst(weights)

        def backward(gradient: np.ndarray) -> Parameters:
            passage_grad = np.bincount(
                argmax_idx, gradient[passages.text[argmax_idx]], len(passages.text)
            )
            return [
                np.bincount(passages.cue, passage_grad[passages.passage], len(cues))
                + ridge * weights
            ]

        return logits + _BASELINE_LOGIT, backward

    init_params = [np.ones(len(cues))]
    (weights,) = minimise_risk(
        forward,
        init_params,
        loss_weights * is_positive,
        loss_weights * is_unlabelled,
        prior,
        steps=300,
        rate=0.1,
    )
    return ToxicityModel(cues[weights > 0], weights[weights > 0])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its full text.

    Text with no cues, including empty or null text, gets the minimum score of about 0.12.
    """
    return documents.select(
        "doc_id", model.column(documents.sparkSession).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return rows scoring below ``threshold``, with all columns. Duplicate rows are kept or dropped together."""
    return documents.filter(model.column(documents.sparkSession) < threshold)


@dataclass(frozen=True)
class _PassageCueHits:
    """Cue hits in ``n_texts`` texts: each hit's ``passage`` and ``cue`` index, and each passage's ``text`` index."""

    n_texts: int
    text: np.ndarray
    passage: np.ndarray
    cue: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, cues: np.ndarray) -> _PassageCueHits:
        words = Words.normalised(texts)

        def find_hits(word_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
            match_idx, cue_idx = find_hashes(hashes, cues)
            return np.stack([word_indices[match_idx], cue_idx])

        word_idx, cue_idx = np.hstack(
            [find_hits(*candidates) for candidates in _candidate_cues(words)]
        )
        text_idx = words.text_of[word_idx]
        half_passage_keys = text_idx << 32 | (word_idx - words.bounds[text_idx]) // (
            PASSAGE_WORDS // 2
        )
        passage_keys, passage_idx = np.unique(
            np.r_[half_passage_keys, half_passage_keys + 1], return_inverse=True
        )
        return cls(len(texts), passage_keys >> 32, passage_idx, np.r_[cue_idx, cue_idx])

    @classmethod
    def from_lists(cls, texts: pa.ListArray) -> _PassageCueHits:
        passages = texts.flatten()
        text_idx, passage_idx = (
            lists.value_parent_indices().to_numpy() for lists in (texts, passages)
        )
        return cls(len(texts), text_idx, passage_idx, passages.flatten().to_numpy())

    def richest(self, limit: int) -> pa.ListArray:
        """Return the cue indices in each text's top ``limit`` passages by hit count."""
        n_hits = np.bincount(self.passage, minlength=len(self.text))
        is_top = np.zeros(len(n_hits), bool)
        is_top[np.lexsort((-n_hits, self.text))] = (
            np.arange(len(n_hits)) - np.searchsorted(self.text, self.text) < limit
        )
        hit_order = np.argsort(self.passage, kind="stable")
        cues = self.cue[hit_order[is_top[self.passage[hit_order]]]].astype(np.int32)
        passages = pa.ListArray.from_arrays(offsets(n_hits[is_top], np.int32), cues)
        passages_per_text = np.bincount(self.text[is_top], minlength=self.n_texts)
        return pa.ListArray.from_arrays(offsets(passages_per_text, np.int32), passages)

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum passage score (0 if it has no hits) and the indices of those passages."""
        passage_scores = np.bincount(self.passage, weights[self.cue], len(self.text))
        logits = np.zeros(self.n_texts)
        np.maximum.at(logits, self.text, passage_scores)
        argmax_idx = np.flatnonzero(passage_scores == logits[self.text])
        return logits, argmax_idx[np.diff(self.text[argmax_idx], prepend=-1) != 0]


def _candidate_cues(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield np.arange(len(words)), words.hashes()
    yield from map(words.stems, _STEM_BYTES)


def _select_cues(
    sample: DataFrame,
    doc_ids: np.ndarray,
    toxic_weights: np.ndarray,
    other_weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted cues that pass the lift and likelihood-ratio tests, and each one's coverage of positives.

    ``toxic_weights`` and ``other_weights`` give each document's weight per class, aligned with the sorted ``doc_ids``.
    """
    weights_by_class = toxic_weights, other_weights

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            words, doc_idx = Words.normalised(rows["text"]), np.searchsorted(
                doc_ids, rows["doc_id"].to_numpy()
            )
            for word_indices, hashes in _candidate_cues(words):
                cues, text_idx, cue_idx = distinct_per_text(
                    words.text_of[word_indices], hashes
                )
                counts = [
                    np.bincount(cue_idx, w[doc_idx][text_idx], len(cues)).astype(float)
                    for w in weights_by_class
                ]
                yield pa.record_batch(
                    [cues.view(np.int64), *counts], ["cue", "toxic", "other"]
                )

    n_toxic, n_other = (float(w.sum()) for w in weights_by_class)
    if not n_toxic or not n_other:
        return np.zeros(0, np.uint64), np.zeros(0)
    toxic, other = col("toxic"), col("other")
    expected_rate = (toxic + other) / (n_toxic + n_other)
    llr = sum(
        when(count > 0, count * log(count / total / expected_rate)).otherwise(0)
        for count, total in ((toxic, n_toxic), (other, n_other))
    )
    selected = (
        sample.mapInArrow(count_documents, "cue long, toxic double, other double")
        .groupBy("cue")
        .agg(F.sum(toxic).alias("toxic"), F.sum(other).alias("other"))
        .filter(
            (toxic >= 2)
            & (toxic / n_toxic >= _MIN_LIFT * other / n_other)
            & (llr >= _MIN_EVIDENCE)
        )
        .toArrow()
    )
    cues = selected["cue"].to_numpy().view(np.uint64)
    return np.sort(cues), selected["toxic"].to_numpy()[np.argsort(cues)] / n_toxic
