"""A quality classifier trained on trusted documents and unlabelled web text.

Surface features indicate low quality better than vocabulary does: all-caps words, symbols, keyword
lists and repeated words. The model is therefore linear in the fractions of such words, measured
both over the whole text and as a maximum over its passages.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tallypost.llm.documents import map_text_batches
from tallypost.llm.pu_learning import (
    Parameters,
    estimate_prior,
    minimise_risk,
    sigmoid,
    training_sample,
)
from tallypost.llm.words import Words, offsets, concat_ranges

PASSAGE_WORDS = 60

_RIDGE = 1e-5
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "".join(map(chr, range(128, 256))),
)
_UPPER, _LOWER, _DIGIT, _PAUSE, _EXCLAMATION, _SYMBOL, _NOT_ASCII = (
    1 << bit for bit in range(len(_BYTE_CLASSES))
)
_CLASS_OF_BYTE = bytes(
    sum(1 << bit for bit, chars in enumerate(_BYTE_CLASSES) if chr(n) in chars)
    for n in range(256)
)


@dataclass(frozen=True)
class QualityModel:
    """A linear model: ``weights`` for :func:`text_features`, a ``bias``, and the class ``prior`` of high-quality text."""

    weights: np.ndarray
    bias: float
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features * self.weights).sum(axis=1) + self.bias)

    def column(self, spark: SparkSession) -> Column:
        """Return a column that scores each document's ``text`` from 0 to 1."""
        return map_text_batches(
            spark, lambda texts: pa.array(self.scores(text_features(texts))), "double"
        )


def train_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    prior: float | None = None,
    *,
    max_positives: int = 10_000,
    max_unlabelled: int = 20_000,
) -> QualityModel:
    """Train a quality model, using documents whose ``doc_id`` is in ``trusted_ids`` as positives.

    Training samples at most ``max_positives`` trusted documents and ``max_unlabelled`` of all documents.
    If ``prior``, the fraction of high-quality documents, is omitted, it is estimated from the same sample.
    With fewer than two trusted examples the model cannot be trained, and every document scores 0.5.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the share of good documents must lie between 0 and 1")
    sample = training_sample(documents, trusted_ids, max_positives, max_unlabelled)
    features_col = map_text_batches(
        documents.sparkSession,
        lambda texts: pa.array(list(text_features(texts))),
        "array<double>",
    )
    examples = sample.select(
        "positive", "unlabelled", "doc_id", features_col.alias("features")
    ).toArrow()
    examples = examples.sort_by("doc_id")
    is_positive = examples["positive"].to_numpy()
    is_unlabelled = examples["unlabelled"].to_numpy()
    if min(is_positive.sum(), is_unlabelled.sum()) < 2:
        return QualityModel(np.zeros(1), 0.0, 0.5)
    features = np.stack(examples["features"].to_numpy())
    return _fit(
        features,
        is_positive,
        is_unlabelled,
        prior or _cross_fitted_prior(features, is_positive, is_unlabelled),
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 that depends only on its full text.

    Empty or null text is scored with all features set to zero. Ids do not affect the score.
    """
    return documents.select(
        "doc_id", model.column(documents.sparkSession).alias("score")
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: scaled log word count, then each word indicator's overall and peak passage rate."""
    words = Words(texts)
    flags = words.flags(_CLASS_OF_BYTE)
    hashes = words.hashes()
    indicators = [
        flags & (_UPPER | _LOWER) == _UPPER,
        flags & (_UPPER | _LOWER | _NOT_ASCII) == 0,
        *(flags & mask != 0 for mask in (_DIGIT, _PAUSE, _EXCLAMATION, _SYMBOL)),
        words.lengths <= 3,
        words.lengths >= 20,
        *(_is_repeated_word(hashes, words.text_of, lag) for lag in (1, 2)),
    ]
    n_passages = np.maximum(words.per_text // PASSAGE_WORDS, 1)
    text_indices = np.repeat(np.arange(len(texts)), n_passages)
    passage_offsets = (
        concat_ranges(np.zeros_like(n_passages), n_passages)
        * words.per_text[text_indices]
        // n_passages[text_indices]
    )
    passage_bounds = np.r_[words.bounds[text_indices] + passage_offsets, len(words)]

    def compute_fractions(
        cumulative_counts: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        return np.diff(cumulative_counts[bounds]) / (np.diff(bounds) + 1)

    columns = [np.log1p(words.per_text) / 10]
    for cumulative_counts in map(offsets, indicators):
        max_passage_fractions = np.maximum.reduceat(
            compute_fractions(cumulative_counts, passage_bounds),
            offsets(n_passages)[:-1],
        )
        columns += [
            compute_fractions(cumulative_counts, words.bounds),
            max_passage_fractions,
        ]
    return np.column_stack(columns)


def _is_repeated_word(
    hashes: np.ndarray, text_indices: np.ndarray, lag: int
) -> np.ndarray:
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[lag:] = (hashes[lag:] == hashes[:-lag]) & (
        text_indices[lag:] == text_indices[:-lag]
    )
    return is_repeated


def _fit(
    features: np.ndarray,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> QualityModel:
    positive_median = np.median(features[is_positive], axis=0)
    centred = features - positive_median

    def forward(parameters: Parameters):
        weights, bias = parameters
        return centred @ weights + bias, lambda gradient: [
            gradient @ centred + _RIDGE * weights,
            gradient.sum(),
        ]

    initial_parameters = [np.zeros(len(positive_median)), np.zeros(1)]
    weights, bias = minimise_risk(
        forward,
        initial_parameters,
        is_positive,
        is_unlabelled,
        prior,
        steps=300,
        rate=0.2,
    )
    return QualityModel(weights, float(bias[0] - positive_median @ weights), prior)


def _cross_fitted_prior(
    features: np.ndarray, is_positive: np.ndarray, is_unlabelled: np.ndarray
) -> float:
    """Estimate the prior by two-fold cross-fitting. Only the ranking matters, so the fold models can use any prior."""
    shuffled_indices = np.lexsort(
        (np.random.default_rng(0).random(len(features)), is_positive)
    )
    fold_mask = np.argsort(shuffled_indices) % 2 == 1
    scores = np.zeros(len(features))
    for train_mask in (fold_mask, ~fold_mask):
        if is_unlabelled[train_mask].any():
            scores[~train_mask] = _fit(
                features[train_mask],
                is_positive[train_mask],
                is_unlabelled[train_mask],
                0.5,
            ).scores(features[~train_mask])
    return estimate_prior(scores[is_positive], scores[is_unlabelled])
