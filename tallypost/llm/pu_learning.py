"""Positive-unlabelled (PU) learning: training a classifier without labelled negatives.

Unlabelled text is a mixture in which a fraction ``prior`` is positive. The negative-class risk is
therefore the risk of classifying all unlabelled text as negative, minus ``prior`` times the risk of
classifying the positives as negative. A flexible model can push this estimate below zero by
overfitting the positives. The non-negative estimator (nnPU) of Kiryo et al. (2017) clamps it at
zero and applies gradient ascent when it goes negative.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)

from tallypost.llm.documents import text_or_empty
from tallypost.llm.runtime import prepare_workers, checkpoint_and_clean_shuffle

Parameters = list[np.ndarray]
# A model returns each example's logit and a backward function mapping logit gradients to parameter gradients.
Model = Callable[[Parameters], tuple[np.ndarray, Callable[[np.ndarray], Parameters]]]


def training_sample(
    documents: DataFrame,
    positive_ids: DataFrame,
    max_positives: int,
    max_unlabelled: int,
) -> DataFrame:
    """Return a bounded sample with the full ``text``, flagged as ``positive``, ``unlabelled`` or both.

    The unlabelled set is sampled from all documents, so it contains positives at their true rate.
    Sampling is by id hash, so it does not depend on partitioning or row order. Rows are
    deduplicated by id, and rows with a null id are excluded.
    """
    prepare_workers(documents.sparkSession)
    ids = documents.select("doc_id").filter("doc_id IS NOT NULL").distinct()

    def sample_ids(candidates: DataFrame, limit: int, role: str) -> DataFrame:
        return (
            candidates.orderBy(xxhash64("doc_id", lit(role)))
            .limit(limit)
            .withColumn("role", lit(role))
        )

    positives = sample_ids(
        ids.join(positive_ids.select("doc_id"), "doc_id", "left_semi"),
        max_positives,
        "positive",
    )
    roles_by_id = positives.union(
        sample_ids(ids, max_unlabelled, "unlabelled")
    ).groupBy("doc_id")
    sampled_ids = roles_by_id.agg(
        *(
            bool_or(col("role") == role).alias(role)
            for role in ("positive", "unlabelled")
        )
    )
    texts = documents.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    return checkpoint_and_clean_shuffle(
        texts.groupBy(*sampled_ids.columns).agg(
            make_valid_utf8(F.min("text")).alias("text")
        )
    )


def distinct_text_sample(
    documents: DataFrame,
    positive_ids: DataFrame,
    max_positives: int,
    max_unlabelled: int,
) -> DataFrame:
    """Return a :func:`training_sample` of distinct texts, so duplicates neither add weight nor displace other texts.

    A text is positive if any of its duplicates is. The text hash is used as its ``doc_id``.
    """
    text_hash = xxhash64(text_or_empty()).alias("doc_id")
    hashed = documents.select(col("doc_id").alias("copy_id"), text_hash)
    positives = hashed.join(
        positive_ids.select(col("doc_id").alias("copy_id")), "copy_id"
    )
    return training_sample(
        documents.select(text_hash, "text"), positives, max_positives, max_unlabelled
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def non_negative_risk(
    logits: np.ndarray, is_positive: np.ndarray, is_unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the nnPU risk under the sigmoid loss and the training gradient with respect to the logits."""
    positive_weights = prior * is_positive / is_positive.sum()
    unlabelled_weights = is_unlabelled / is_unlabelled.sum()
    scores = sigmoid(logits)
    positive_risk = positive_weights @ (1 - scores)
    negative_risk = (unlabelled_weights - positive_weights) @ scores
    weights = (
        unlabelled_weights - 2 * positive_weights
        if negative_risk >= 0
        else positive_weights - unlabelled_weights
    )
    return positive_risk + max(negative_risk, 0), weights * scores * (1 - scores)


def minimise_risk(
    model: Model,
    parameters: Parameters,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    *,
    steps: int,
    rate: float,
) -> Parameters:
    """Minimise :func:`non_negative_risk` with full-batch Adam, decaying the learning rate linearly to zero."""
    parameters = [param.copy() for param in parameters]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        logits, backward = model(parameters)
        gradients = backward(
            non_negative_risk(logits, is_positive, is_unlabelled, prior)[1]
        )
        step_size = (
            rate
            * (1 - (step - 1) / steps)
            * math.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return parameters


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled set from held-out classifier scores.

    Uses best bin estimation (Garg et al., 2021). Above a threshold that no negative reaches, the
    fraction of unlabelled examples is ``prior`` times the fraction of positives. The threshold is
    chosen to minimise this ratio after adding an uncertainty penalty for small counts.
    """
    thresholds = np.unique(positive_scores)
    samples = (positive_scores, unlabelled_scores)
    positive_fraction, unlabelled_fraction = (
        1 - np.searchsorted(np.sort(scores), thresholds) / len(scores)
        for scores in samples
    )
    uncertainty = sum(math.sqrt(math.log(40) / (2 * len(scores))) for scores in samples)
    best_index = np.argmin((unlabelled_fraction + uncertainty) / positive_fraction)
    return float(
        np.clip(
            unlabelled_fraction[best_index] / positive_fraction[best_index], 0.01, 0.99
        )
    )
