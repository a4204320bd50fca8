"""Score how well the rest of a corpus predicts each document, using an n-gram model with stupid backoff.

The model follows Brants et al., "Large language models in machine translation" (2007).
Outlier scores at either extreme indicate gibberish or boilerplate.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from tallypost.llm.blocks import (
    Block,
    BlockedCorpus,
    lookup_values_in_key_order,
    build_count_table,
    join_counts,
)
from tallypost.llm.runtime import checkpoint_and_clean_shuffle
from tallypost.llm.words import (
    WHITE_SPACE_AND_CASE,
    Words,
    run_lengths,
    run_starts,
    sort_hashes,
)


def backoff_scores(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    discount: float = 0.4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_unknown`` words, ``log10_score`` and ``perplexity`` for each row.

    Text is split on whitespace, with A-Z lowercased. A word's score is count(n-gram) / count(its
    context) for the longest known n-gram of up to ``order`` words that ends in it, multiplied by
    ``discount`` for each backoff step. An unknown word gets a pseudocount of ``discount``.
    ``log10_score`` is the sum of the words' log10 scores, and ``perplexity`` is
    ``10 ** (-log10_score / n_words)``.

    Counts come from all of ``corpus``. If it is omitted, each document is scored against all *other*
    rows of ``documents`` (leave-one-out), since its own n-grams would never need to back off. Duplicate
    rows therefore predict each other. A text with no words scores 0 and has null perplexity.

    For each order, the exploded n-grams are aggregated into a hash-partitioned count table and then
    joined to it.
    """
    if order < 1 or not 0 < discount <= 1:
        raise ValueError(
            "the order must be at least 1, and the discount above 0 and at most 1"
        )
    leave_one_out = corpus is None
    target = BlockedCorpus.of(documents)
    reference = target if leave_one_out else BlockedCorpus.of(corpus)
    target, reference = (
        replace(blocks, buckets=max(target.buckets, reference.buckets))
        for blocks in (target, reference)
    )

    def join_ngram_counts(n: int) -> DataFrame:
        key_fn = partial(_ngram_keys, n=n)
        ngrams_df = target.explode(key_fn)
        # An n-gram seen once appears in no other document, so pruning it does not affect leave-one-out scores.
        counts_df = (
            build_count_table(ngrams_df, min_count=2)
            if leave_one_out
            else build_count_table(reference.explode(key_fn))
        )
        return checkpoint_and_clean_shuffle(
            join_counts(ngrams_df, counts_df).withColumn("n", lit(n))
        )

    counts_df = reduce(
        DataFrame.union, [join_ngram_counts(n) for n in range(order, 0, -1)]
    )
    score_fn = partial(
        _score_block,
        order=order,
        discount=discount,
        corpus_words=reference.n_words,
        by_the_rest=leave_one_out,
    )
    scores_df = target.meet(
        counts_df,
        score_fn,
        "doc_id long, n_words long, n_unknown long, log10_score double",
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10, try_divide(-col("log10_score"), "n_words"))
    )


def _ngram_keys(block: Block, n: int) -> np.ndarray:
    words = Words(block.texts, WHITE_SPACE_AND_CASE)
    return words.fingerprints(words.phrase_starts(n), n)


def _score_block(
    block: Block,
    answers: pa.Table,
    order: int,
    discount: float,
    corpus_words: int,
    by_the_rest: bool,
) -> pa.Table:
    words = Words(block.texts, WHITE_SPACE_AND_CASE)

    def get_counts_by_last_word(n: int) -> np.ndarray:
        starts = words.phrase_starts(n)
        sort_order, is_new_key = sort_hashes(words.fingerprints(starts, n))
        starts = starts[sort_order]
        corpus_counts = np.repeat(
            lookup_values_in_key_order(answers.filter(pc.equal(answers["n"], n))),
            run_lengths(is_new_key),
        )
        if by_the_rest:
            in_doc_counts = run_lengths(is_new_key | run_starts(words.text_of[starts]))
            corpus_counts -= np.repeat(in_doc_counts, in_doc_counts)
        counts = np.zeros(len(words), np.int64)
        counts[n - 1 :][starts] = np.maximum(corpus_counts, 0)
        return counts

    counts = get_counts_by_last_word(1)
    n_unknown = words.sum_per_text(counts == 0)
    total_words = (
        corpus_words - words.per_text[words.text_of] if by_the_rest else corpus_words
    )
    scores = np.maximum(counts, discount) / np.maximum(total_words, 1)
    for n in range(2, order + 1):
        context_counts, counts = counts, get_counts_by_last_word(n)
        scores[words.phrase_starts(n) + n - 1] *= discount
        known_indices = np.flatnonzero(counts)
        scores[known_indices] = counts[known_indices] / np.maximum(
            context_counts[known_indices - 1], counts[known_indices]
        )
    log_scores = words.sum_per_text(np.log10(scores))
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": words.per_text,
            "n_unknown": n_unknown,
            "log10_score": log_scores,
        }
    )
