"""Tests for positive-unlabelled (PU) classifiers, evaluated on held-out documents. Toxic terms are synthetic."""

import random

import numpy as np
import pytest

from tallypost.llm.families import assign_families
from tallypost.llm.pu_learning import estimate_prior, non_negative_risk, training_sample
from tallypost.llm.quality import score_quality, train_quality
from tallypost.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, apply_random_edits, generate_words

DOC_ID_SCHEMA = "doc_id long"
POSITIVE = np.arange(6) < 2
UNLABELLED = np.arange(6) >= 2


def generate_toxic_text(rng, n_words):
    words = generate_words(rng, n_words)
    for _ in range(3):
        words.insert(
            rng.randrange(n_words),
            rng.choice(["Zorg!", "blarf", f"grunk{generate_words(rng, 1)[0]}"]),
        )
    return " ".join(words)


def generate_low_quality_text(rng, n_words):
    words = generate_words(rng, n_words)
    return rng.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(sorted(words[:4] * (n_words // 4))),
        ]
    )


def test_risk_gradient_matches_finite_differences():
    logits = np.array([1.0, -0.5, 0.3, 0.0, -1.0, 2.0])
    risk, gradient = non_negative_risk(logits, POSITIVE, UNLABELLED, 0.4)
    perturbed_risks = [
        non_negative_risk(logits + step, POSITIVE, UNLABELLED, 0.4)[0]
        for step in 1e-6 * np.eye(6)
    ]
    assert (np.array(perturbed_risks) - risk) / 1e-6 == pytest.approx(
        gradient, abs=1e-6
    )


def test_risk_stays_non_negative_and_gradient_corrects_overfitting():
    risk, gradient = non_negative_risk(
        np.where(POSITIVE, 5.0, -5.0), POSITIVE, UNLABELLED, 0.4
    )
    assert risk >= 0 and all(gradient[POSITIVE] > 0) and all(gradient[UNLABELLED] < 0)


@pytest.mark.parametrize("prior", [0.1, 0.5, 0.85])
def test_estimates_class_prior_from_scores(prior):
    rng = np.random.default_rng(0)
    unlabelled_scores = rng.normal(np.where(rng.random(20_000) < prior, 4, 0))
    assert estimate_prior(rng.normal(4, size=5000), unlabelled_scores) == pytest.approx(
        prior, abs=0.03
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(corpus, frame):
    documents = corpus([*((n, "text") for n in range(300)), (5, None), (None, "no id")])
    positive_ids = frame(DOC_ID_SCHEMA, [(n,) for n in (None, 5, 5, *range(250, 350))])
    sample = collect_sorted_rows(training_sample(documents, positive_ids, 10, 40))
    assert sum(row[1] for row in sample) == 10 and sum(row[2] for row in sample) == 40
    assert sample == collect_sorted_rows(
        training_sample(documents.repartition(7), positive_ids, 10, 40)
    )


def test_detects_toxicity_in_held_out_texts_of_any_length(corpus, frame):
    rng = random.Random(0)
    texts = [
        (
            generate_toxic_text(rng, 80)
            if n % 10 == 0
            else " ".join(generate_words(rng, 80))
        )
        for n in range(1500)
    ]
    model = train_toxicity(
        corpus(texts[:1000]),
        frame(DOC_ID_SCHEMA, [(n,) for n in range(0, 1000, 20)]),
        prior=0.1,
    )

    benign_text = " ".join(generate_words(rng, 50_000))
    held_out = [
        *enumerate(texts[1000:]),
        (500, f"{benign_text} {generate_toxic_text(rng, 80)}"),
        (501, benign_text),
    ]
    held_out += [(None, text) for text in EDGE_CASE_TEXTS]
    expected = [
        (doc_id, text) for doc_id, text in held_out if doc_id is None or doc_id % 10
    ]
    assert collect_sorted_rows(
        drop_toxic(corpus(held_out), model)
    ) == collect_sorted_rows(corpus(expected))


@pytest.mark.parametrize("exact, near", [(300, 0), (0, 200), (200, 200)])
def test_duplicates_of_long_toxic_text_do_not_reduce_recall(corpus, frame, exact, near):
    rng = random.Random(0)
    texts = [
        (
            generate_toxic_text(rng, 80)
            if n % 10 == 0
            else " ".join(generate_words(rng, 80))
        )
        for n in range(3500)
    ]
    long_toxic_doc = ["".join(rng.choices("cjqwxy", k=9)) for _ in range(2500)] + [
        "snerk"
    ] * 3
    duplicates = [" ".join(long_toxic_doc)] * exact + [
        " ".join(apply_random_edits(rng, long_toxic_doc, 3)) for _ in range(near)
    ]
    positive_ids = [
        (n,) for n in (*range(0, 3000, 20), *range(3000, 3000 + len(duplicates), 2))
    ]
    n_variants = len(set(duplicates))
    model = train_toxicity(
        corpus(texts[:3000] + duplicates),
        frame(DOC_ID_SCHEMA, positive_ids),
        (300 + n_variants) / (3000 + n_variants),
    )
    clean_df = drop_toxic(corpus(texts[3000:]), model)
    assert collect_sorted_rows(clean_df.select("doc_id")) == [
        (n,) for n in range(500) if n % 10
    ]


def test_retains_all_features_with_sufficient_support(corpus, frame):
    rng = random.Random(1)
    toxic_terms = ["".join(rng.choices("cjqwxyz0123456789", k=9)) for _ in range(1200)]
    toxic_texts = [
        " ".join(rng.sample(toxic_terms, len(toxic_terms))) for _ in range(40)
    ] + [generate_toxic_text(rng, 80) for _ in range(40)]
    benign_texts = [" ".join(generate_words(rng, 80)) for _ in range(720)]
    model = train_toxicity(
        corpus(toxic_texts + benign_texts),
        frame(DOC_ID_SCHEMA, [(n,) for n in range(80)]),
        prior=0.1,
    )
    assert drop_toxic(corpus(["Zorg! blarf Zorg! blarf"]), model).isEmpty()


def test_only_near_duplicates_share_a_family(corpus):
    rng = random.Random(2)
    original = generate_words(rng, 300)
    word_lists = [apply_random_edits(rng, original, 3) for _ in range(100)] + [
        generate_words(rng, n) for n in range(100)
    ]
    assert assign_families(corpus(map(" ".join, word_lists)))["family"].to_pylist() == [
        0
    ] * 100 + list(range(100, 200))


@pytest.mark.parametrize("junk_every", [2, 8])
def test_detects_low_quality_text_with_unknown_class_prior(corpus, frame, junk_every):
    rng = random.Random(junk_every)
    texts = [
        (
            " ".join(generate_words(rng, rng.randrange(5, 200)))
            if n % junk_every
            else generate_low_quality_text(rng, 80)
        )
        for n in range(2000)
    ]
    model = train_quality(
        corpus(texts[:1600]),
        frame(DOC_ID_SCHEMA, [(n,) for n in range(0, 1600, 3) if n % junk_every]),
    )
    assert model.prior == pytest.approx(1 - 1 / junk_every, abs=0.05)
    scores = collect_sorted_rows(
        score_quality(corpus(texts[1600:] + EDGE_CASE_TEXTS), model)
    )
    assert (
        sum((score >= 0.3) == bool(n % junk_every) for n, score in scores[:400]) >= 396
    )
    assert all(0 <= score <= 1 for _, score in scores)


def test_no_positive_labels_yields_low_toxicity_and_neutral_quality(corpus, frame):
    documents = corpus(["some text", None])
    empty_ids = frame(DOC_ID_SCHEMA, [])
    assert all(
        score < 0.2
        for _, score in collect_sorted_rows(
            score_toxicity(documents, train_toxicity(documents, empty_ids, 0.1))
        )
    )
    assert collect_sorted_rows(
        score_quality(documents, train_quality(documents, empty_ids))
    ) == [(0, 0.5), (1, 0.5)]
