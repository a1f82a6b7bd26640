"""Test the network's gradients and the trained model's scores on unseen text."""

import random

import numpy as np
import pyarrow as pa
import pytest

from seclog.llm.batches import Words
from seclog.llm.masked_model import TrainingConfig, score_texts, train_masked_model
from seclog.llm.network import WindowNetwork
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
    words,
)


def generate_sentences(seed, count=20):
    """Generate synthetic sentences in which the noun and verb always agree."""
    rng = random.Random(seed)
    return " ".join(f"the noun{n} verb{n} ." for n in rng.choices(range(8), k=count))


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(
        spark, [(n, generate_sentences(n)) for n in range(1500)]
    ).repartition(3)
    return train_masked_model(docs, TrainingConfig(batch_size=64))


@pytest.fixture(scope="module")
def rare_model(spark):
    """Train on synthetic text whose rare words share one class and agree with their noun."""
    samples = np.random.default_rng(0).integers(16, size=(1500, 20))
    texts = [" ".join(f"the noun{n % 4} zq{n} ." for n in row) for row in samples]
    docs = create_documents_df(spark, enumerate(texts)).repartition(3)
    return train_masked_model(docs, TrainingConfig(batch_size=64, min_share=0.03))


def test_gradient_matches_finite_differences():
    network = WindowNetwork(5, 4, 1, 3, 6)
    rng = np.random.default_rng(0)
    weights = 5 * network.initial_weights(np.full(4, 0.25), 0).astype(float)
    examples = rng.integers(5, size=(9, 2)), rng.integers(4, size=9)

    def loss(delta):
        return -network.log_probabilities(weights + delta, *examples).mean()

    numerical_grad = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, *examples) == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_class_and_word_level_gradient_matches_finite_differences():
    network = WindowNetwork(5, 4, 1, 3, 6, 2)
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(network.initial_weights(np.full(4, 0.25), 0)))
    (contexts, candidates), classes = rng.integers(5, size=(2, 9, 2, 3)), rng.integers(
        4, size=9
    )

    def loss(delta):
        perturbed = weights + delta
        class_log_probs, mixtures = network.predict(perturbed, contexts, classes)
        positive, negative = (
            (mixtures * network.affinities(perturbed, candidates[:, n])).sum(1)
            for n in (0, 1)
        )
        return -(class_log_probs + np.log(positive / (positive + negative))).mean()

    numerical_grad = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, contexts, classes, candidates) == pytest.approx(
        numerical_grad, abs=1e-6
    )


def test_swapping_rare_words_within_class_lowers_score(spark, rare_model):
    texts = ["the noun0 zq0 . the noun1 zq1 .", "the noun0 zq1 . the noun1 zq0 ."]
    original, swapped = sorted(
        score_texts(create_documents_df(spark, enumerate(texts)), rare_model).collect()
    )
    assert original.pseudo_log_likelihood > swapped.pseudo_log_likelihood + 2


def test_scores_unseen_text_with_bidirectional_context(spark, model):
    fluent = generate_sentences("unseen", 100)
    shuffled = " ".join(random.Random(0).sample(fluent.split(), 400))
    docs = create_documents_df(spark, enumerate([fluent, shuffled, "qzx " * 400]))
    scores = [
        row.pseudo_perplexity for row in sorted(score_texts(docs, model).collect())
    ]
    # With one-sided context, one word in four has eight options, so perplexity is at least 1.68.
    assert 1 < scores[0] < 1.3
    assert 10 < scores[1] < scores[2]


def test_document_score_is_sum_of_word_log_likelihoods(spark, model):
    def compute_reference_score(text):
        inputs, classes, in_class_log_probs = model.word_classes.describe(
            Words.split(pa.array([text or ""]))
        )
        padding = [[model.network.n_inputs - 1] * 3] * 2
        padded = [*padding, *inputs, *padding]
        contexts = [
            padded[n : n + 2] + padded[n + 3 : n + 5] for n in range(len(inputs))
        ]
        class_log_probs, mixtures = model.network.predict(
            model.weights, np.array(contexts), classes
        )
        affinities = model.network.affinities(model.weights, inputs)
        affinities[[word not in vocabulary for word in words(text)]] = 1
        affinity_ratios = (mixtures * affinities).sum(1) / (
            mixtures * model.class_affinities[classes]
        ).sum(1)
        return (class_log_probs + in_class_log_probs + np.log(affinity_ratios)).sum()

    vocabulary = set(model.word_classes.listed.to_pylist())
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, generate_sentences(1)), *EDGE_CASE_ROWS])
    )
    actual = score_texts(docs, model, keep=["text"]).collect()
    assert len(actual) == 1 + len(EDGE_CASE_ROWS)
    for row in actual:
        assert row.n_tokens == len(words(row.text))
        assert row.pseudo_log_likelihood == pytest.approx(
            compute_reference_score(row.text), rel=1e-4
        )
        assert (row.pseudo_perplexity is None) == (row.n_tokens == 0)


def test_rare_word_probabilities_are_proportional_to_counts(spark):
    # Synthetic words from a single class; the last is too long for the vocabulary list.
    counts = {"zqa": 1, "zqbb": 2, "zqccc": 7, "zqd": 30, "zq" + "e" * 100: 200}
    corpus = [
        generate_sentences(0, 1000),
        *(f"{word} " * count for word, count in counts.items()),
    ]
    config = TrainingConfig(epochs=0, min_share=0.01)
    untrained_model = train_masked_model(
        create_documents_df(spark, enumerate(corpus)), config
    )
    texts = [*counts, "zqunseen", "zqa zqa zqa", "zqccc zqccc zqccc"]
    docs = create_documents_df(spark, [(None, text) for text in texts * 2])
    actual = score_texts(docs, untrained_model, keep=["text"]).collect()
    assert sorted(row.text for row in actual) == sorted(texts * 2)
    probs = {row.text: np.exp(row.pseudo_log_likelihood) for row in actual}
    assert {word: probs[word] / probs["zqa"] for word in counts} == pytest.approx(
        counts
    )
    assert probs["zqccc zqccc zqccc"] / probs["zqa zqa zqa"] == pytest.approx(7**3)
    assert 0 < probs["zqunseen"] < probs["zqa"]


def test_training_on_edge_case_rows_is_reproducible(spark):
    docs = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    first, second = (
        train_masked_model(docs, TrainingConfig(epochs=1)).weights for _ in range(2)
    )
    assert np.isfinite(first).all() and np.allclose(first, second)
