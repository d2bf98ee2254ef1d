"""Tests for the causal language model's gradients and the unigram baseline's scores."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rankshelf.llm.attention import ModelConfig, ForwardPass
from rankshelf.llm.batches import Ragged
from rankshelf.llm.word_unigrams import unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    tokenize,
)

TINY_ARCHITECTURE = ModelConfig(
    slots=8, classes=3, width=4, key_width=2, hidden=5, context=6, stride=4
)


def to_ragged(*sequences) -> Ragged:
    return Ragged.from_arrow(pa.array(sequences, pa.list_(pa.int32())))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = TINY_ARCHITECTURE.initial_weights().astype(np.float64) * 2
    inputs = rng.integers(0, 8, (3, 6))
    targets = rng.integers(0, 3, (3, 6))
    loss_mask = rng.random((3, 6)) < 0.8

    def compute_loss(params: np.ndarray) -> float:
        return (
            -ForwardPass(TINY_ARCHITECTURE, TINY_ARCHITECTURE.unflatten(params), inputs)
            .log_probabilities(targets)[loss_mask]
            .mean()
        )

    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    gradient = ForwardPass(
        TINY_ARCHITECTURE, TINY_ARCHITECTURE.unflatten(weights), inputs
    ).gradient(targets, loss_mask)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)
    float32_gradient = ForwardPass(
        TINY_ARCHITECTURE,
        TINY_ARCHITECTURE.unflatten(weights.astype(np.float32)),
        inputs,
    ).gradient(targets, loss_mask)
    assert np.linalg.norm(float32_gradient - gradient) < 0.05 * np.linalg.norm(gradient)


def piecewise_linear_exp(logits: np.ndarray) -> np.ndarray:
    base2_exponents = logits / math.log(2)
    return 2 ** np.floor(base2_exponents) * (1 + base2_exponents % 1)


@pytest.mark.parametrize("max_common_words", [0, 30, 100_000])
def test_unigram_scores_match_reference_implementation(
    spark, odd_docs, max_common_words
):
    training_rows = [
        *EDGE_CASE_ROWS[:6],
        (20, generate_text(20, 3000)),
        (20, generate_text(20, 3000)),
    ]
    counts = Counter(
        token for _, text in training_rows for token in [*tokenize(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                counts.total(),
                pytest.approx(score),
            )
        )
    actual_df = unigram_scores(
        odd_docs, documents(spark, training_rows), max_common_words=max_common_words
    )
    assert sort_rows(actual_df.collect()) == sort_rows(expected)


def test_unigram_scores_with_empty_training_set_or_input(odd_docs, no_docs):
    assert {tuple(row)[2:] for row in unigram_scores(odd_docs, no_docs).collect()} == {
        (0, 0, 0.0)
    }
    assert unigram_scores(no_docs, no_docs).collect() == []
