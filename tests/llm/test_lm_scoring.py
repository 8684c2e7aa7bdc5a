"""Test the recurrent language model against reference counts and a stepwise forward pass."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from forecourt.llm import recurrent
from forecourt.llm.lm_scoring import LOOKUP_BYTES, fit_language_model, score_likelihood
from forecourt.llm.recurrent import END, Network, log_likelihoods, window_gradient
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_df,
    prose,
    add_conflicting_columns,
    words,
)


@pytest.fixture(scope="module")
def network():
    initial = Network.from_frequencies(np.ones((3, 4)), hidden=5, seed=0)
    return replace(
        initial, values=np.random.default_rng(1).normal(0, 0.6, len(initial.values))
    )


def stepwise_log_likelihood(network, sequence):
    w = network.named(network.values)
    state = np.zeros(network.hidden)
    total = 0.0
    for previous, symbol in zip([END, *sequence], sequence):
        input_proj, hidden_proj = (
            w.embedding[previous] @ w.input + w.gate_bias[:, 0],
            state @ w.recurrent,
        )
        reset, update = (
            1 / (1 + np.exp(-2 * (input_proj[n] + hidden_proj[n]))) for n in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(symbol, network.class_size)
        for weights, bias, target in (
            (w.class_weights, w.class_bias, class_id),
            (w.member_weights[class_id], w.member_bias[class_id], member_id),
        ):
            exp_logits = np.exp(weights @ state + bias[:, 0])
            total += math.log(exp_logits[target] / exp_logits.sum())
    return total


def test_hidden_state_persists_across_windows(network):
    rng = np.random.default_rng(2)
    sequences = [
        [*rng.integers(1, 12, n), END]
        for n in (0, 1, 1700, 40, *rng.integers(0, 9, 600))
    ]
    lengths = np.array([len(seq) for seq in sequences])
    actual = log_likelihoods(network, np.concatenate(sequences), lengths, window=2)
    assert np.allclose(
        actual, [stepwise_log_likelihood(network, seq) for seq in sequences]
    )


@pytest.mark.parametrize("memory", [0, 6])
def test_chunked_scoring_matches_single_pass(network, monkeypatch, memory):
    """A high update gate bias retains hidden state, so each chunk depends on all earlier chunks."""
    monkeypatch.setattr(recurrent, "STRETCH_SYMBOLS", 8)
    network = replace(network, values=network.values.copy())
    network.named(network.values).gate_bias[1] += memory
    rng = np.random.default_rng(3)
    sequences = [[*rng.integers(1, 12, n), END] for n in (0, 7, 8, 15, 16, 100, 1500)]
    lengths = np.array([len(seq) for seq in sequences])
    actual = log_likelihoods(network, np.concatenate(sequences), lengths, window=2)
    expected = [stepwise_log_likelihood(network, seq) for seq in sequences]
    assert actual == pytest.approx(expected, rel=1e-10)


def test_large_logits_do_not_overflow(network):
    scaled = replace(network, values=network.values.astype(np.float32))
    scaled.named(scaled.values).class_weights[:] *= 100
    (actual,) = log_likelihoods(
        scaled, np.array([3, 7, 11, END]), np.array([4]), window=2
    )
    assert actual == pytest.approx(
        stepwise_log_likelihood(scaled, [3, 7, 11, END]), rel=1e-4
    )


def test_backpropagation_matches_finite_differences(network):
    sequences = [[3, 7, END], [11, END], [5, 5, 1, 9, END]]
    targets = np.concatenate(sequences).reshape(2, 5).T
    gradient, _ = window_gradient(
        network, np.roll(targets, 1, 0), targets, np.zeros((2, 5))
    )

    def loss(values):
        return -sum(
            stepwise_log_likelihood(replace(network, values=values), seq)
            for seq in sequences
        )

    perturbations = np.eye(len(gradient)) * 1e-6
    numerical_gradient = [
        (loss(network.values + h) - loss(network.values - h)) / 2e-6
        for h in perturbations
    ]
    assert np.allclose(gradient, numerical_gradient, atol=1e-6)


@pytest.mark.parametrize("common_words", [5, 100_000])
def test_counts_are_exact_regardless_of_broadcast_vocabulary_size(spark, common_words):
    train_texts = [*EDGE_CASE_TEXTS, *(prose(seed) for seed in range(20)), prose(0)]
    model = fit_language_model(
        documents(spark, train_texts), common_words=common_words, phases=1
    )
    rows = [
        *enumerate([*train_texts, prose(99), "never seen"]),
        (0, None),
        (None, "One one"),
    ]
    docs = add_conflicting_columns(
        create_df(spark, "documents", rows), "row", "word", "count", "score", "rare"
    )
    counts = Counter(token for text in train_texts for token in (*words(text), None))
    smoothed_total = counts.total() + len(counts) + 1

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in (*words(text), None)]
        base_score = pytest.approx(
            sum(math.log10((count + 1) / smoothed_total) for count in token_counts)
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            base_score,
        )

    actual = sorted(
        score_likelihood(docs, model).collect(), key=lambda row: str(row[0])
    )
    rows.sort(key=lambda row: str(row[0]))
    assert [row[:5] for row in actual] == [build_expected_row(*row) for row in rows]
    assert all(-math.inf < row.score < 0 for row in actual)


def test_score_is_independent_of_other_texts_in_batch(spark):
    texts = [prose(seed) for seed in range(3)]
    model = fit_language_model(documents(spark, texts), common_words=20, phases=1)
    docs = documents(spark, [*texts, "x" * LOOKUP_BYTES, *texts]).coalesce(1)
    scores = [
        row.score for row in score_likelihood(docs, model).orderBy("doc_id").collect()
    ]
    assert scores[4:] == pytest.approx(scores[:3]) and len(set(scores[:4])) == 4


def test_training_learns_word_order(spark):
    def make_word_cycle(start):
        return [f"w{(start + n) % 23}" for n in range(80)]

    train_df = documents(
        spark, [" ".join(make_word_cycle(n)[: 30 + n % 47]) for n in range(300)]
    )
    model = fit_language_model(train_df.repartition(2))
    test_df = documents(
        spark, [" ".join(make_word_cycle(5)), " ".join(reversed(make_word_cycle(5)))]
    )
    scores = collect_by_id(score_likelihood(test_df, model))
    assert scores[0]["base_score"] == pytest.approx(scores[1]["base_score"])
    assert scores[1]["score"] < scores[1]["base_score"] < 3 * scores[0]["score"]


def test_model_fitted_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_language_model(documents(spark, []), phases=1)
    (row,) = score_likelihood(documents(spark, ["two words"]), model).collect()
    assert row[1:5] == (3, 0, 0, 0.0) and row.score < 0
