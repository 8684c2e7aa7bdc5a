"""Test the factorisation machine using explicit pairwise interactions and held-out accuracy."""

from itertools import combinations

import numpy as np
import pytest

from forecourt.llm.learning import Sample, SparseRows, minibatches
from forecourt.llm.quality_classifier import (
    NUM_FEATURES,
    FactorisationMachine,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_df,
    get_physical_plan,
    prose,
    add_conflicting_columns,
)

ROW = SparseRows(
    np.array([4]), np.array([3, 9, 20, 21]), np.array([0.5, -1.0, 2.0, 1.0])
)


@pytest.fixture
def machine():
    weights = np.random.default_rng(0).normal(0, 0.5, (NUM_FEATURES, 4))
    return FactorisationMachine(
        np.array([0.3]), weights, np.zeros(NUM_FEATURES), np.ones(NUM_FEATURES)
    )


def test_log_odds_match_explicit_pairwise_sum(machine):
    terms = machine.weights[ROW.columns] * ROW.values[:, None]
    pairwise_sum = sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    assert machine.log_odds(ROW)[0] == pytest.approx(
        0.3 + terms[:, 0].sum() + pairwise_sum
    )


def test_gradients_match_finite_differences(machine):
    gradient = machine.gradients(ROW, np.array([1]))[1]
    for index in ((3, 0), (9, 1), (20, 3), (5, 2)):
        base_loss = np.logaddexp(0, -machine.log_odds(ROW)[0])
        machine.weights[index] += 1e-7
        numerical_gradient = (
            np.logaddexp(0, -machine.log_odds(ROW)[0]) - base_loss
        ) / 1e-7
        assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)


def test_minibatch_deduplicates_rows_and_weights_by_frequency(machine):
    rows = SparseRows(np.array([3, 1]), ROW.columns, ROW.values)
    sample = Sample(rows, np.array([0, 1]), [0, 1], np.array([3, 1]))
    ((batch, labels, row_weights, _),) = minibatches(
        sample, sample.class_sizes, 1, 64, seed=0
    )
    assert (
        labels.tolist() == [0, 1]
        and row_weights.sum() == 1
        and row_weights[0] > row_weights[1]
    )
    sampled_indices = np.repeat([0, 1], (row_weights * 64).astype(int))
    expected = machine.gradients(rows.take(sampled_indices), sampled_indices, 1 / 64)
    assert all(
        map(np.allclose, machine.gradients(batch, labels, row_weights), expected)
    )


def test_separates_corrupted_from_clean_text_on_held_out_documents(spark):
    # Generate synthetic low-quality documents by deliberately corrupting prose.
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:9] * 50,
    )
    texts = [
        corruptions[n % 3](prose(n)) if n % 4 == 0 else prose(n, 20 + n)
        for n in range(300)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    rows = [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, texts[1])]
    docs = add_conflicting_columns(
        create_df(spark, "documents", rows), "score", "label", "metadata", "id"
    )
    result_df = score_quality(
        docs, fit_quality_model(docs.union(docs), create_df(spark, "labels", labels))
    )
    scores = collect_by_id(result_df)
    assert [scores[n]["predicted"] for n in range(200, 300)] == [
        int(n % 4 > 0) for n in range(100)
    ]
    assert all(0 <= row["score"] <= 1 for row in scores.values())
    assert scores[None]["score"] == scores[1]["score"]
    assert scores[300]["score"] == scores[301]["score"]
    assert "Exchange" not in get_physical_plan(result_df)


def test_learns_interactions_between_words_and_metadata(spark):
    rows = [
        (n, f"{'ab'[n % 2]} " * 9 + prose(n, 3), None, "xy"[n // 2 % 2])
        for n in range(500)
    ]
    labels = [(n, int(n % 2 == n // 2 % 2)) for n in range(500)]
    docs = create_df(spark, "documents", rows)
    model = fit_quality_model(
        docs, create_df(spark, "labels", labels[:400]), metadata=["source"]
    )
    scores = collect_by_id(score_quality(docs, model))
    assert [(n, scores[n]["predicted"]) for n in range(400, 500)] == labels[400:]


@pytest.mark.parametrize(("marks", "low", "high"), [([], 0.5, 0.5), ([(0, 0)], 0, 0.2)])
def test_handles_no_labels_or_single_class(spark, marks, low, high):
    docs = documents(spark, [prose(0), prose(1)])
    scored_df = score_quality(
        docs, fit_quality_model(docs, create_df(spark, "labels", marks), steps=50)
    )
    assert all(low <= row.score <= high for row in scored_df.collect())


@pytest.mark.parametrize(("max_values", "per_label"), [(1, 1), (10**9, 10)])
def test_max_values_limits_training_sample_size(
    spark, monkeypatch, max_values, per_label
):
    samples = []
    patch_target = "forecourt.llm.quality_classifier._train"
    monkeypatch.setattr(patch_target, lambda sample, *args: samples.append(sample))
    labels_df = create_df(spark, "labels", [(n, n % 2) for n in range(20)])
    fit_quality_model(
        documents(spark, map(prose, range(20))), labels_df, max_values=max_values
    )
    assert np.bincount(samples[0].labels).tolist() == [per_label] * 2
