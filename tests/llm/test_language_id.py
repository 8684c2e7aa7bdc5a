"""Test language identification using held-out accuracy on synthetic languages."""

import random
from itertools import combinations

import numpy as np
import pytest

from forecourt.llm import language_id
from forecourt.llm.language_id import (
    LanguageCodes,
    design_codewords,
    fit_language_codes,
    identify_languages,
    letter_ngrams,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    get_physical_plan,
    prose,
    add_conflicting_columns,
)


def generate_language_text(language, seed, length=40):
    rng = random.Random(language)
    syllables = ["".join(rng.choices("aeioubdgklmnrstжéß", k=2)) for _ in range(14)]
    return prose(seed, length, syllables)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, generate_language_text(n % 8, n), f"l{n % 8}") for n in range(240)]
    rows += [
        rows[0],
        (300, generate_language_text(0, 0), None),
        (301, None, "mute"),
        (None, "word", "nameless"),
    ]
    docs = add_conflicting_columns(create_df(spark, "documents", rows), "label", "id")
    return fit_language_codes(docs, steps=100)


@pytest.mark.parametrize("languages", [4, 5, 6, 7, 40])
def test_decoding_corrects_single_bit_errors(languages):
    codewords = design_codewords(languages)
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) >= 4
    decoder = LanguageCodes(
        [], codewords, np.full(codewords.shape, 1 / codewords.shape[1]), np.empty(0)
    )
    for bit in range(codewords.shape[1]):
        margins = 3 * codewords * np.where(np.arange(codewords.shape[1]) == bit, -1, 1)
        assert decoder.decode(margins).argmax(axis=1).tolist() == list(range(languages))


@pytest.mark.parametrize("piece_length", [1, 2, 3, 50])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, piece_length):
    texts = [
        text.encode()
        for text in (
            generate_language_text(0, 0),
            "",
            "12",
            "a",
            generate_language_text(1, 1),
            "終 é",
        )
    ]
    expected = letter_ngrams(texts)
    monkeypatch.setattr(language_id, "PIECE_LENGTH", piece_length)
    np.testing.assert_equal(vars(letter_ngrams(texts)), vars(expected))


def test_identifies_language_of_held_out_texts_without_shuffle(spark, model):
    docs = add_conflicting_columns(
        documents(spark, [generate_language_text(n % 8, -n, 15) for n in range(1, 81)]),
        "score",
    )
    result_df = identify_languages(docs, model)
    assert [row.lang_pred for row in result_df.collect()] == [
        f"l{n % 8}" for n in range(1, 81)
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_uses_full_text_and_flags_even_language_mix_as_ambiguous(spark, model):
    texts = [
        f"{generate_language_text(1, 1, 500)} {generate_language_text(2, 1, length)}"
        for length in (30_000, 500)
    ]
    skewed, balanced = identify_languages(documents(spark, texts), model).collect()
    assert (skewed.lang_pred, skewed.ambiguous, balanced.ambiguous) == (
        "l2",
        False,
        True,
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + ½ = ? 😀 _", "終", "a", "a"]
    for row in identify_languages(documents(spark, texts), model).collect():
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert (
            row.lang_pred in ["und", *(f"l{n}" for n in range(8))]
            and 0 <= row.score <= 1
        )


@pytest.mark.parametrize(
    ("label", "expected"), [(None, ("und", 0.0)), ("solo", ("solo", 1.0))]
)
def test_handles_zero_or_one_training_language(spark, label, expected):
    docs = create_df(spark, "documents", [(1, "some words", label)])
    (row,) = identify_languages(docs, fit_language_codes(docs)).collect()
    assert (row.lang_pred, row.score) == expected


def test_max_values_limits_training_sample_size(spark):
    docs = create_df(
        spark,
        "documents",
        [(n, generate_language_text(n % 2, n), f"l{n % 2}") for n in range(20)],
    )
    capped_model, full_model = (
        fit_language_codes(docs, max_values=n, steps=5) for n in (1, 10**9)
    )
    assert capped_model.weights.any(axis=1).sum() < full_model.weights.any(axis=1).sum()
