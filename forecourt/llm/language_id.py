"""Identifies languages with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword. One logistic classifier over hashed letter n-grams predicts each bit,
and loss-weighted decoding (Escalera, Pujol and Radeva, 2010) picks the nearest codeword, weighting
each bit by its classifier's accuracy on that language.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import slice_by_budget, hash_tuples, segment_ids
from forecourt.llm.batches import with_batch_columns
from forecourt.llm.learning import (
    MAX_SAMPLE_VALUES,
    Adam,
    Sample,
    SparseRows,
    draw_stratified_sample,
    minibatches,
)

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3, 4)
NGRAM_BITS = 16
# Chunk size, in characters, for counting the n-grams of long texts.
PIECE_LENGTH = 1 << 18


@dataclass(frozen=True)
class LanguageCodes:
    """A fitted model: per-language -1/+1 codewords and bit reliability; per-bit n-gram weights."""

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of classifier margins to language scores by softmax of negative loss."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.codewords > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.codewords < 0)).T
        # Codewords differ in about half their bits, so twice a gap in loss is a typical margin.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_codes(
    docs: DataFrame,
    *,
    max_examples: int = 8_000,
    max_values: int = MAX_SAMPLE_VALUES,
    steps: int = 300,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageCodes:
    """Fit a model on at most ``max_examples`` documents, with an equal quota per language.

    Rows with a null id, a null language or no letters are ignored. Duplicate texts count once.

    ``max_values`` bounds the sample's memory: a document stores one eight-byte value per distinct
    n-gram. Sampling for a language stops after the document that exhausts its equal share of this
    budget, so long texts yield fewer examples unless ``max_values`` is raised.
    """
    docs_with_letters = docs.filter(F.col(text_column).rlike(r"\p{L}"))
    sample = draw_stratified_sample(
        docs.select(id_column, text_column).toDF("id", "text"),
        docs_with_letters.select(id_column, F.col(language_column).cast("string")).toDF(
            "id", "label"
        ),
        letter_ngrams,
        max_examples,
        seed,
        max_values,
    )
    codewords = design_codewords(len(sample.classes), seed)
    weights = np.zeros((1 << NGRAM_BITS, codewords.shape[1]), np.float32)
    if len(codewords) > 1:
        optimiser = Adam(weights, epsilon=1e-5)
        batches = minibatches(
            sample, np.ones(len(codewords)), steps, 32 + len(codewords), seed
        )
        for features, labels, sample_weights, lr_scale in batches:
            bits = codewords[labels]
            errors = (
                -bits
                * np.exp(-np.logaddexp(0, bits * features.times(weights)))
                * sample_weights[:, None]
            )
            optimiser.step(
                features.transposed_times(errors, len(weights)), 0.05 * lr_scale
            )
    return LanguageCodes(
        sample.classes,
        codewords,
        _compute_bit_reliability(sample, codewords, weights),
        weights,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageCodes,
    *,
    min_lead: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag.

    A prediction is ambiguous unless its score exceeds the second best by at least ``min_lead``.
    Ties go to the first language in sorted order. If the text is null or has no letters, or the
    model has no languages, the result is ``und`` with score 0 and ambiguous. Requires no shuffle.
    """

    def predict_batch(texts: list[bytes]) -> tuple:
        features = letter_ngrams(texts)
        scores = np.zeros((len(texts), len(model.languages) + 2))
        if model.languages:
            scores[:, 2:] = (
                model.decode(features.times(model.weights))
                * (features.lengths > 0)[:, None]
            )
        # Two leading padding columns give an all-zero row a best and a second-best label.
        labels = np.array([UNDETERMINED, UNDETERMINED, *model.languages], object)
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        return labels[scores.argmax(axis=1)], best, best - second_best < min_lead

    schema = "lang_pred string, score double, ambiguous boolean"
    return with_batch_columns(
        docs, predict_batch, schema, text_column, slice_bytes=1 << 17
    )


def letter_ngrams(texts: list[bytes]) -> SparseRows:
    """Extract hashed lowercase letter n-grams, collapsing runs of non-letters to one separator."""
    padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
    codepoints = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    doc_idx = segment_ids([len(text) for text in padded])
    is_letter = np.strings.isalpha(codepoints.view("<U1"))
    keep_mask = np.ones(len(codepoints), bool)
    keep_mask[1:] = is_letter[1:] | is_letter[:-1] | (doc_idx[1:] != doc_idx[:-1])
    codepoints, doc_idx = (codepoints * is_letter)[keep_mask], doc_idx[keep_mask]
    chunks = (
        _first_chunk_ngrams(codepoints[n:], doc_idx[n:])
        for n in range(0, len(codepoints), PIECE_LENGTH)
    )
    return SparseRows.root_shares(chunks, len(texts), NGRAM_BITS)


def _first_chunk_ngrams(
    codepoints: np.ndarray, doc_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of n-grams starting in the first chunk, wherever they end."""
    codepoints = codepoints[: PIECE_LENGTH + max(NGRAM_SIZES) - 1].astype(np.uint64)
    rows, columns = [], []
    for size in NGRAM_SIZES:
        count = min(max(len(codepoints) - size + 1, 0), PIECE_LENGTH)
        is_valid = (
            doc_idx[:count] == doc_idx[size - 1 :][:count]
            if size > 1
            else codepoints[:count] > 0
        )
        hashes = hash_tuples(
            *(codepoints[n : n + count] for n in range(size)), bits=NGRAM_BITS
        )
        rows.append(doc_idx[:count][is_valid])
        columns.append(hashes[is_valid])
    return np.hstack(rows), np.hstack(columns)


def design_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Build an exhaustive code for up to six languages, or else the best-separated random code."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 1))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2.0 - 1
    n_bits = math.ceil(10 * math.log2(n_languages))
    balanced_splits = np.tile(np.arange(n_languages)[:, None] % 2 * 2.0 - 1, n_bits)
    rng = np.random.default_rng(seed)
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _compute_bit_reliability(
    sample: Sample, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute each classifier's accuracy by language, normalised to sum to one per language."""
    n_correct = np.ones(codewords.shape)
    for batch in slice_by_budget(sample.features.lengths, 1 << 17):
        labels = sample.labels[batch]
        np.add.at(
            n_correct,
            labels,
            sample.features.take(batch).times(weights) * codewords[labels] > 0,
        )
    return n_correct / n_correct.sum(axis=1, keepdims=True)
