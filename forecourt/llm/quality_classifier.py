"""Scores document quality with a factorisation machine (Rendle, 2010).

Features are hashed words, text structure statistics, and hashed metadata values. Pairwise
interactions are modelled with low-rank factors, so a feature can be neutral in one type of document
and indicate low quality in another.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import segment_ids
from forecourt.llm.batches import with_batch_columns
from forecourt.llm.learning import (
    MAX_SAMPLE_VALUES,
    Adam,
    Sample,
    SparseRows,
    draw_stratified_sample,
    minibatches,
)
from forecourt.llm.words import TokenizedTexts, non_blank_lines, split_words

WORD_BITS = 15
METADATA_BUCKETS = 1 << 10
NUM_STATISTICS = 15
STATISTICS_OFFSET = (1 << WORD_BITS) + METADATA_BUCKETS
NUM_FEATURES = STATISTICS_OFFSET + NUM_STATISTICS

# Character classes used for ratio features: uppercase, digits, periods and commas, other symbols.
CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, ".,", string.punctuation)
_BYTE_TO_CLASS = bytes(
    next((i for i, chars in enumerate(CHARACTER_CLASSES, 1) if chr(byte) in chars), 0)
    for byte in range(256)
)


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters and feature standardisation statistics.

    Each row of ``weights`` holds one feature's linear weight followed by its latent factors.
    """

    bias: np.ndarray
    weights: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def log_odds(self, features: SparseRows) -> np.ndarray:
        """Return the predicted log odds for each row."""
        return self._forward(self._standardised(features))[0]

    def gradients(
        self,
        features: SparseRows,
        labels: np.ndarray,
        sample_weights: np.ndarray | float = 1.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the bias and weight gradients of the sample-weighted sum of logistic losses."""
        rows = self._standardised(features)
        log_odds, factor_sums = self._forward(rows)
        errors = ((_sigmoid(log_odds) - labels) * sample_weights)[:, None]
        gradient = rows.transposed_times(
            np.hstack([errors, errors * factor_sums]), NUM_FEATURES
        )
        gradient[:, 1:] -= self.weights[:, 1:] * rows.squared().transposed_times(
            errors, NUM_FEATURES
        )
        return errors.sum(axis=0), gradient

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the log odds and per-factor sums for each row.

        The pairwise interaction term is computed as (square of the sum - sum of the squares) / 2.
        """
        totals = rows.times(self.weights)
        linear, factor_sums = totals[:, 0], totals[:, 1:]
        squared_norms = np.einsum("ij,ij->i", self.weights[:, 1:], self.weights[:, 1:])
        sum_squares = rows.squared().times(squared_norms[:, None])[:, 0]
        return (
            self.bias + linear + ((factor_sums**2).sum(axis=1) - sum_squares) / 2,
            factor_sums,
        )

    def _standardised(self, rows: SparseRows) -> SparseRows:
        values = (rows.values - self.centre[rows.columns]) / self.scale[rows.columns]
        return SparseRows(rows.lengths, rows.columns, values.clip(-4, 4))


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns used to train it."""

    machine: FactorisationMachine
    metadata: Sequence[str | Column]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    metadata: Sequence[str | Column] = (),
    rank: int = 8,
    max_examples: int = 20_000,
    max_values: int = MAX_SAMPLE_VALUES,
    steps: int = 300,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a binary classifier for label 1 on at most ``max_examples`` labelled documents.

    ``metadata`` lists categorical columns or expressions; null is treated as its own category. Null
    labels and labels with no matching document are ignored. With no labels, every score is 0.5.

    ``max_values`` limits the sample's memory use: each document stores one 8-byte value per distinct
    feature. The budget is split equally between classes, and sampling for a class stops after the
    document that exhausts its share. Long texts therefore yield fewer examples unless
    ``max_values`` is increased.
    """
    inputs = docs.select(id_column, text_column, _metadata_buckets(metadata))
    binary_labels = labels.select(
        id_column, (F.col(label_column).cast("int") == 1).cast("int")
    )
    sample = draw_stratified_sample(
        inputs.toDF("id", "text", "metadata"),
        binary_labels.toDF("id", "label"),
        quality_features,
        max_examples,
        seed,
        max_values,
    )
    return QualityModel(_train(sample, rank, steps, seed), metadata)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score`` >= 0.5).

    Null and empty texts are scored as having no words. Does not trigger a shuffle.
    """
    machine = model.machine

    def score_batch(texts: list[bytes], metadata: list[list[int]]) -> list[np.ndarray]:
        return [_sigmoid(machine.log_odds(quality_features(texts, metadata)))]

    buckets = _metadata_buckets(model.metadata)
    scored = with_batch_columns(docs, score_batch, "score double", text_column, buckets)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_features(texts: list[bytes], metadata: list[list[int]]) -> SparseRows:
    """Build feature rows from hashed words, one-hot metadata and text statistics, in that order."""
    words = split_words(texts)
    word_ids, vocabulary = words.numbered()
    buckets = np.fromiter(
        map(zlib.crc32, vocabulary.to_numpy(zero_copy_only=False)), np.int64
    )
    buckets %= 1 << WORD_BITS
    bow = SparseRows.root_shares(
        [(segment_ids(words.counts), buckets[word_ids])], len(texts), WORD_BITS
    )
    metadata_indices = np.array(metadata, np.int64) + (1 << WORD_BITS)
    return bow.extended(metadata_indices, np.ones(metadata_indices.shape)).extended(
        np.arange(STATISTICS_OFFSET, NUM_FEATURES),
        _text_statistics(texts, words, word_ids, bow),
    )


def _text_statistics(
    texts: list[bytes], words: TokenizedTexts, word_ids: np.ndarray, bow: SparseRows
):
    text_ids = segment_ids(words.counts)
    word_lengths = np.diff(words.offsets)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)) / np.maximum(words.counts, 1)

    repeats_previous = np.zeros(len(word_ids), bool)
    repeats_previous[1:] = (word_ids[1:] == word_ids[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    concentration = np.bincount(
        segment_ids(bow.lengths), bow.squared().values ** 2, len(texts)
    )
    return np.column_stack(
        [
            np.log1p(words.counts),
            1 / np.sqrt(words.counts + 1),
            np.log1p(bow.lengths) / np.log(words.counts + 2),
            np.sqrt(concentration),
            np.log1p(mean_per_word(word_lengths)),
            mean_per_word(word_lengths <= 3),
            mean_per_word(word_lengths > 20),
            mean_per_word(repeats_previous),
            [_layout_features(text) for text in texts],
        ]
    )


def _layout_features(text: bytes) -> list[float]:
    """Compute character- and line-level features.

    These are the character class ratios, the fraction of duplicate lines, the fraction of lines
    with terminal punctuation, and the log-scaled mean line length.
    """
    char_classes = np.frombuffer(text.translate(_BYTE_TO_CLASS), np.uint8)
    lines = non_blank_lines(text) or [b""]
    return [
        *np.bincount(char_classes, minlength=len(CHARACTER_CLASSES) + 1)[1:]
        / max(len(text), 1),
        1 - len(set(lines)) / len(lines),
        sum(line.rstrip().endswith((b".", b"?", b'"')) for line in lines) / len(lines),
        np.log1p(len(text) / len(lines)),
    ]


def _metadata_buckets(metadata: Sequence[str | Column]) -> Column:
    hashes = [F.xxhash64(F.lit(index), value) for index, value in enumerate(metadata)]
    return F.array(*(F.pmod(h, F.lit(METADATA_BUCKETS)) for h in hashes)).cast(
        "array<int>"
    )


def _train(sample: Sample, rank: int, steps: int, seed: int) -> FactorisationMachine:
    weights = np.zeros((NUM_FEATURES, 1 + rank), np.float32)
    centre = np.zeros(NUM_FEATURES, np.float32)
    scale = np.ones(NUM_FEATURES, np.float32)
    machine = FactorisationMachine(np.zeros(1), weights, centre, scale)
    if not sample.classes:
        return machine

    features = sample.features
    statistics = features.values[features.columns >= STATISTICS_OFFSET].reshape(
        -1, NUM_STATISTICS
    )
    centre[STATISTICS_OFFSET:] = statistics.mean(axis=0)
    scale[STATISTICS_OFFSET:] = statistics.std(axis=0) + 0.02
    weights[:, 1:] = np.random.default_rng(seed).normal(0, 0.02, (NUM_FEATURES, rank))

    # The L2 penalty is a Gaussian prior, so it weakens as the sample grows. Factors are
    # regularised more strongly than linear weights.
    penalty = np.array([1] + [10] * rank, np.float32) * (1 / len(sample.labels) + 2e-4)
    bias_optimiser = Adam(machine.bias)
    weight_optimiser = Adam(weights, epsilon=1e-4)
    for rows, labels, sample_weights, lr_scale in minibatches(
        sample, sample.class_sizes, steps, 128, seed
    ):
        bias_grad, weight_grad = machine.gradients(
            rows, np.take(sample.classes, labels), sample_weights
        )
        bias_optimiser.step(bias_grad, 0.1 * lr_scale)
        weight_optimiser.step(weight_grad + penalty * weights, 0.04 * lr_scale)
    return machine


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
