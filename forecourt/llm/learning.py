"""Shared training utilities: sparse features, bounded training samples and an optimiser."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from forecourt.llm.batches import with_batch_columns
from forecourt.sources.scratch import staged

# Limit on a training sample's stored feature values (eight bytes each), to bound driver memory.
MAX_SAMPLE_VALUES = 6_000_000

_KEY = ["label", "digest"]


@dataclass(frozen=True)
class SparseRows:
    """A CSR-like sparse matrix, stored as row lengths, column indices and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def root_shares(
        cls, chunks: Iterable[tuple[np.ndarray, np.ndarray]], n_rows: int, bits: int
    ):
        """Build a matrix of square-root relative frequencies, so that rows have unit L2 norm.

        Occurrences come in one or more chunks of row and column indices, counted incrementally.
        """
        key_type = np.uint32 if n_rows << bits <= 1 << 32 else np.int64
        key_chunks = (
            (rows << bits | columns).astype(key_type) for rows, columns in chunks
        )
        cell_keys, counts = reduce(
            _merge_counts, (np.unique(keys, return_counts=True) for keys in key_chunks)
        )
        row_idx = (cell_keys >> bits).astype(np.int64)
        frequencies = counts / np.bincount(row_idx, counts, n_rows)[row_idx]
        return cls(
            np.bincount(row_idx, minlength=n_rows),
            (cell_keys & ((1 << bits) - 1)).astype(np.int32),
            np.sqrt(frequencies, dtype=np.float32),
        )

    def extended(self, columns: np.ndarray, values: np.ndarray) -> SparseRows:
        """Return a copy with the dense ``columns`` and ``values`` appended row by row."""
        row_ends = np.repeat(np.cumsum(self.lengths), values.shape[1])
        return SparseRows(
            self.lengths + values.shape[1],
            np.insert(
                self.columns, row_ends, np.broadcast_to(columns, values.shape).ravel()
            ),
            np.insert(self.values, row_ends, values.ravel()),
        )

    def take(self, rows: np.ndarray | slice) -> SparseRows:
        """Return the selected rows in the given order."""
        indices = concat_ranges(
            lengths_to_offsets(self.lengths)[:-1][rows], self.lengths[rows]
        )
        return SparseRows(
            self.lengths[rows], self.columns[indices], self.values[indices]
        )

    def squared(self) -> SparseRows:
        """Return the element-wise square."""
        return SparseRows(self.lengths, self.columns, self.values**2)

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, in time linear in the number of stored values."""
        product = np.zeros((len(self.lengths), dense.shape[1]))
        non_empty = self.lengths > 0
        terms = dense.take(self.columns, axis=0) * self.values[:, None]
        product[non_empty] = np.add.reduceat(
            terms, lengths_to_offsets(self.lengths)[:-1][non_empty]
        )
        return product

    def transposed_times(self, dense: np.ndarray, n_features: int) -> np.ndarray:
        """Multiply the transpose, which has ``n_features`` rows, by a dense matrix."""
        terms = dense.T[:, segment_ids(self.lengths)] * self.values
        return np.stack(
            [np.bincount(self.columns, row, n_features) for row in terms], axis=1
        )


def _merge_counts(
    *tallies: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*tallies))
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts)


@dataclass(frozen=True)
class Sample:
    """Training features, labels as indices into sorted ``classes``, and unsampled class sizes."""

    features: SparseRows
    labels: np.ndarray
    classes: list
    class_sizes: np.ndarray


def draw_stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    featurize: Callable[..., SparseRows],
    max_rows: int,
    seed: int,
    max_values: int = MAX_SAMPLE_VALUES,
) -> Sample:
    """Sample and featurize at most ``max_rows`` labelled documents, with an equal quota per class.

    ``docs`` has ``id``, ``text`` and any other inputs to ``featurize``; ``labels`` has ``id`` and
    ``label``. Null labels and ids are ignored, and documents are deduplicated within each label.
    Ids are sampled first and broadcast, so no text is shuffled. Sampling for a class also stops
    after the document that exhausts its share of ``max_values``.
    """
    labels = labels.dropna().distinct().join(docs.select("id"), "id", "semi")
    class_sizes = dict(
        sorted(labels.groupBy("label").count().limit(max_rows + 1).collect())
    )
    if len(class_sizes) > max_rows:
        raise ValueError(
            f"there are more classes than the {max_rows} rows of the sample"
        )
    if not class_sizes:
        empty = np.zeros(0, np.int64)
        return Sample(SparseRows(empty, empty, empty), empty, [], empty)

    def featurize_batch(*inputs: list) -> list[pa.Array]:
        features = featurize(*inputs)
        offsets = lengths_to_offsets(features.lengths)
        return [
            pa.ListArray.from_arrays(offsets, flat)
            for flat in (features.columns, features.values)
        ]

    input_columns = [F.col(name) for name in docs.columns if name != "id"]
    sampled_docs = docs.join(
        _sample_ids(labels, class_sizes, max_rows // len(class_sizes), seed), "id"
    )
    featurized = (
        with_batch_columns(
            sampled_docs,
            featurize_batch,
            "columns array<int>, values array<float>",
            *input_columns,
        )
        .select(
            "label", F.xxhash64(*input_columns).alias("digest"), "columns", "values"
        )
        .dropDuplicates(_KEY)
    )
    with staged(featurized) as candidates:
        costs = candidates.select("label", "digest", F.size("columns").alias("cost"))
        table = candidates.join(
            _limit_per_class(costs, max_values / len(class_sizes)), _KEY
        ).toArrow()
    table = table.sort_by([(name, "ascending") for name in _KEY])
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    sparse_arrays = (columns.value_lengths(), columns.flatten(), values.flatten())
    label_to_index = {label: index for index, label in enumerate(class_sizes)}
    return Sample(
        SparseRows(*(array.to_numpy() for array in sparse_arrays)),
        np.array([label_to_index[label] for label in table["label"].to_pylist()]),
        list(class_sizes),
        np.array(list(class_sizes.values())),
    )


def _sample_ids(
    labels: DataFrame, class_sizes: dict, quota: int, seed: int
) -> DataFrame:
    """Select the ``quota`` ids with the lowest seeded hash in each class.

    A hash threshold first downsamples each class to slightly above its quota, so ranking stays
    cheap regardless of class size.
    """
    target_size = quota + 6 * math.sqrt(quota) + 20
    fractions = F.create_map(
        *(
            F.lit(x)
            for label, n in class_sizes.items()
            for x in (label, target_size / n)
        )
    )
    uniform_hash = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 53)) / (1 << 53)
    downsampled = labels.where(uniform_hash < fractions[F.col("label")])
    candidates = downsampled.select(
        "label", uniform_hash.alias("draw"), "id", F.lit(1).alias("cost")
    )
    return _limit_per_class(candidates, quota).select("id", "label")


def _limit_per_class(df: DataFrame, budget: float) -> DataFrame:
    """Collect and sort a small, narrow ``df``; keep rows until their label's cost hits budget."""
    table = df.toArrow().sort_by([(name, "ascending") for name in df.columns])
    costs = table.select(["label", "cost"]).to_pandas()
    preceding_cost = costs.groupby("label")["cost"].cumsum() - costs["cost"]
    return F.broadcast(
        df.sparkSession.createDataFrame(
            table.filter(preceding_cost.to_numpy() < budget)
        )
    )


def minibatches(
    sample: Sample, class_weights: np.ndarray, steps: int, batch_size: int, seed: int
) -> Iterator[tuple[SparseRows, np.ndarray, np.ndarray, float]]:
    """Yield seeded minibatches of ``batch_size`` rows, sampled with replacement by class weight.

    Each batch holds the distinct rows, their labels, their sample weights (fraction of the draws)
    and the fraction of steps remaining. Deduplication means a long document from a small class is
    processed once per step, however often it is drawn.
    """
    probs = (class_weights / np.bincount(sample.labels))[sample.labels]
    probs /= probs.sum()
    batches = np.random.default_rng(seed).choice(
        len(probs), (steps, batch_size), p=probs
    )
    for step, batch in enumerate(batches):
        rows, counts = np.unique(batch, return_counts=True)
        yield sample.features.take(rows), sample.labels[
            rows
        ], counts / batch_size, 1 - step / steps


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), which updates ``parameters`` in place."""

    def __init__(self, parameters: np.ndarray, epsilon: float = 1e-8) -> None:
        self._parameters = parameters
        self._epsilon = epsilon
        self._steps = 0
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Apply one parameter update from the gradient of the loss."""
        gradient = gradient.astype(self._parameters.dtype, copy=False)
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        denominator = np.sqrt(self._square / (1 - 0.99**self._steps)) + self._epsilon
        self._parameters -= (
            learning_rate / (1 - 0.9**self._steps) * self._mean / denominator
        )
