"""Index arithmetic for ragged data stored in flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that each cost at most ``budget`` or contain a single element."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def hash_tuples(*fields: np.ndarray, bits: int = 63) -> np.ndarray:
    """Compute a multiplicative hash in ``[0, 2 ** bits)`` for each tuple of integers."""
    hashes = np.full(len(fields[0]), len(fields), np.uint64)
    for field in fields:
        hashes <<= np.uint64(1)
        hashes += field.astype(np.uint64, copy=False)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return (hashes >> np.uint64(64 - bits)).view(np.int64)
