"""Wu-Manber multi-pattern search (Wu and Manber, 1994) over sequences of word ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from forecourt.llm.arrays import slice_by_budget, hash_tuples, concat_ranges

# Number of positions scanned per cursor. All cursors advance together in one vectorized step.
STRIPE_LENGTH = 128
PREFIX_BITS = 30
MAX_COMPARISONS = 1 << 17


class WuManber:
    """Finds all occurrences of distinct, equal-length patterns, given as the rows of a matrix."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(3, (self.length + 1) // 2)
        self._bits = min(max((8 * patterns.size).bit_length(), 10), 24)

        # Shift table: how far a window ending in a given block can advance without skipping a match.
        max_shift = min(self.length - self._block + 1, np.iinfo(np.uint8).max)
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        flat_patterns = patterns.ravel()
        ends = np.arange(self.length - 1, patterns.size, self.length)
        for shift in reversed(range(max_shift)):
            self._shifts[self._block_hashes(flat_patterns, ends - shift)] = shift

        keys = self._bucket_keys(flat_patterns, ends)
        self._bucketed = np.argsort(keys, kind="stable")
        self._keys = keys[self._bucketed]

    def search(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and pattern ids of matches, in batches of bounded size."""
        ends = self.candidate_ends(text)
        keys = self._bucket_keys(text, ends)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for chunk in slice_by_budget(bucket_sizes, MAX_COMPARISONS):
            starts = np.repeat(ends[chunk] - self.length + 1, bucket_sizes[chunk])
            pattern_ids = self._bucketed[
                concat_ranges(bucket_starts[chunk], bucket_sizes[chunk])
            ]
            is_match = (
                text[starts[:, None] + np.arange(self.length)]
                == self.patterns[pattern_ids]
            ).all(1)
            yield starts[is_match], pattern_ids[is_match]

    def candidate_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the positions that the shift table cannot rule out as the end of a match."""
        cursors = np.arange(self.length - 1, len(text), STRIPE_LENGTH)
        limits = np.minimum(cursors + STRIPE_LENGTH, len(text))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(text, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            active = cursors < limits
            cursors, limits = cursors[active], limits[active]
        return np.concatenate(candidates)

    def _block_hashes(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hash_tuples(
            *(text[ends - offset] for offset in range(self._block)), bits=self._bits
        )

    def _bucket_keys(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build keys that bucket by the last block's hash and sort each bucket by prefix hash."""
        prefix = (text[ends - offset] for offset in range(self._block - 1, self.length))
        suffix_hashes = self._block_hashes(text, ends)
        return suffix_hashes << PREFIX_BITS | hash_tuples(*prefix, bits=PREFIX_BITS)
