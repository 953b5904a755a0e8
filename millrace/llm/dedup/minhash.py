"""Word shingling and circulant MinHash signatures (Li and Li, 2021)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from millrace.llm.arrays import splitmix64, lengths_to_offsets, concat_ranges
from millrace.llm.words import EncodedWords

# Sized so that the permuted values for a batch of shingles fit in the CPU cache.
SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class CirculantMinHash:
    """Compute shingle sets, MinHash signatures and LSH band keys for texts.

    A text's shingles are its distinct n-grams of ``shingle_words`` words. A shorter text has one
    shingle, and a text without words has none. Sets with Jaccard similarity ``s`` share no band
    with probability ``(1 - s ** rows_per_band) ** bands``: by default 5e-7 at 0.8 and 2e-16 at 0.9.
    """

    shingle_words: int = 5
    bands: int = 48
    rows_per_band: int = 6
    universe: int = 1 << 20
    seed: int = 0

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial shingle permutation and the permutation that is circularly shifted."""
        rng = np.random.default_rng(self.seed)
        return tuple(rng.permutation(self.universe).astype(np.int32) for _ in range(2))

    @cached_property
    def _shifts(self) -> np.ndarray:
        """A view whose row ``i`` is the second permutation at ``i`` under each circular shift."""
        num_hashes = self.bands * self.rows_per_band
        wrapped = np.resize(self.permutations[1], self.universe + num_hashes - 1)
        return np.lib.stride_tricks.sliding_window_view(wrapped, num_hashes)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: the minimum over the hashed shingles for each shift."""
        positions = self.permutations[0][shingles % self.universe]
        min_hashes = np.full(self._shifts.shape[1], self.universe, np.int32)
        for start in range(0, len(positions), SHINGLE_BATCH_SIZE):
            shifted = self._shifts[positions[start : start + SHINGLE_BATCH_SIZE]]
            np.minimum(min_hashes, shifted.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one row per shingle set, with a 64-bit key for each band of its signature."""
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        banded = signatures.reshape(len(shingle_sets), self.bands, self.rows_per_band)
        keys = splitmix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows_per_band):
            keys = splitmix64(keys + banded[:, :, row])
        return keys.view(np.int64)

    def hashed_sets(self, words: EncodedWords) -> list[np.ndarray]:
        """Return each text's shingles as sorted 64-bit hashes that are consistent across tasks."""
        hashes = pd.util.hash_array(
            words.distinct.to_numpy(zero_copy_only=False), categorize=False
        )
        return self._sets(
            hashes[words.codes], words.counts, lambda acc, word: splitmix64(acc) + word
        )

    def exact_sets(self, words: EncodedWords) -> list[np.ndarray]:
        """Return each text's shingles as small, collision-free integer ids."""
        base = len(words.distinct) + 1
        codes = words.codes.astype(np.int64) + 1
        return self._sets(
            codes, words.counts, lambda acc, word: pd.factorize(acc * base + word)[0]
        )

    def _sets(
        self, values: np.ndarray, counts: np.ndarray, combine: Callable
    ) -> list[np.ndarray]:
        """Reduce each sliding window of values with ``combine``. Short texts are zero-padded."""
        padded_lengths = np.maximum(counts, self.shingle_words) * (counts > 0)
        offsets = lengths_to_offsets(padded_lengths)
        padded = np.zeros(offsets[-1] + self.shingle_words, values.dtype)
        padded[concat_ranges(offsets[:-1], counts)] = values
        shingles = padded[: offsets[-1]]
        for step in range(1, self.shingle_words):
            shingles = combine(shingles, padded[step : offsets[-1] + step])
        window_counts = np.maximum(padded_lengths - self.shingle_words + 1, 0)
        return [
            _distinct(shingles[start : start + n])
            for start, n in zip(offsets, window_counts)
        ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]
