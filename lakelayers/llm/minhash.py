"""MinHash sketches, Bayesian pruning and exact set intersections for the Jaccard join."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from lakelayers.llm.words import RaggedArray, hash_words, lower_case, hash_ngrams

SKETCH_DTYPE = np.dtype("<u2")

_WORKING_BYTES = 8_000_000


@dataclass(frozen=True)
class MinHashSimilarity:
    """The similarity criterion for texts and the MinHash LSH settings for finding similar pairs.

    Texts are similar if their sets of `shingle_words` consecutive lowercase words have a Jaccard
    similarity of at least `threshold`. A pair is a candidate if its MinHash sketches match on all
    `band_size` values in any of the `bands`. With the defaults, the LSH false negative rate is
    3e-6 for a pair exactly at the threshold and 7e-9 for a pair at 0.85. A candidate is pruned
    once its probability of reaching the threshold falls below `tolerance`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    bands_per_step: int = 4
    tolerance: float = 1e-6
    seed: int = 0

    @property
    def band_bytes(self) -> int:
        return self.band_size * SKETCH_DTYPE.itemsize

    def shingles(self, texts: pa.Array) -> RaggedArray:
        return hash_ngrams(hash_words(texts, lower_case), self.shingle_words)

    def sketches(self, shingles: RaggedArray) -> np.ndarray:
        """Return one row of 16-bit MinHash values per text, all zeros for a text with no words."""
        num_hashes = self.bands * self.band_size
        multipliers = (
            np.random.RandomState(self.seed).randint(0, 2**32, num_hashes, np.uint32)
            | 1
        )
        non_empty = shingles.lengths() > 0
        starts = shingles.bounds[:-1][non_empty]
        values = (shingles.values >> 32).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        minima = np.zeros((num_hashes, len(shingles)), np.uint32)
        for row, multiplier in zip(minima, multipliers):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        # The minima are biased towards small values, so rehash them before taking the high bits.
        return np.ascontiguousarray(
            (minima * np.uint32(0x9E3779B1) >> 16).T, SKETCH_DTYPE
        )

    def fewest_matches(self, num_compared: int) -> int:
        """Return the minimum matches out of `num_compared` needed to avoid pruning at `tolerance`.

        Under a uniform prior, m matches out of n give the posterior Beta(m + 1, n - m + 1). Its
        mass above the threshold equals the CDF of Binomial(n + 1, threshold) at m.
        """
        trials = num_compared + 1
        p = self.threshold
        q = 1 - self.threshold
        pmf = (
            math.comb(trials, m) * p**m * q ** (trials - m) for m in range(num_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(pmf))

    def surviving_pairs(
        self,
        sketches: np.ndarray,
        bands: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare the sketches of row pairs incrementally and return the pairs that are not pruned.

        `bands` gives the band in which each row was paired. A pair that also matches in an earlier
        band is handled by that band, so it is verified and counted only once.
        """
        matches = np.zeros(len(left), np.int32)
        for first_band in range(0, self.bands, self.bands_per_step):
            if not len(left):
                break
            step_bands = np.arange(
                first_band, min(first_band + self.bands_per_step, self.bands)
            )
            num_compared = (first_band + len(step_bands)) * self.band_size
            values = np.ascontiguousarray(
                sketches[:, first_band * self.band_size : num_compared].T
            )
            equal = values.take(left, axis=1) == values.take(right, axis=1)
            matches += equal.sum(axis=0, dtype=np.int32)
            band_matches = equal.reshape(len(step_bands), self.band_size, -1).all(
                axis=1
            )
            matched_earlier = (band_matches & (step_bands[:, None] < bands[left])).any(
                axis=0
            )
            keep = ~matched_earlier & (matches >= self.fewest_matches(num_compared))
            left = left[keep]
            right = right[keep]
            matches = matches[keep]
        return left, right

    def are_similar(
        self, sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Check the exact Jaccard similarity of each pair of `sets` against the threshold."""
        sizes = np.array([len(shingles) for shingles in sets])
        overlap = intersection_sizes(sets, left, right)
        return overlap >= self.threshold * (sizes[left] + sizes[right] - overlap) - 1e-9


def intersection_sizes(
    sets: Sequence[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of `sets`, using bitmaps of the shared values."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_repeat = np.r_[False, np.diff(values[order]) == 0]
    is_shared = is_repeat | np.r_[is_repeat[1:], False]
    set_indices = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[
        order[is_shared]
    ]
    columns = np.cumsum(~is_repeat[is_shared]) - 1

    overlap = np.zeros(len(left), np.int64)
    column_count = int(columns[-1]) + 1 if len(columns) else 0
    width = 64 * max(1, math.ceil(min(column_count, _WORKING_BYTES / len(sets)) / 64))
    pairs_per_batch = max(1, _WORKING_BYTES // width)
    for first_column in range(0, column_count, width):
        cells = slice(*np.searchsorted(columns, [first_column, first_column + width]))
        present = np.zeros((len(sets), width), bool)
        present[set_indices[cells], columns[cells] - first_column] = True
        bitmaps = np.packbits(present, axis=1).view(np.uint64)
        for start in range(0, len(left), pairs_per_batch):
            pairs = slice(start, start + pairs_per_batch)
            intersection = bitmaps[left[pairs]] & bitmaps[right[pairs]]
            overlap[pairs] += np.bitwise_count(intersection).sum(axis=1, dtype=np.int64)
    return overlap
