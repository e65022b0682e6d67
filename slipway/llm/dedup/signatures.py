"""Compute and compare shingle sets and their MinHash signatures locally within a task."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from slipway.llm.support.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    reduce_lists,
    get_run_offsets,
    value_counts_per_list,
)
from slipway.llm.support.words import TokenizedTexts, mix64

_STANDARD_DEVIATIONS = 5
_SHINGLES_PER_PRODUCT = 4_096


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configuration for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their sets of `shingle_words`-word shingles is at
    least `threshold`. A signature has one long per band, which packs a few bits from each of the band's
    min-hash values. With the defaults, the probability that a pair shares no band (a false negative) is
    1 in 17,000 at similarity 0.8 and 1 in 4 million at 0.85.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    minima_per_band: int = 6
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of each text's distinct shingles, and the offsets that delimit each set."""
        shingles, _, bounds = value_counts_per_list(
            *TokenizedTexts.of(texts).phrases(self.shingle_words)
        )
        return shingles, bounds

    def signatures(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute one signature row per shingle set. Each min-hash uses its own multiply-add hash function."""
        shape = (self.bands, self.minima_per_band, 2)
        hash_params = np.random.default_rng(self.seed).integers(
            1 << 32, size=shape, dtype=np.uint32
        )
        values = shingles.astype(np.uint32)
        hashed = np.empty_like(values)
        signatures = np.zeros((self.bands, len(bounds) - 1), np.uint64)
        for band, band_params in zip(signatures, hash_params, strict=True):
            for multiplier, addend in band_params:
                np.add(
                    np.multiply(values, multiplier | 1, out=hashed), addend, out=hashed
                )
                min_hashes = reduce_lists(np.minimum, hashed, bounds).astype(np.uint64)
                band[:] = band << self._bits | mix64(min_hashes) >> (64 - self._bits)
        return np.ascontiguousarray(signatures.T).view(np.int64)

    @property
    def most_differing_bits(self) -> int:
        """High-probability upper bound on the Hamming distance between signatures of a pair at the threshold.

        Each min-hash differs with probability 1 - similarity, in which case half of its bits differ on average.
        """
        mismatch_prob = 1 - self.threshold
        num_hashes = self.bands * self.minima_per_band
        mean = mismatch_prob * self._bits / 2
        variance = mismatch_prob * self._bits * (self._bits + 1) / 4 - mean**2
        return math.ceil(
            num_hashes * mean + _STANDARD_DEVIATIONS * math.sqrt(num_hashes * variance)
        )

    def alike(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of set pairs whose exact Jaccard similarity meets the threshold, using integer arithmetic."""
        sizes = np.diff(bounds)
        intersection_sizes = _intersections(shingles, bounds)
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        union_sizes = np.maximum(sizes[:, None] + sizes - intersection_sizes, 1)
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )

    @property
    def _bits(self) -> int:
        return min(64 // self.minima_per_band, 32)


def _intersections(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, as the incidence matrix times its transpose."""
    order = np.argsort(shingles)
    doc_freqs = np.diff(get_run_offsets(shingles[order]))
    set_indices = get_parent_indices(bounds)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    column_bounds = lengths_to_offsets(doc_freqs[doc_freqs > 1])
    intersection_sizes = np.zeros((len(bounds) - 1,) * 2, np.int64)
    for start in range(0, len(column_bounds) - 1, _SHINGLES_PER_PRODUCT):
        chunk_bounds = column_bounds[start : start + _SHINGLES_PER_PRODUCT + 1]
        incidence = np.zeros(
            (len(intersection_sizes), len(chunk_bounds) - 1), np.float32
        )
        incidence[
            set_indices[chunk_bounds[0] : chunk_bounds[-1]],
            get_parent_indices(chunk_bounds),
        ] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes
