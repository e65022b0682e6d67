"""Binary quantization of unit vectors for estimating cosine similarity with known error bounds.

A vector's residual from the corpus centroid is randomly rotated and reduced to its sign bits. Inverting the rotation
and applying a stored scale factor reconstructs the residual plus an orthogonal error with a stored norm and random
direction (Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error bound", 2024).
Each residual is encoded under two independent rotations. The dot product of one vector's first code and another's
second, plus their stored centroid terms, is thus an unbiased cosine estimate that needs neither original vector.

Real embeddings share a dominant direction. Without centring, the sign bits would mostly encode that direction and
every pair would remain a candidate. LSH bands still use the signs of the uncentred vector, since only then is a linked
pair's collision probability independent of its location. Bands are made wide enough to separate such vectors.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np

_STANDARD_DEVIATIONS = 4.5
_FACTOR_ROUNDING = 1e-6
# Shuffling a code to a bucket costs about as much as this many comparisons within the bucket.
_VECTORS_PER_BUCKET = 128
_MAX_BAND_BITS = 62


@dataclass(frozen=True)
class BinaryCodes:
    """Binary quantizer with `bands` LSH bands of `band_bits` bits each, and one centroid per vector dimension."""

    threshold: float
    band_bits: int
    bands: int
    seed: int = 0
    centres: Mapping[int, np.ndarray] = field(default_factory=dict, compare=False)

    @classmethod
    def for_corpus(
        cls,
        vector_count: int,
        threshold: float,
        miss_rate: float,
        seed: int = 0,
        samples: Sequence[np.ndarray] = (),
    ) -> BinaryCodes:
        """Choose enough bits per band to keep buckets small, and enough bands that a pair exactly at the threshold
        is missed with probability at most `miss_rate`. More similar pairs are missed far less often.

        `samples` holds unit vectors from the corpus, one matrix per dimension. They are used to estimate the
        centroids and the collision rate of unlinked pairs, which affects the cost but never the miss rate.
        """
        if not (0 < threshold < 1 and miss_rate > 0):
            raise ValueError(
                "The threshold must lie between 0 and 1, and the miss rate above 0."
            )
        bit_match_probs, pair_fractions = _estimate_unlinked_distribution(
            samples, threshold
        )

        def estimate_cost(band_bits: int) -> float:
            bucket_size = vector_count * (pair_fractions @ bit_match_probs**band_bits)
            return _bands_needed(band_bits, threshold, miss_rate) * max(
                bucket_size, _VECTORS_PER_BUCKET
            )

        min_band_bits = (max(vector_count - 1, 0) // _VECTORS_PER_BUCKET).bit_length()
        band_bits = min(range(min_band_bits, _MAX_BAND_BITS + 1), key=estimate_cost)
        centroids = {
            unit_vectors.shape[1]: unit_vectors.mean(axis=0) for unit_vectors in samples
        }
        return cls(
            threshold,
            band_bits,
            _bands_needed(band_bits, threshold, miss_rate),
            seed,
            centroids,
        )

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits (for the bands and both codes) and five correction factors.

        The factors are the two scales, the two squared error norms, and the centroid's dot product term.
        """
        dimension = unit_vectors.shape[1]
        rotations = self._rotations(dimension)
        centroid = self.centres.get(dimension, np.zeros(dimension))
        residuals = unit_vectors - centroid
        rotated = residuals @ rotations.transpose(0, 2, 1)
        scales = np.square(residuals).sum(axis=1) / np.maximum(
            np.abs(rotated).sum(axis=2), np.finfo(float).tiny
        )
        reconstructed = (
            np.where(rotated > 0, 1.0, -1.0) @ rotations * scales[:, :, None]
        )
        squared_errors = np.square(reconstructed - residuals).sum(axis=2)
        band_projections = unit_vectors @ rotations[
            :, : _min_code_bits(self.band_bits)
        ].transpose(0, 2, 1)
        signs = np.packbits(
            np.hstack([*(band_projections > 0), *(rotated > 0)]), axis=1
        )
        return signs, np.vstack(
            [scales, squared_errors, (unit_vectors - centroid / 2) @ centroid]
        ).T.astype(np.float32)

    def band_keys(self, codes: np.ndarray) -> np.ndarray:
        """Return an integer key per vector and band, formed from the band's bits."""
        bits = np.unpackbits(codes[:, : self._band_bytes], axis=1)
        return bits[:, _sample_band_positions(bits.shape[1], self)] @ (
            1 << np.arange(self.band_bits)
        )

    def restore(
        self, codes: np.ndarray, factors: np.ndarray, dimension: int, code_index: int
    ) -> np.ndarray:
        """Decode the first (0) or second (1) codes. The dot product of one of each is an unbiased cosine estimate."""
        signs = (
            np.unpackbits(
                np.hsplit(codes[:, self._band_bytes :], 2)[code_index], axis=1
            )
            * 2.0
            - 1
        )
        centroid_terms = np.ones((len(codes), 2))
        centroid_terms[:, code_index] = factors[:, 4]
        return np.hstack(
            [
                signs
                @ self._rotations(dimension)[code_index]
                * factors[:, code_index, None],
                centroid_terms,
            ]
        )

    def margins(
        self, left_factors: np.ndarray, right_factors: np.ndarray, dimension: int
    ) -> np.ndarray:
        """Return pairwise error margins: how far a cosine that meets the threshold may be underestimated."""
        left = left_factors[:, 2, None]
        right = right_factors[:, 3]
        variances = ((left + right) * 2 * (1 - self.threshold) + left * right) / max(
            dimension - 1, 1
        )
        return _STANDARD_DEVIATIONS * np.sqrt(variances) + _FACTOR_ROUNDING

    @property
    def _band_bytes(self) -> int:
        return 2 * _min_code_bits(self.band_bits) // 8

    def _rotations(self, dimension: int) -> np.ndarray:
        bits = max(_min_code_bits(self.band_bits), _round_up_to_word_size(dimension))
        return _rotations(bits, dimension, self.seed)


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _estimate_unlinked_distribution(
    samples: Sequence[np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sign-bit match probability and the fraction of all pairs for each cosine bin below the threshold."""
    bin_edges = np.linspace(-1, threshold, 200)
    counts = np.zeros(199)
    for unit_vectors in samples:
        counts += np.histogram(unit_vectors @ unit_vectors.T, bin_edges)[0]
    return (
        1 - np.arccos((bin_edges[:-1] + bin_edges[1:]) / 2) / math.pi,
        counts / max(sum(map(len, samples)), 1) ** 2,
    )


@lru_cache(maxsize=256)
def _bands_needed(band_bits: int, threshold: float, miss_rate: float) -> int:
    bits = 2 * _min_code_bits(band_bits)
    flip_prob = math.acos(threshold) / math.pi
    distances = np.arange(bits + 1)
    distance_probs = np.array(
        [_binomial_pmf(bits, distance, flip_prob) for distance in range(bits + 1)]
    )
    draw_indices = np.arange(band_bits)
    miss_probs = 1 - np.prod(
        np.maximum(bits - distances[:, None] - draw_indices, 0) / (bits - draw_indices),
        axis=1,
    )
    return bisect_left(
        range(1 << 40),
        True,
        1,
        key=lambda bands: distance_probs @ miss_probs**bands <= miss_rate,
    )


def _min_code_bits(band_bits: int) -> int:
    """Return the minimum code width. Bands sampled from too few bits would have correlated misses."""
    return _round_up_to_word_size(max(12 * band_bits, 128))


def _round_up_to_word_size(bits: int) -> int:
    return math.ceil(bits / 64) * 64


def _binomial_pmf(trials: int, successes: int, prob: float) -> float:
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(successes + 1)
        - math.lgamma(trials - successes + 1)
    )
    return math.exp(
        log_coefficient
        + successes * math.log(prob)
        + (trials - successes) * math.log1p(-prob)
    )


@lru_cache(maxsize=4)
def _rotations(bits: int, dimension: int, seed: int) -> np.ndarray:
    """Generate two uniformly random rotations for vectors zero-padded to `bits` components."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((2, bits, dimension))
    )
    return q * np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]


@lru_cache(maxsize=4)
def _sample_band_positions(bits: int, codes: BinaryCodes) -> np.ndarray:
    random_keys = np.random.default_rng([codes.seed, 1]).random((codes.bands, bits))
    return np.argsort(random_keys, axis=1)[:, : codes.band_bits]
