"""Constant-time longest common extension (LCE) queries, using a sorted sample of about 1/7 of the suffixes.

The sample is a difference cover: any two positions reach sampled positions after the same small shift
(Burkhardt and Kärkkäinen, "Fast lightweight suffix array construction and checking", 2003).
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A perfect difference set: every residue modulo 57 is the difference of two of its elements.
MODULUS = 57
DIFFERENCE_COVER = (0, 1, 3, 13, 32, 36, 43, 52)

# For each gap, a residue r in the cover such that (r + gap) % MODULUS is also in the cover.
_COVER_OFFSET_BY_GAP = np.array(
    [
        next(r for r in DIFFERENCE_COVER if (r + gap) % MODULUS in DIFFERENCE_COVER)
        for gap in range(MODULUS)
    ]
)


class CoverIndex:
    """Index for vectorized longest common extension queries on an integer sequence."""

    def __init__(self, symbols: np.ndarray) -> None:
        # Pad with unique sentinels so that every comparison stops before going out of bounds.
        padding = symbols.max(initial=0) + 1 + np.arange(2 * MODULUS)
        self._symbols = np.concatenate([symbols, padding]).astype(np.int32)
        samples = (
            np.arange(0, len(symbols) + 1, MODULUS)[:, None] + DIFFERENCE_COVER
        ).ravel()
        blocks = sliding_window_view(self._symbols, MODULUS)[samples]
        ranks = _rank_by_doubling(blocks)
        self._ranks = ranks[-1]
        self._minima = _SparseTable(_compute_lcp_array(blocks, ranks))

    def extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at each pair of distinct positions."""
        shifts = (_COVER_OFFSET_BY_GAP[(right - left) % MODULUS] - left) % MODULUS
        lengths = np.zeros(len(left), np.int64)
        active = np.flatnonzero(shifts)
        for step in range(shifts.max(initial=0)):
            active = active[
                self._symbols[left[active] + step]
                == self._symbols[right[active] + step]
            ]
            lengths[active] += 1
            active = active[shifts[active] > step + 1]
        aligned = np.flatnonzero(lengths == shifts)
        left_ranks, right_ranks = (
            self._ranks[_sample_index(pos[aligned] + shifts[aligned])]
            for pos in (left, right)
        )
        lengths[aligned] += self._minima.between(
            np.minimum(left_ranks, right_ranks), np.maximum(left_ranks, right_ranks)
        )
        return lengths


class _SparseTable:
    """Answers range minimum queries using two overlapping ranges of power-of-two length."""

    def __init__(self, values: np.ndarray) -> None:
        self._rows = np.tile(values.astype(np.int32), (len(values).bit_length(), 1))
        for level in range(1, len(self._rows)):
            half = 1 << level - 1
            prev_row = self._rows[level - 1]
            np.minimum(prev_row[:-half], prev_row[half:], out=self._rows[level, :-half])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each `values[start:end]`. Ranges must be non-empty."""
        levels = np.frexp(ends - starts)[1] - 1
        return np.minimum(
            self._rows[levels, starts], self._rows[levels, ends - (1 << levels)]
        )


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // MODULUS * len(DIFFERENCE_COVER) + np.searchsorted(
        DIFFERENCE_COVER, positions % MODULUS
    )


def _rank_by_doubling(blocks: np.ndarray) -> list[np.ndarray]:
    """Rank the sampled suffixes by prefix doubling (1, 2, 4, ... blocks) until all ranks are unique.

    Each block ends where another sampled block begins, so unsampled suffixes never need to be ranked.
    """
    ranks = [_dense_ranks(blocks.view(f"S{MODULUS * blocks.itemsize}").ravel())]
    while ranks[-1].max() + 1 < len(blocks):
        keys = ranks[-1] * np.int64(len(blocks))
        shifted_ranks = ranks[-1][len(DIFFERENCE_COVER) << len(ranks) - 1 :]
        keys[: len(shifted_ranks)] += shifted_ranks
        ranks.append(_dense_ranks(keys))
    return ranks


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int32)


def _compute_lcp_array(blocks: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sampled suffix and its successor in sorted order."""
    order = np.argsort(ranks[-1])
    left = order[:-1]
    right = order[1:]
    skipped = np.zeros(len(order) - 1, np.int64)
    for level in reversed(range(len(ranks) - 1)):
        skipped += (ranks[level][left + skipped] == ranks[level][right + skipped]) * (
            len(DIFFERENCE_COVER) << level
        )
    return skipped // len(DIFFERENCE_COVER) * MODULUS + np.argmin(
        blocks[left + skipped] == blocks[right + skipped], axis=1
    )
