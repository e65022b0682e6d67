"""Bin packing within a single task: best-fit decreasing, and a lower bound for evaluating its results."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

_DUAL_FEASIBLE_STEPS = np.arange(1, 21)[:, None]


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the first item placed in the bin) and its offset in that bin.

    Items are processed in descending size order, and each is placed in the fullest bin it fits in.
    """
    bin_ids = [0] * len(sizes)
    offsets = [0] * len(sizes)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit `r` is set while at least one bin has exactly `r` units of free space.
    free_space_mask = 0
    sorted_indices = np.argsort(-sizes, kind="stable")
    for item_index, size in zip(
        sorted_indices.tolist(), sizes[sorted_indices].tolist(), strict=True
    ):
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item_index
        bin_ids[item_index], offsets[item_index] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def bin_count_lower_bound(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack `counts[i]` items of size `sizes[i]`.

    A dual feasible function transforms sizes so that any items that fit in one bin still fit, so the
    transformed total gives a lower bound. This uses the functions from Fekete and Schepers, "New classes of
    fast lower bounds for bin packing problems", 2001: a threshold function that drops small items and rounds
    the largest up to the bin capacity, applied alone and followed by each staircase function.
    """
    best_bound = 0
    thresholds = np.union1d(sizes, capacity - sizes + 1)
    for threshold in [0, *thresholds[2 * thresholds <= capacity + 1].tolist()]:
        adjusted_sizes = np.where(
            sizes > capacity - threshold,
            capacity,
            np.where(sizes < threshold, 0, sizes),
        )
        steps, remainders = np.divmod(
            adjusted_sizes * (_DUAL_FEASIBLE_STEPS + 1), capacity
        )
        staircase_sizes = np.where(
            remainders == 0, adjusted_sizes * _DUAL_FEASIBLE_STEPS, steps * capacity
        )
        staircase_bounds = -(
            -(staircase_sizes @ counts) // (capacity * _DUAL_FEASIBLE_STEPS[:, 0])
        )
        best_bound = max(
            best_bound,
            -(-int(adjusted_sizes @ counts) // capacity),
            int(staircase_bounds.max()),
        )
    return best_bound
