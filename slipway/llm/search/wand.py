"""Exact top-k retrieval over one shard, using block-max WAND to avoid scoring most documents.

Terms can be treated as non-essential while the sum of their upper bounds stays below the score threshold.
The remaining posting lists are scanned, and only their documents can be pivots. Block-max WAND (Ding and
Suel, "Faster top-k document retrieval using block-max indexes", 2011) then bounds each non-essential term by
its maximum in the pivot's block. Non-essential lists are probed only if the pivot can still enter the top k.

To avoid a Python inner loop, all pivots for a query are found in one vectorized pass. They are then scored
in descending order of upper bound, with the threshold rising as better hits are found, until none remain.
"""

from __future__ import annotations

import numpy as np

from slipway.llm.search.index import Shard
from slipway.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    get_run_offsets,
)

BLOCK_DOCS = 64
# If non-essential terms could use the full threshold, nearly every document would be a pivot for long queries.
_NON_ESSENTIAL_SCORE_RATIO = 0.3


class WandSearcher:
    """Searches a shard using per-posting scores and block maxima for lists long enough to benefit from skipping."""

    def __init__(self, shard: Shard, scores: np.ndarray) -> None:
        self.doc_ids = shard.doc_ids
        self.postings_read = 0
        self._postings = shard.postings
        self._scores = scores
        self._holders = shard.holders
        self._bounds = lengths_to_offsets(shard.holders)
        n_blocks = len(shard.doc_ids) // BLOCK_DOCS + 1
        self._stride = n_blocks * BLOCK_DOCS

        long_lists = np.flatnonzero(shard.holders >= 4 * n_blocks)
        self._rows = np.full(len(shard.holders), -1)
        self._rows[long_lists] = np.arange(len(long_lists))
        indices = concat_ranges(self._bounds[long_lists], shard.holders[long_lists])
        # Give each long-list posting an ascending key so that one searchsorted call can advance many cursors.
        keys = (
            np.repeat(self._rows[long_lists] * self._stride, shard.holders[long_lists])
            + shard.postings[indices]
        )
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._key_scores = np.append(scores[indices], 0)
        block_starts = get_run_offsets(keys // BLOCK_DOCS)[:-1]
        self._block_max = np.zeros((len(long_lists), n_blocks))
        self._block_max.flat[keys[block_starts] // BLOCK_DOCS] = np.maximum.reduceat(
            self._key_scores, block_starts
        )
        self._list_max = self._block_max.max(axis=1)

    def best(
        self, list_ids: np.ndarray, k: int, min_score: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` documents in any of the given posting lists.

        Only documents scoring at least `min_score` are returned. Ties are broken by ascending id.
        """
        is_long = self._rows[list_ids] >= 0
        long_lists = list_ids[is_long]
        long_lists = long_lists[
            np.argsort(
                self._list_max[self._rows[long_lists]] / self._holders[long_lists]
            )
        ]
        partial_scores = self._walk(list_ids[~is_long])
        threshold = min_score or self._first_threshold(partial_scores, long_lists, k)

        cutoff = np.searchsorted(
            np.cumsum(self._list_max[self._rows[long_lists]]),
            _NON_ESSENTIAL_SCORE_RATIO * threshold,
        )
        non_essential = long_lists[:cutoff]
        partial_scores += self._walk(long_lists[cutoff:])
        upper_bounds = partial_scores + np.repeat(
            self._block_max[self._rows[non_essential]].sum(axis=0), BLOCK_DOCS
        )
        pivots = np.flatnonzero((upper_bounds >= threshold) & (partial_scores > 0))
        pivots = pivots[np.argsort(-upper_bounds[pivots])]

        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 2 * k
        while len(pivots):
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            batch_size = 2 * batch_size
            ids = np.append(ids, self.doc_ids[batch])
            scores = np.append(
                scores, partial_scores[batch] + self._jump(non_essential, batch)
            )
            top_k = np.lexsort((ids, -scores))[
                : min(k, np.count_nonzero(scores >= threshold))
            ]
            ids, scores = ids[top_k], scores[top_k]
            if len(scores) == k:
                threshold = scores[-1]
                pivots = pivots[upper_bounds[pivots] >= threshold]
        return ids, scores

    def _first_threshold(
        self, partial_scores: np.ndarray, long_lists: np.ndarray, k: int
    ) -> float:
        """Return the lowest full score among the top `k` documents ranked by their short-list scores."""
        if k >= len(partial_scores):
            return 0.0
        top_k = np.argpartition(-partial_scores, k)[:k]
        return (partial_scores[top_k] + self._jump(long_lists, top_k)).min()

    def _walk(self, list_ids: np.ndarray) -> np.ndarray:
        """Scan the given posting lists and sum the scores for each document."""
        if not len(list_ids):
            return np.zeros(self._stride)
        spans = list(
            map(
                slice,
                self._bounds[list_ids].tolist(),
                self._bounds[list_ids + 1].tolist(),
            )
        )
        doc_indices = np.concatenate([self._postings[span] for span in spans])
        self.postings_read += len(doc_indices)
        return np.bincount(
            doc_indices,
            np.concatenate([self._scores[span] for span in spans]),
            self._stride,
        )

    def _jump(self, list_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
        """Sum the given documents' scores in these long lists, using binary search to skip other postings."""
        lookup_keys = self._rows[list_ids, None] * self._stride + doc_indices
        positions = np.searchsorted(self._keys, lookup_keys)
        self.postings_read += lookup_keys.size
        return np.where(
            self._keys[positions] == lookup_keys, self._key_scores[positions], 0
        ).sum(axis=0)
