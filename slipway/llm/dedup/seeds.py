"""Select seeds from a block of texts so that texts sharing a passage produce matching seeds.

Consecutive shared phrases that always co-occur appear in the same documents, so they merge into one seed: a span.
Every occurrence of a rare span is a candidate source. That would be quadratic for a common span, so it is matched
only to its first occurrence. Two passage-length seed types then bypass documents that contain only a fragment:
windows of common phrases, and common spans paired with a phrase one passage length ahead.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from slipway.llm.dedup.shared_phrases import CLOSES, COMMON, OPENS, Block
from slipway.llm.support.arrays import lengths_to_offsets, stable_argsort
from slipway.llm.support.words import mix64


@dataclass(frozen=True)
class SeedingStrategy:
    """Seed selection for passages of `min_words` words with fewer than `max_edit_rate` edits per word."""

    min_words: int
    max_edit_rate: float

    @property
    def phrase_words(self) -> int:
        """Minimum run of matching words that outweighs an edit. An alignment needs such a run to gain score."""
        return min(int(1 / self.max_edit_rate), self.min_words // 2)

    @property
    def needed_words(self) -> int:
        """Minimum number of matching words in a seed and its context to rule out a spurious match.

        With k-word phrases, an alignment trimmed to its maximum score has k matching words in its first run
        and 3k - 2 in its first three, separated by two edits. Otherwise it has at most four edits, and half
        of its matching words are in the three runs at one end. A seed at that end therefore always passes `alike`.
        """
        return min(3 * self.phrase_words - 2, (self.min_words - 4) // 2)

    @property
    def reach(self) -> int:
        """Number of context words on each side of a seed that can count towards `needed_words`."""
        return max(self.needed_words - self.phrase_words, 0) + 2

    @property
    def record(self) -> np.dtype:
        """Structured dtype of a seed: its `hash`, position, `length`, and one byte per context word in `around`."""
        position_fields = [
            ("block", "i8"),
            ("doc_id", "i8"),
            ("row_hash", "i8"),
            ("start", "i4"),
        ]
        return np.dtype(
            [
                ("hash", "u8"),
                *position_fields,
                ("length", "i4"),
                ("is_rare", "?"),
                ("around", "u1", (2, self.reach)),
            ]
        )

    def of(self, block: Block, marks: list[bytes]) -> np.ndarray:
        """Return the block's seeds, sorted by hash and then by position."""
        phrase_hashes = block.phrases(self.phrase_words)
        flags = block.flags(phrase_hashes, marks)
        is_shared = flags != 0
        is_common = flags & COMMON != 0
        is_span_start = (flags & OPENS != 0) | (
            is_shared & np.roll(flags & CLOSES != 0, 1)
        )
        starts = np.flatnonzero(is_span_start)
        ends = (
            np.flatnonzero(is_shared & np.roll(is_span_start | ~is_shared, -1))
            + self.phrase_words
        )

        is_common_span = is_common[starts]
        seeds_by_type = [
            (phrase_hashes[starts], starts, ends),
            self._windows(block, is_common, starts, ends),
            self._pairs(
                block,
                phrase_hashes * is_common,
                starts[is_common_span],
                ends[is_common_span],
            ),
        ]
        hashes, starts, ends = map(np.concatenate, zip(*seeds_by_type, strict=True))
        order = stable_argsort(hashes)
        seeds = self._records(
            block, hashes[order], starts[order], ends[order], ~is_common[starts[order]]
        )
        return seeds.compress(~self._is_enclosed(seeds))

    def alike(self, seeds: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return a mask of earlier sources that match enough of the seed's context, within two word positions."""
        seed_context, source_context = (
            np.ascontiguousarray(side["around"].T) for side in (seeds, sources)
        )
        is_match = seed_context == source_context
        for shift in (1, 2):
            is_match[shift:] |= seed_context[shift:] == source_context[:-shift]
            is_match[:-shift] |= seed_context[:-shift] == source_context[shift:]
        match_counts = seeds["length"] + (is_match & (seed_context != 0)).sum(
            axis=(0, 1)
        )
        return (sources["doc_id"] < seeds["doc_id"]) & (
            match_counts >= self.needed_words
        )

    def _windows(
        self, block: Block, is_common: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple:
        """Build seeds for passage-length windows that contain only common phrases.

        The set of documents containing a window changes only where either end of the window enters a new span.
        """
        last_offset = self.min_words - self.phrase_words
        window_starts = np.union1d(starts, starts - last_offset)
        window_starts = window_starts[
            (window_starts >= 0) & (window_starts + last_offset < len(is_common))
        ]
        prefix_sums = lengths_to_offsets(is_common)
        window_starts = window_starts[
            prefix_sums[window_starts + last_offset + 1] - prefix_sums[window_starts]
            == last_offset + 1
        ]
        return (
            block.phrases(self.min_words)[window_starts],
            window_starts,
            ends[np.searchsorted(starts, window_starts + last_offset, "right") - 1],
        )

    def _pairs(
        self,
        block: Block,
        common_hashes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> tuple:
        """Pair each span with the largest common-phrase hash a passage length ahead, tolerating edits in between.

        See Sahlin, "Effective sequence similarity detection with strobemers", 2021.
        """
        text_ends = np.append(block.firsts, len(block.words))[
            np.searchsorted(block.firsts, starts, "right")
        ]
        lookahead_offsets = (
            starts[:, None]
            + self.min_words
            + np.arange(-self.phrase_words, self.phrase_words)
        )
        max_hashes = common_hashes[
            np.minimum(lookahead_offsets, text_ends[:, None] - 1)
        ].max(axis=1)
        has_pair = max_hashes != 0
        return (
            (common_hashes[starts] + mix64(max_hashes))[has_pair],
            starts[has_pair],
            ends[has_pair],
        )

    def _records(
        self,
        block: Block,
        hashes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        is_rare: np.ndarray,
    ) -> np.ndarray:
        text_indices = np.searchsorted(block.firsts, starts, "right") - 1
        seeds = np.empty(len(hashes), self.record)
        seeds["hash"], seeds["block"], seeds["is_rare"] = hashes, block.number, is_rare
        seeds["doc_id"], seeds["row_hash"] = (
            block.doc_ids[text_indices],
            block.row_hashes[text_indices],
        )
        seeds["start"], seeds["length"] = (
            starts - block.firsts[text_indices],
            ends - starts,
        )
        windows = sliding_window_view(
            np.maximum(block.words.astype(np.uint8), block.words > 0), self.reach
        )
        seeds["around"] = np.stack(
            [windows[starts - self.reach], windows[ends]], axis=1
        )
        return seeds

    def _is_enclosed(self, seeds: np.ndarray) -> np.ndarray:
        """Return a mask of redundant common seeds: those between two identical seeds whose passages leave no gap."""
        is_repeat = (np.diff(seeds["hash"]) == 0) & (np.diff(seeds["row_hash"]) == 0)
        is_repeat &= np.diff(seeds["start"] // self.min_words) == 0
        repeat_indices = np.flatnonzero(is_repeat)
        is_repeat[repeat_indices] = (
            seeds["around"][repeat_indices] == seeds["around"][repeat_indices + 1]
        ).all(axis=(1, 2))
        is_enclosed = np.zeros(len(seeds), bool)
        is_enclosed[1:-1] = is_repeat[1:] & is_repeat[:-1]
        return is_enclosed & ~seeds["is_rare"]
