"""Chain and extend the seed matches between a pair of texts into aligned passages."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, count
from typing import NamedTuple

# Penalty per word that a chain skips in either text. Each anchor word scores 1.
GAP_COST = 0.1
# X-drop threshold: abandon an alignment once it falls this many edits below its best score.
_DROP_OFF_EDITS = 5
# Shorter runs of matching words occur by chance, so they don't justify extending a passage past many edits.
_END_WORDS = 3


class Anchor(NamedTuple):
    """An exact match of `length` words, at `start` in the text and `source_start` in the source."""

    start: int
    source_start: int
    length: int


class Alignment(NamedTuple):
    """A text span aligned to a source span with `edits` word substitutions, insertions or deletions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    def score(self, edit_cost: float) -> float:
        """Return the combined length of both spans minus the edit penalty."""
        return (
            self.end
            - self.start
            + self.source_end
            - self.source_start
            - edit_cost * self.edits
        )


class MaxFenwickTree:
    """Fenwick tree for prefix maximum queries over entries that only increase."""

    def __init__(self, size: int) -> None:
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Store `entry` at `index` if it is greater than the current entry."""
        node = index + 1
        while node < len(self._nodes) and entry > self._nodes[node]:
            self._nodes[node] = entry
            node += node & -node

    def best(self, prefix_length: int) -> tuple[float, int]:
        """Return the maximum of the first `prefix_length` entries."""
        max_entry = self._nodes[0]
        while prefix_length:
            max_entry = max(max_entry, self._nodes[prefix_length])
            prefix_length &= prefix_length - 1
        return max_entry


def compute_chain_scores(anchors: Sequence[Anchor]) -> tuple[list[float], list[int]]:
    """Return the score and predecessor index of the best chain ending at each of the sorted anchors.

    The gap penalty splits into one term for the gap's start and one for its end. The best predecessor is
    therefore a prefix maximum over source positions, among anchors that have already ended in the text.
    This takes O(n log n) overall (Abouelhoda and Ohlebusch, "Chaining algorithms for multiple genome
    comparison", 2005).
    """
    source_ends = sorted({anchor.source_start + anchor.length for anchor in anchors})
    pending = sorted(
        ((anchor.start + anchor.length, i) for i, anchor in enumerate(anchors)),
        reverse=True,
    )
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    predecessors = []
    for start, source_start, length in anchors:
        while pending[-1][0] <= start:
            end, index = pending.pop()
            source_end = anchors[index].source_start + anchors[index].length
            adjusted_score = scores[index] + GAP_COST * (end + source_end)
            tree.offer(bisect_left(source_ends, source_end), (adjusted_score, index))
        adjusted_score, predecessor = tree.best(bisect_right(source_ends, source_start))
        gain = adjusted_score - GAP_COST * (start + source_start)
        scores.append(length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
    return scores, predecessors


def build_chains(anchors: Sequence[Anchor]) -> list[list[Anchor]]:
    """Partition the sorted anchors into collinear chains (ascending in both texts), with the best chain first."""
    if len(anchors) == 1:
        return [list(anchors)]
    scores, predecessors = compute_chain_scores(anchors)
    chains, visited = [], {-1}
    for index in sorted(range(len(anchors)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def extend_anchors(
    words: Sequence[int], source: Sequence[int], chain: Iterable[Sequence[int]]
) -> list[Anchor]:
    """Extend each anchor in both directions to a maximal exact match."""
    anchors: list[Anchor] = []
    for start, source_start, length in chain:
        end = start + length
        diagonal = source_start - start
        if (
            anchors
            and anchors[-1].source_start - anchors[-1].start == diagonal
            and end <= anchors[-1].start + anchors[-1].length
        ):
            continue
        min_start = max(-diagonal, 0)
        max_end = min(len(words), len(source) - diagonal)
        while start > min_start and words[start - 1] == source[start - 1 + diagonal]:
            start -= 1
        while end < max_end and words[end] == source[end + diagonal]:
            end += 1
        anchors.append(Anchor(start, start + diagonal, end - start))
    return anchors


def align(
    words: Sequence[int],
    source: Sequence[int],
    chain: Iterable[Sequence[int]],
    max_edit_rate: float,
) -> list[Alignment]:
    """Extend a chain's anchors into alignments with fewer than `max_edit_rate` edits per word.

    Adjacent alignments are merged if each scores more than the cost of replacing the entire gap between them.
    """
    edit_cost, alignments = 2 / max_edit_rate, []
    prev_end = prev_source_end = 0
    for start, source_start, length in chain:
        overlap = max(prev_end - start, prev_source_end - source_start, 0)
        if overlap >= length:
            continue
        pos = start + overlap
        source_pos = source_start + overlap
        left = _align_prefix(
            words[prev_end:pos][::-1],
            source[prev_source_end:source_pos][::-1],
            edit_cost,
        )
        right = _align_prefix(words[pos:], source[source_pos:], edit_cost)
        current = Alignment(
            start=pos - left.end,
            end=pos + right.end,
            source_start=source_pos - left.source_end,
            source_end=source_pos + right.source_end,
            edits=left.edits + right.edits,
        )
        gap = max(current.start - prev_end, current.source_start - prev_source_end)
        if alignments and edit_cost * gap < min(
            alignments[-1].score(edit_cost), current.score(edit_cost)
        ):
            previous = alignments.pop()
            edits = previous.edits + gap + current.edits
            current = previous._replace(
                end=current.end, source_end=current.source_end, edits=edits
            )
        alignments.append(current)
        prev_end = current.end
        prev_source_end = current.source_end
    return alignments


def extend_alignment(
    words: Sequence[int], source: Sequence[int], core: Alignment, max_edit_rate: float
) -> Alignment:
    """Return the longest extension of `core` that ends in matching words and stays below `max_edit_rate`.

    `align` stops at the maximum score, so it omits edit-heavy ends that still fit the overall edit budget.
    An extension qualifies if about half of its words match, or if its last three do.
    """
    edit_cost = 2 / max_edit_rate
    core_score = core.score(edit_cost)
    drop_off = max(core_score + edit_cost, edit_cost * _DROP_OFF_EDITS)

    def find_extensions(
        flank: Sequence[int], source_flank: Sequence[int]
    ) -> list[tuple[float, int, int, int]]:
        return sorted(
            (-score, end, source_end, edits)
            for score, end, source_end, edits in _iter_match_ends(
                flank, source_flank, edit_cost, drop_off
            )
            if 2 * edits <= max(end, source_end) + 1
            or (
                min(end, source_end) >= _END_WORDS
                and flank[:end][-_END_WORDS:] == source_flank[:source_end][-_END_WORDS:]
            )
        )

    right_extensions = find_extensions(words[core.end :], source[core.source_end :])
    furthest = list(accumulate((extension[1:] for extension in right_extensions), max))
    longest = core
    for cost, left, source_left, left_edits in find_extensions(
        words[: core.start][::-1], source[: core.source_start][::-1]
    ):
        if feasible_count := bisect_left(right_extensions, (core_score - cost,)):
            right, source_right, right_edits = furthest[feasible_count - 1]
            deltas = (
                -left,
                right,
                -source_left,
                source_right,
                left_edits + right_edits,
            )
            extended = Alignment(*map(sum, zip(core, deltas, strict=True)))
            longest = max(
                longest, extended, key=lambda alignment: alignment.end - alignment.start
            )
    return longest


def _align_prefix(
    words: Sequence[int], source: Sequence[int], edit_cost: float
) -> Alignment:
    """Return the highest-scoring alignment that starts at the beginning of both texts."""
    candidates = _iter_match_ends(words, source, edit_cost, edit_cost * _DROP_OFF_EDITS)
    _, end, source_end, edits = max(candidates, key=lambda candidate: candidate[0])
    return Alignment(0, end, 0, source_end, edits)


def _iter_match_ends(
    words: Sequence[int], source: Sequence[int], edit_cost: float, drop_off: float
) -> Iterator[tuple[float, int, int, int]]:
    """Yield `(score, end, source_end, edits)` for prefix alignments that end after a run of matching words.

    Tracks the furthest position reached on each diagonal as the edit count increases (Zhang, Schwartz, Wagner
    and Miller, "A greedy algorithm for aligning DNA sequences", 2000).
    """
    size, source_size = len(words), len(source)
    best_score, frontier = 0.0, {0: 0}
    for edits in count():
        next_frontier: dict[int, int] = {}
        for diagonal, run_start in frontier.items():
            pos = run_start
            max_end = min(size, source_size - diagonal)
            while pos < max_end and words[pos] == source[pos + diagonal]:
                pos += 1
            score = 2 * pos + diagonal - edit_cost * edits
            if pos > run_start or not edits:
                best_score = max(best_score, score)
                yield score, pos, pos + diagonal, edits
            if score > best_score - drop_off:
                for next_diagonal, next_pos in (
                    (diagonal, pos + 1),
                    (diagonal - 1, pos + 1),
                    (diagonal + 1, pos),
                ):
                    if (
                        next_frontier.get(next_diagonal, -1) < next_pos <= size
                        and next_pos + next_diagonal <= source_size
                    ):
                        next_frontier[next_diagonal] = next_pos
        if not next_frontier:
            break
        frontier = next_frontier
