"""Detection and collapsing of periodic runs, in which a word sequence repeats consecutively.

Such runs come from keyword stuffing, page templates and text generators stuck in a loop. Longer periods imply
longer runs and so need fewer probes, giving O(n log n) probes across all periods for a text of n words.
Each probe takes constant time, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, inline, struct

from slipway.llm.cleaning.cover_index import CoverIndex
from slipway.llm.support import rows
from slipway.llm.support.arrays import (
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_bytes,
    iter_chunk_ranges,
    concat_ranges,
    reduce_lists,
    get_text_buffers,
)
from slipway.llm.support.words import WHITESPACE, TokenizedTexts, ascii_char_mask

_PROBE_BATCH_SIZE = 1 << 16
_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "text string, runs array<struct<start: long, length: long, period: long>>, n_removed long"


@dataclass(frozen=True)
class RunRule:
    """Detection thresholds: a run must span at least `min_words` words and `min_repeats` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("A run must hold its period at least twice.")

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        """Return the minimum run length, in words, for each period."""
        return np.maximum(self.min_words, self.min_repeats * periods)


def collapse_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse each run in `text` to its first period, and add `runs` and `n_removed_words`.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal span in which
    words `period` positions apart are equal. Each run is reported once with its smallest period, sorted by
    `start` and then `period`. Runs may overlap or nest. A word is removed, along with its preceding
    whitespace, if it falls within any run after that run's first period.

    Texts without runs are unchanged, including null and empty ones. Long texts are searched in full for periods
    of any length. Rows are processed independently, so null ids and duplicates need no special handling, and
    empty input produces no rows. Other columns pass through unless overwritten by an output column of the same name.
    """

    def collapse(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})], 1 << 19)
        return pa.concat_arrays(
            [_collapse_runs(batch["text"], rule) for batch in batches]
        )

    with_runs = docs.select(
        struct("*").alias("row"),
        arrow_udf(collapse, _RESULT_SCHEMA)(rows.text()).alias("found"),
    )
    return rows.unpack_rows(
        with_runs,
        text=coalesce("found.text", "row.text"),
        runs=col("found.runs"),
        n_removed_words=col("found.n_removed"),
    )


def find_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return `doc_id`, `start`, `length` and `period` for each run detected by `collapse_periodic_runs`."""
    return collapse_periodic_runs(docs.select("doc_id", "text"), rule).select(
        "doc_id", inline("runs")
    )


def find_runs(symbols: np.ndarray, offsets: np.ndarray, rule: RunRule) -> np.ndarray:
    """Return a (start, length, period) row per run, given the word ids in `symbols` and per-text `offsets`."""
    spans = np.concatenate(
        [np.empty((0, 3), np.int64), *_find_periodic_spans(symbols, offsets, rule)]
    )
    # Spans are also reported for multiples of their period. Keep the first, which has the smallest period.
    runs = spans[np.unique(spans[:, :2], axis=0, return_index=True)[1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find_periodic_spans(
    symbols: np.ndarray, offsets: np.ndarray, rule: RunRule
) -> Iterator[np.ndarray]:
    """Probe each text at a fixed stride per candidate period, and extend matches in both directions.

    Within a run, every word before the last period equals the word one period later. The stride is the
    minimum number of such words, so every run is hit by a probe. Only the first hit reports the run.
    """
    word_counts = np.diff(offsets)
    text_indices = np.arange(len(offsets) - 1)
    delimited = np.insert(symbols, offsets[1:], -1 - text_indices)
    forward = CoverIndex(delimited)
    backward = CoverIndex(delimited[::-1])
    text_ids = np.repeat(text_indices, word_counts // rule.min_repeats)
    periods = concat_ranges(1, word_counts // rule.min_repeats)
    strides = rule.shortest(periods) - periods
    origins = offsets[text_ids] + text_ids - 1
    probe_counts = (word_counts[text_ids] - periods) // strides

    for start, end in iter_chunk_ranges(
        lengths_to_offsets(probe_counts), _PROBE_BATCH_SIZE
    ):
        grid_ids = np.repeat(np.arange(start, end), probe_counts[start:end])
        positions = origins[grid_ids] + strides[grid_ids] * concat_ranges(
            1, probe_counts[start:end]
        )
        hits = np.flatnonzero(
            delimited[positions] == delimited[positions + periods[grid_ids]]
        )
        grid_ids = grid_ids[hits]
        positions = positions[hits]
        period = periods[grid_ids]
        stride = strides[grid_ids]
        reversed_positions = len(delimited) - 1 - positions
        left_extension = (
            backward.extension(reversed_positions - period, reversed_positions) - 1
        )
        match_length = left_extension + forward.extension(positions, positions + period)
        spans = np.column_stack(
            [
                positions - left_extension - text_ids[grid_ids],
                match_length + period,
                period,
            ]
        )
        yield spans[(left_extension < stride) & (match_length >= stride)]


def _collapse_runs(texts: pa.Array, rule: RunRule) -> pa.Array:
    """Return the collapsed text (null if unchanged), runs and removed word count for each text."""
    (data, byte_offsets), words = get_text_buffers(texts), TokenizedTexts.of(texts)
    word_values = to_binary_array(
        data[~ascii_char_mask(data, WHITESPACE)],
        lengths_to_offsets(words.ends - words.starts),
    )
    starts, lengths, periods = find_runs(
        word_values.dictionary_encode().indices.to_numpy(), words.bounds, rule
    ).T

    removal_starts = starts + periods
    ends = starts + lengths
    removed_counts = reduce_lists(
        np.add, _coverage_mask(removal_starts, ends, len(word_values)), words.bounds
    )
    keep_mask = ~_coverage_mask(
        words.ends[removal_starts - 1], words.ends[ends - 1], len(data)
    )
    collapsed = to_binary_array(
        data[keep_mask],
        lengths_to_offsets(reduce_lists(np.add, keep_mask, byte_offsets)),
    ).view(pa.string())

    run_offsets = np.searchsorted(starts, words.bounds)
    relative_starts = starts - np.repeat(words.bounds[:-1], np.diff(run_offsets))
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], _RUN_FIELDS)
    return pa.StructArray.from_arrays(
        [
            collapsed.take(pa.array(np.arange(len(texts)), mask=removed_counts == 0)),
            pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), runs),
            pa.array(removed_counts, pa.int64()),
        ],
        ["text", "runs", "n_removed"],
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by at least one [start, end) range."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0
