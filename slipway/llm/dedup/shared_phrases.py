"""Detect short phrases (word n-grams) that occur more than once in a corpus, mainly from their hashes.

Texts are tokenized once and stored in blocks at two bytes per word. Occurrences are pre-aggregated within each
block, so even the most frequent phrase produces only one record per block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, monotonically_increasing_id

from slipway.llm.support.arrays import (
    rebatch_by_bytes,
    get_parent_indices,
    get_run_offsets,
    stable_argsort,
)
from slipway.llm.support.packed_shuffle import Batches, PackedShuffle
from slipway.llm.support.words import TokenizedTexts, mix64
from slipway.sinks.scratch import materialize, materialize_with_metric

# Maximum number of occurrences for a phrase to count as rare.
MAX_RARE_OCCURRENCES = 16
# Phrase bit flags, in order: occurs more than once; is not rare; preceding word varies; following word varies.
SHARED, COMMON, OPENS, CLOSES = (np.uint8(1 << bit) for bit in range(4))
BLOCK_TEXT_BYTES = 3 << 20

# Hashes are partitioned across passes to limit peak disk usage. Must be a power of two.
_PASSES = 4
_BLOCKS_PER_TASK = 6
_BLOCKS_SCHEMA = "doc_ids binary, row_hashes binary, firsts binary, words binary"
_POSITION_FIELDS = [("block", "i8"), ("offset", "u4")]
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("hash", "u8"),
        *_POSITION_FIELDS,
        ("before", "u2"),
        ("after", "u2"),
        ("count", "u1"),
    ]
)
_FLAGS_DTYPE = np.dtype([*_POSITION_FIELDS, ("flags", "u1")])


class Block(NamedTuple):
    """A batch of tokenized texts, sorted by key and separated by zeros. Text `i` starts at `words[firsts[i]]`."""

    number: int
    doc_ids: np.ndarray
    row_hashes: np.ndarray
    firsts: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Block:
        """Deserialize a block from a stored row."""
        per_text_arrays = (
            np.frombuffer(row[name], np.int64)
            for name in ("doc_ids", "row_hashes", "firsts")
        )
        return cls(
            row["block"], *per_text_arrays, np.frombuffer(row["words"], np.uint16)
        )

    def phrases(self, length: int) -> np.ndarray:
        """Return the hash of the `length`-word phrase at each offset, or 0 if it runs past the end of the text."""
        hashes = self.words.astype(np.uint64)
        is_complete = self.words > 0
        width = 1
        while width < length:
            step = min(width, length - width)
            hashes[:-step] = (
                hashes[:-step] * (mix64(np.array([width], np.uint64)) | 1)
                + hashes[step:]
            )
            is_complete[:-step] &= is_complete[step:]
            width += step
        return mix64(hashes) * is_complete

    def flags(self, hashes: np.ndarray, marks: list[bytes]) -> np.ndarray:
        """Decode the block's `marks` into phrase flags for each offset, given the hashes from `phrases`."""
        flags = np.zeros(len(hashes), np.uint8)
        for part in map(zlib.decompress, marks):
            flags[: len(part)] |= np.frombuffer(part, np.uint8)
        # Only a phrase's first occurrence in the block was emitted, so propagate its flags to the rest.
        order = stable_argsort(hashes)
        bounds = get_run_offsets(hashes[order])
        flags[order] = np.repeat(flags[order[bounds[:-1]]], np.diff(bounds))
        return flags


def mark_shared_phrases(
    texts: DataFrame, length: int, gap: int
) -> tuple[DataFrame, int]:
    """Return the blocks containing a shared `length`-word phrase, with their `marks`, and the partition count.

    Args:
        gap: Number of padding zeros before, between and after the texts of a block. Must be at least one.
    """
    raw_blocks = texts.mapInArrow(
        partial(_build_blocks, BLOCK_TEXT_BYTES, gap), _BLOCKS_SCHEMA
    )
    blocks, num_blocks = materialize_with_metric(
        raw_blocks.withColumn("block", monotonically_increasing_id())
    )
    passes = _PASSES if num_blocks > _PASSES else 1
    num_partitions = max(math.ceil(num_blocks / _BLOCKS_PER_TASK), 1)
    occurrence_shuffle = PackedShuffle(_OCCURRENCE_DTYPE, "hash", num_partitions)
    flag_shuffle = PackedShuffle(_FLAGS_DTYPE, "block", num_partitions)

    def encode_marks(batches: Batches) -> Batches:
        for block_id, records in flag_shuffle.receive_by_key(batches):
            flags = np.zeros(int(records["offset"].max()) + 1, np.uint8)
            flags[records["offset"]] = records["flags"]
            yield pa.record_batch(
                {"block": [block_id], "marks": [zlib.compress(flags, 1)]}
            )

    def compute_marks_for_pass(part: int) -> DataFrame:
        occurrences = occurrence_shuffle.send(
            blocks, partial(_emit_phrase_occurrences, length, part, passes)
        )
        flagged = flag_shuffle.send(
            occurrences,
            lambda batches: map(
                _flag_repeated_phrases, occurrence_shuffle.receive(batches)
            ),
        )
        return materialize(flagged.mapInArrow(encode_marks, "block long, marks binary"))

    marks = reduce(DataFrame.union, map(compute_marks_for_pass, range(passes)))
    marks_by_block = (
        marks.repartition(num_partitions, "block")
        .groupBy("block")
        .agg(collect_list("marks").alias("marks"))
    )
    return (
        blocks.repartition(num_partitions, "block").join(
            marks_by_block.hint("merge"), "block"
        ),
        num_partitions,
    )


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because each row is large."""
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


def _build_blocks(text_bytes: int, gap: int, batches: Batches) -> Batches:
    for unsorted_batch in rebatch_by_bytes(batches, text_bytes):
        batch = unsorted_batch.sort_by(
            [("doc_id", "ascending"), ("row_hash", "ascending")]
        )
        tokenized = TokenizedTexts.of(batch["text"])
        text_indices = get_parent_indices(tokenized.bounds)
        padded_words = np.zeros(len(text_indices) + gap * (len(batch) + 1), np.uint16)
        padded_words[np.arange(len(text_indices)) + gap * (text_indices + 1)] = (
            np.maximum(tokenized.hashes >> 48, 1)
        )
        text_starts = tokenized.bounds[:-1] + gap * np.arange(1, len(batch) + 1)
        arrays = (
            batch["doc_id"].to_numpy(),
            batch["row_hash"].to_numpy(),
            text_starts,
            padded_words,
        )
        yield pa.record_batch(
            [[array.tobytes()] for array in arrays], list(Block._fields[1:])
        )


def _emit_phrase_occurrences(
    length: int, part: int, passes: int, batches: Batches
) -> Iterator[np.ndarray]:
    """Emit one record per block and distinct phrase in this pass, with its adjacent words if they are constant."""
    for block in map(Block.of, iter_rows(batches)):
        hashes = block.phrases(length)
        offsets = np.flatnonzero((hashes & (passes - 1) == part) & (hashes != 0))
        offsets = offsets[stable_argsort(hashes[offsets])]
        bounds = get_run_offsets(hashes[offsets])
        first_offsets = offsets[bounds[:-1]]
        records = np.empty(len(first_offsets), _OCCURRENCE_DTYPE)
        records["hash"], records["block"], records["offset"] = (
            hashes[first_offsets],
            block.number,
            first_offsets,
        )
        records["before"] = _constant_word_or_zero(block.words[offsets - 1], bounds)
        records["after"] = _constant_word_or_zero(block.words[offsets + length], bounds)
        records["count"] = np.minimum(np.diff(bounds), MAX_RARE_OCCURRENCES + 1)
        yield records


def _flag_repeated_phrases(reports: np.ndarray) -> np.ndarray:
    """Return flags for each occurrence record whose phrase appears more than once in the corpus."""
    order = stable_argsort(reports["hash"])
    group_sizes = np.diff(get_run_offsets(reports["hash"][order]))
    reports = reports.take(
        order[np.repeat(group_sizes > 1, group_sizes) | (reports["count"][order] > 1)]
    )
    bounds = get_run_offsets(reports["hash"])
    counts = np.add.reduceat(reports["count"], bounds[:-1], dtype=np.int64)
    flags = SHARED | COMMON * (counts > MAX_RARE_OCCURRENCES)
    for flag, side in ((OPENS, "before"), (CLOSES, "after")):
        flags |= flag * (_constant_word_or_zero(reports[side], bounds) == 0)
    flag_records = np.empty(len(reports), _FLAGS_DTYPE)
    flag_records["block"], flag_records["offset"] = reports["block"], reports["offset"]
    flag_records["flags"] = np.repeat(flags, np.diff(bounds))
    return flag_records


def _constant_word_or_zero(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each group's word if all of its words are equal, otherwise 0."""
    word_changed = np.zeros(len(words), bool)
    word_changed[1:] = words[1:] != words[:-1]
    word_changed[bounds[:-1]] = False
    group_words = words[bounds[:-1]]
    group_words[np.searchsorted(bounds, np.flatnonzero(word_changed)) - 1] = 0
    return group_words
