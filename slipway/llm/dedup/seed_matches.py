"""Match seeds to their occurrences in earlier documents and chain the matches.

Each block sends lookups for its seeds, deduplicating those for common seeds. The results are shuffled back to the
block and joined with all of its local occurrences. This avoids skew: a hot seed is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slipway.llm.dedup.chaining import Anchor, build_chains
from slipway.llm.dedup.seeds import SeedingStrategy
from slipway.llm.dedup.shared_phrases import Block, mark_shared_phrases, iter_rows
from slipway.llm.support.arrays import (
    get_parent_indices,
    concat_ranges,
    get_run_offsets,
    stable_argsort,
)
from slipway.llm.support.packed_shuffle import Batches, PackedShuffle
from slipway.sinks.scratch import materialize

_PAIR_KEYS = ["doc_id", "row_hash", "source_id", "source_hash"]
_CHAINS_SCHEMA = (
    "doc_id long, row_hash long, source_id long, source_hash long, "
    "anchors array<struct<start: int, source_start: int, length: int>>"
)
_ANCHORS_TYPE = pa.list_(pa.struct(dict.fromkeys(Anchor._fields, pa.int32())))


def find_seed_chains(texts: DataFrame, seeding: SeedingStrategy) -> DataFrame:
    """Return all chains of `anchors` between each text and the earlier texts matched by its seeds.

    Single-seed chains are included. Spurious matches, whose context words differ, are filtered out.
    """
    blocks, num_partitions = mark_shared_phrases(
        texts, seeding.phrase_words, seeding.reach
    )
    lookup_shuffle, result_shuffle = (
        PackedShuffle(seeding.record, key, num_partitions) for key in ("hash", "block")
    )

    def collect_sources_by_block(batches: Batches) -> Batches:
        for block_id, sources in result_shuffle.receive_by_key(batches):
            yield pa.record_batch({"block": [block_id], "sources": [sources.tobytes()]})

    lookups = lookup_shuffle.send(blocks, partial(_emit_seed_lookups, seeding))
    results = result_shuffle.send(
        lookups,
        lambda batches: (
            _resolve_seed_lookups(seeding, seeds)
            for seeds in lookup_shuffle.receive(batches)
        ),
    )
    sources = materialize(
        results.mapInArrow(collect_sources_by_block, "block long, sources binary")
    )
    return blocks.join(sources.hint("merge"), "block").mapInArrow(
        partial(_match_seeds, seeding), _CHAINS_SCHEMA
    )


def _emit_seed_lookups(
    seeding: SeedingStrategy, batches: Batches
) -> Iterator[np.ndarray]:
    for row in iter_rows(batches):
        seeds = seeding.of(Block.of(row), row["marks"])
        needs_lookup = seeds["is_rare"].copy()
        needs_lookup[get_run_offsets(seeds["hash"])[:-1]] = True
        # Long seeds need no context to rule out a spurious match, and zeroing it halves the space they take.
        seeds["around"][seeds["length"] >= seeding.needed_words] = 0
        yield seeds.compress(needs_lookup)


def _resolve_seed_lookups(seeding: SeedingStrategy, seeds: np.ndarray) -> np.ndarray:
    """Return each requesting `block`'s sources: earlier occurrences of rare seeds, and the first of common ones."""
    position_order = np.lexsort(
        [seeds[name] for name in ("start", "row_hash", "doc_id")]
    )
    seeds = seeds.take(position_order[stable_argsort(seeds["hash"][position_order])])
    bounds = get_run_offsets(seeds["hash"])
    group_starts = bounds[get_parent_indices(bounds)]
    source_counts = np.where(seeds["is_rare"], np.arange(len(seeds)) - group_starts, 1)
    lookups = seeds.repeat(source_counts)
    sources = seeds.take(concat_ranges(group_starts, source_counts))
    sources["block"] = lookups["block"]
    return sources.compress(~lookups["is_rare"] | seeding.alike(lookups, sources))


def _match_seeds(seeding: SeedingStrategy, batches: Batches) -> Batches:
    for row in iter_rows(batches):
        seeds, sources = seeding.of(Block.of(row), row["marks"]), np.frombuffer(
            row["sources"], seeding.record
        )
        starts, ends = (
            np.searchsorted(seeds["hash"], sources["hash"], side)
            for side in ("left", "right")
        )
        seeds, sources = seeds.take(
            concat_ranges(starts, ends - starts)
        ), sources.repeat(ends - starts)
        if (is_match := seeding.alike(seeds, sources)).any():
            yield _chain_matches(seeds.compress(is_match), sources.compress(is_match))


def _chain_matches(seeds: np.ndarray, sources: np.ndarray) -> pa.RecordBatch:
    """Merge overlapping or adjacent matches on the same diagonal into anchors, then chain them per document pair."""
    pair_keys = [
        side[name] for side in (seeds, sources) for name in ("doc_id", "row_hash")
    ]
    matches = np.array(
        [*pair_keys, sources["start"] - seeds["start"], seeds["start"], seeds["length"]]
    )
    matches = matches[:, np.lexsort(matches[5::-1])]
    diagonals, starts, lengths = matches[4:]
    key_changed = np.ones((5, len(starts)), bool)
    key_changed[:, 1:] = matches[:5, 1:] != matches[:5, :-1]

    # Offset each diagonal past the previous one so that a single cumulative maximum handles all of them.
    shifted_starts = starts + (np.cumsum(key_changed.any(axis=0)) << 32)
    max_ends = np.maximum.accumulate(shifted_starts + lengths)
    first_indices = np.flatnonzero(np.append(True, shifted_starts[1:] > max_ends[:-1]))
    merged_lengths = (
        max_ends[np.append(first_indices[1:], len(starts)) - 1]
        - shifted_starts[first_indices]
    )
    anchors = np.column_stack(
        [starts[first_indices], (starts + diagonals)[first_indices], merged_lengths]
    )

    pair_bounds = np.append(
        np.flatnonzero(key_changed[:4, first_indices].any(axis=0)), len(first_indices)
    )
    pair_starts, chains = [], []
    for start, end in pairwise(pair_bounds.tolist()):
        pair_chains = build_chains(
            sorted(map(Anchor._make, anchors[start:end].tolist()))
        )
        pair_starts += [start] * len(pair_chains)
        chains += pair_chains
    return pa.record_batch(
        [*matches[:4, first_indices[pair_starts]], pa.array(chains, _ANCHORS_TYPE)],
        [*_PAIR_KEYS, "anchors"],
    )
