"""Near-duplicate detection using MinHash with LSH banding.

Documents with identical shingle sets are deduplicated first. The rest are hashed into one bucket per
signature band. Candidate pairs are screened on their full signatures before their shingle sets are fetched,
and only the shingle sets can confirm an edge. Pairs are never expanded into rows: each tile (a block of
pairwise comparisons) returns at most one edge per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from slipway.llm.dedup.prefixes import build_prefix_buckets
from slipway.llm.dedup.signatures import MinHash
from slipway.llm.support import rows, tiles
from slipway.llm.support.arrays import (
    to_binary_array,
    rebatch_by_bytes,
    to_list_array,
    to_matrix,
    reduce_lists,
    get_text_buffers,
)
from slipway.llm.support.sizing import compact, broadcast_if_small
from slipway.llm.support.stars import find_local_roots, star_components
from slipway.llm.support.words import mix64
from slipway.operators.prefilter import prefilter
from slipway.sinks.partitions import create_empty_df
from slipway.sinks.scratch import materialize, materialize_with_metric, release

TILE_SIZE = 512
# A document takes one extra tile slot per this many shingles, which also bounds a tile's size in bytes.
_SHINGLES_PER_SLOT = 2_000
_FOLLOWERS_PER_TILE = 16
# Sorting this many shingles by frequency costs about as much as one slot on both sides of a tile.
_SHINGLE_COST_PER_SLOT = 16
# Small enough that a batch's shingles stay in the CPU cache while all hash functions are applied.
_BATCH_TEXT_BYTES = 1 << 19
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def find_near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash(), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle
    becomes a single shingle. `component_id` is the smallest ID in the connected component, and the
    document with that ID is kept. `tile_size` bounds per-task memory without dropping candidates.

    Texts that are null or have no words never match. Neither do rows with a null ID, which are kept
    with a null component. Rows that share an ID each get a result. Long texts aren't truncated.
    Empty input returns no rows, and other columns are ignored.
    """
    return _assign_groups(docs, method, tile_size).drop("row_hash")


def drop_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` keeps, with all columns, deduplicated by ID and text."""
    return rows.select_distinct_docs(
        docs, _assign_groups(docs, method, tile_size).filter("kept")
    )


def _assign_groups(docs: DataFrame, method: MinHash, tile_size: int) -> DataFrame:
    signatures = materialize(_compute_signatures(docs, method))
    can_match = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    distinct_sets, set_count = materialize_with_metric(
        signatures.filter(can_match)
        .groupBy(*_DIGEST_COLUMNS, "n_shingles")
        .agg(F.min("doc_id").alias("id"), any_value("signature").alias("signature"))
    )
    components = _find_components(docs, distinct_sets, set_count, method, tile_size)
    labels = materialize(
        _with_component_labels(
            distinct_sets.select(*_DIGEST_COLUMNS, "id"), components
        ).drop("id")
    )
    release(distinct_sets)
    return (
        signatures.join(labels, _DIGEST_COLUMNS, "left")
        .withColumn(
            "component_id", when(can_match, col("label")).otherwise(col("doc_id"))
        )
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        .select("doc_id", "row_hash", "n_shingles", "component_id", "kept")
    )


def _find_components(
    docs: DataFrame,
    distinct_sets: DataFrame,
    set_count: int,
    method: MinHash,
    tile_size: int,
) -> DataFrame:
    """Find the connected components formed by similar pairs that share a bucket.

    A bucket usually holds one near-duplicate group, which is resolved in linear time by comparing each member
    with a leader. This repeats on the unresolved members of oversized buckets while each round halves the cost.
    Buckets still oversized after that aren't duplicate groups, and are re-bucketed by their rarest shingles.
    Tiles then compare all remaining unconnected pairs, so the result doesn't depend on the choice of leaders.
    """
    components = create_empty_df(
        docs.sparkSession, StructType.fromDDL("node long, component long")
    )
    members, member_count = _find_shared_buckets(
        distinct_sets, set_count * method.bands
    )
    if not member_count:
        return components
    candidates, candidate_count = _load_candidates(docs, members, member_count, method)
    signatures = candidates.select("id", "signature")
    shingle_sets = candidates.select("id", "shingles")

    def verify_and_merge(candidate_tiles: DataFrame) -> DataFrame:
        edges = tiles.map_tiles(
            candidate_tiles.join(shingle_sets, "id"),
            partial(_verify_candidates, method),
            "node",
            "component",
        )
        return broadcast_if_small(
            star_components(components.union(edges), candidate_count), candidate_count
        )

    followers, previous_cost = members, math.inf
    while True:
        leader_assignments = tiles.assign_bucket_leaders(followers, member_count)
        components = verify_and_merge(
            _build_leader_tiles(leader_assignments, signatures, method)
        )
        labelled = _with_component_labels(members.drop("size"), components)
        buckets, cost = tiles.find_mixed_label_buckets(
            labelled, member_count, tile_size
        )
        if not 0 < cost <= previous_cost / 2:
            break
        oversized = labelled.join(buckets.filter(tiles.is_oversized_bucket()), "bucket")
        followers = oversized.filter(col("label") != col("main_label"))
        previous_cost = cost

    tile_assignments = tiles.assign_tiles(labelled, buckets)
    if cost:
        oversized = (
            labelled.join(buckets.filter(tiles.is_oversized_bucket()), "bucket")
            .select("id", "weight", "label")
            .distinct()
        )
        with_set_sizes = oversized.join(distinct_sets.select("id", "n_shingles"), "id")
        if (
            prefix_tiles := _build_prefix_tiles(
                with_set_sizes, shingle_sets, cost, method, tile_size
            )
        ) is not None:
            tile_assignments = tiles.assign_tiles(
                labelled, buckets.filter(~tiles.is_oversized_bucket())
            ).unionByName(prefix_tiles)
    components = verify_and_merge(
        tiles.map_tiles(
            tile_assignments.join(signatures, "id"),
            partial(_screen_candidates, method),
            "tile",
            "id",
        )
    )
    release(members, candidates)
    return components


def _build_prefix_tiles(
    oversized: DataFrame,
    shingle_sets: DataFrame,
    max_cost: float,
    method: MinHash,
    tile_size: int,
) -> DataFrame | None:
    """Tile oversized buckets using `build_prefix_buckets`; return None if building or comparing exceeds `max_cost`."""
    oversized, (row_count, shingle_count) = materialize_with_metric(
        oversized, struct(count("*"), F.sum("n_shingles"))
    )
    if shingle_count > _SHINGLE_COST_PER_SLOT * tile_size * max_cost:
        return None
    member_sets = shingle_sets.join(
        broadcast_if_small(oversized.drop("n_shingles").distinct(), row_count), "id"
    )
    members, member_count = build_prefix_buckets(member_sets, method.threshold)
    buckets, prefix_cost = tiles.find_mixed_label_buckets(
        members, member_count, tile_size
    )
    # Use band 0 so that no pair is skipped as already compared in an earlier band.
    return (
        tiles.assign_tiles(members.withColumn("band", lit(0)), buckets)
        if prefix_cost < max_cost
        else None
    )


def _compute_signatures(docs: DataFrame, method: MinHash) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set digest and MinHash signature."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_TEXT_BYTES):
            shingles, offsets = method.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_hash": batch["row_hash"],
                    "n_shingles": np.diff(offsets),
                    "digest_high": reduce_lists(np.add, shingles, offsets).view(
                        np.int64
                    ),
                    "digest_low": reduce_lists(np.add, mix64(shingles), offsets).view(
                        np.int64
                    ),
                    "signature": _signature_column(method, shingles, offsets),
                }
            )

    schema = (
        "doc_id long, row_hash long, n_shingles long, digest_high long, digest_low long, "
        "signature array<long>"
    )
    return docs.select(*rows.row_key_columns(), rows.text()).mapInArrow(
        hash_batches, schema
    )


def _signature_column(
    method: MinHash, shingles: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return to_list_array(
        method.signatures(shingles, offsets).ravel(),
        np.arange(len(offsets)) * method.bands,
    )


def _find_shared_buckets(
    distinct_sets: DataFrame, band_count: int
) -> tuple[DataFrame, int]:
    """Return the members of all non-singleton buckets, with their bucket's `size`, and the row count."""
    weight = 1 + floor(col("n_shingles") / _SHINGLES_PER_SLOT)
    banded = distinct_sets.select("*", posexplode("signature").alias("band", "key"))
    members = banded.select(
        xxhash64("band", "key").alias("bucket"), "band", "id", weight.alias("weight")
    )
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("size"))
    shared_buckets, shared_count = materialize_with_metric(
        compact(bucket_sizes.filter(col("size") > 1), band_count)
    )
    prefiltered = prefilter(members, shared_buckets, ["bucket"], shared_count)
    return materialize_with_metric(
        prefiltered.join(broadcast_if_small(shared_buckets, shared_count), "bucket")
    )


def _load_candidates(
    docs: DataFrame, members: DataFrame, member_count: int, method: MinHash
) -> tuple[DataFrame, int]:
    """Return the members' signatures and shingle sets, and the row count. Other documents' sets are never stored."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, _BATCH_TEXT_BYTES):
            shingle_sets = method.shingle_sets(batch["text"])
            columns = [
                batch["id"],
                _signature_column(method, *shingle_sets),
                to_binary_array(*shingle_sets),
            ]
            yield pa.record_batch(columns, ["id", "signature", "shingles"])

    candidate_ids, id_count = materialize_with_metric(
        compact(members.select("id").distinct(), member_count)
    )
    texts = prefilter(
        docs.select(rows.doc_id().alias("id"), rows.text()),
        candidate_ids,
        ["id"],
        id_count,
    )
    distinct_texts = texts.join(
        broadcast_if_small(candidate_ids, id_count), "id", "left_semi"
    ).distinct()
    schema = "id long, signature array<long>, shingles binary"
    return materialize_with_metric(distinct_texts.mapInArrow(shingle_batches, schema))


def _with_component_labels(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = members.join(components.toDF("id", "label"), "id", "left")
    return joined.withColumn("label", coalesce("label", "id"))


def _build_leader_tiles(
    leader_assignments: DataFrame, signatures: DataFrame, method: MinHash
) -> DataFrame:
    """Build tiles of a leader and a few followers. Each follower gets its top-ranked leader with a close signature."""
    band_distances = zip_with(
        "signature", "leading", lambda x, y: bit_count(x.bitwiseXOR(y))
    )
    hamming_distance = aggregate(band_distances, lit(0), lambda acc, bits: acc + bits)
    block_id = call_function(
        "div", monotonically_increasing_id(), lit(_FOLLOWERS_PER_TILE)
    )
    return (
        leader_assignments.filter(col("id") != col("leader"))
        .join(signatures.toDF("leader", "leading"), "leader")
        .join(signatures, "id")
        .filter(hamming_distance <= method.most_differing_bits)
        .groupBy("id")
        .agg(F.max("rank")["id"].alias("leader"))
        .sortWithinPartitions("leader", "id")
        .withColumn("tile", xxhash64("leader", block_id))
        .select("tile", explode(array("leader", "id")).alias("id"))
        .distinct()
    )


def _screen_candidates(
    method: MinHash, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the members of pairs with close signatures, skipping pairs that collided in an earlier band."""
    left, right, should_compare = tiles.get_tile_pairs(tile)
    band = tile["band"][0].as_py()
    hamming_distance = np.zeros(should_compare.shape, np.int32)
    signatures = to_matrix(tile["signature"]).view(np.uint64)
    for start in range(0, len(left), 32):
        differing_bits = signatures[left[start : start + 32], None] ^ signatures[right]
        hamming_distance[start : start + 32] = np.bitwise_count(differing_bits).sum(
            axis=2
        )
        should_compare[start : start + 32] &= differing_bits[:, :, :band].all(axis=2)
    is_close = should_compare & (hamming_distance <= method.most_differing_bits)
    candidate_indices = np.union1d(
        left[is_close.any(axis=1)], right[is_close.any(axis=0)]
    )
    return (
        tile["tile"].to_numpy()[candidate_indices],
        tile["id"].to_numpy()[candidate_indices],
    )


def _verify_candidates(
    method: MinHash, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Compare full shingle sets and link each document to the smallest ID in its component within the tile."""
    data, offsets = get_text_buffers(tile["shingles"])
    ids = tile["id"].to_numpy()
    roots = find_local_roots(method.alike(data.view(np.uint64), offsets // 8), ids)
    return ids[ids != roots], roots[ids != roots]
