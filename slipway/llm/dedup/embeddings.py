"""Group near-duplicate embeddings.

Identical vectors are deduplicated first. The rest are shuffled to LSH buckets as binary codes only. Each pair's
cosine similarity is estimated within its bucket, and full vectors are fetched only for pairs whose confidence
interval reaches the threshold. Pairs are never materialized as rows: a tile returns a count and one link per vector.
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
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
    xxhash64,
)

from slipway.llm.dedup.binary_codes import BinaryCodes, normalise_vectors
from slipway.llm.support import tiles
from slipway.llm.support.arrays import (
    to_binary_array,
    to_list_array,
    to_matrix,
    get_text_buffers,
    rebatch_by_key,
)
from slipway.llm.support.stars import find_local_roots, star_components
from slipway.sinks.scratch import materialize, materialize_with_metric, release

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_ROUNDING_TOLERANCE = 1e-9


def find_embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.9,
    miss_rate: float = 1e-3,
    tile_size: int = 512,
    seed: int = 0,
    sample_rows: int = 1_000,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and a `kept` flag for each row of `vec_id` and `embedding`.

    Two vectors are linked if their double-precision cosine similarity is at least `threshold`. There are no false
    positives, and a pair exactly at the threshold is missed with probability about `miss_rate` at any corpus size.
    `component_id` is the smallest id in the connected component, and the vector with that id is kept. `tile_size`
    bounds task memory without dropping candidates. The centroids and band width are fitted on at most
    `sample_rows` vectors; all vectors are then encoded and compared.

    A vector is never linked if it is null, empty or zero, contains a null or non-finite element, or has no id.
    Vectors of different dimensions are never linked. Repeated rows count as duplicates of each other, and each
    gets an output row. Empty input returns no rows, and other columns are ignored.
    """
    vec_id = col("vec_id").cast("long")
    embedding = col("embedding")
    is_finite = forall(embedding, lambda value: F.abs(value) < math.inf)
    is_valid = (
        vec_id.isNotNull() & is_finite & exists(embedding, lambda value: value != 0)
    )
    digest = [
        xxhash64(lit(salt), embedding).alias(name)
        for salt, name in enumerate(_DIGEST_COLUMNS)
    ]
    cleaned = vectors.select(
        vec_id.alias("vec_id"), when(is_valid, embedding).alias("embedding")
    )
    distinct, distinct_count = materialize_with_metric(
        cleaned.filter(embedding.isNotNull())
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .select("*", *digest, F.size("embedding").alias("dimension"))
        .withColumn("id", monotonically_increasing_id())
    )

    codes = BinaryCodes.for_corpus(
        distinct_count,
        threshold,
        miss_rate,
        seed,
        _sample_vectors(distinct, sample_rows),
    )
    labels, matches = _compare_vectors(
        distinct, distinct_count * codes.bands, codes, tile_size
    )
    labelled = distinct.select("id", "first_id", "copies", *_DIGEST_COLUMNS).join(
        labels, "id"
    )
    cliques = materialize(
        labelled.groupBy("label").agg(
            F.sum("copies").alias("mates"), F.min("first_id").alias("root")
        )
    )
    members = materialize(labelled.join(cliques, "label"))
    edges = members.select("first_id", "root").union(matches.select("first_id", "root"))
    components = star_components(edges, distinct_count)
    results = materialize(
        members.join(
            matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components.toDF("first_id", "component"), "first_id", "left")
        .select(
            *_DIGEST_COLUMNS,
            (col("mates") - 1 + coalesce("links", lit(0))).alias("n_links"),
            coalesce("component", "first_id").alias("component"),
        )
    )
    release(distinct, labels, matches, cliques, members)

    component = coalesce("component", "vec_id")
    return (
        cleaned.select("vec_id", *digest)
        .join(results, _DIGEST_COLUMNS, "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            col("vec_id").eqNullSafe(component).alias("kept"),
        )
    )


def _sample_vectors(vectors: DataFrame, size: int) -> list[np.ndarray]:
    """Sample up to `size` vectors by hash and return one matrix of unit vectors per dimension."""
    sample = (
        vectors.orderBy(*_DIGEST_COLUMNS)
        .limit(size)
        .select("dimension", "embedding")
        .toArrow()
        .sort_by("dimension")
    )
    return [
        normalise_vectors(to_matrix(group["embedding"]))
        for group in rebatch_by_key(sample.to_batches(), "dimension")
    ]


def _compare_vectors(
    vectors: DataFrame, member_count: int, codes: BinaryCodes, tile_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct vector's clique `label`, and its per-tile `root` and count of cross-clique `links`."""
    encoded = materialize(_encode(vectors, codes))
    labels = encoded.select("id", col("id").alias("label"))
    members = _members(encoded.withColumn("label", col("id")))
    buckets, has_oversized_buckets = tiles.find_mixed_label_buckets(
        members, member_count, tile_size
    )
    if has_oversized_buckets:
        oversized_bucket_members = members.join(
            buckets.filter(tiles.is_oversized_bucket()), "bucket"
        )
        leader_candidates = tiles.assign_bucket_leaders(
            oversized_bucket_members, member_count
        )
        labels = materialize(
            _assign_cliques(vectors, leader_candidates, codes.threshold)
        )
        members = _members(encoded.join(labels, "id"))
        buckets, _ = tiles.find_mixed_label_buckets(members, member_count, tile_size)

    tile_cols = ("tile", "band", "is_right", "label", "id")
    candidates = tiles.map_tiles(
        tiles.assign_tiles(members, buckets),
        partial(_screen_candidates, codes, tile_cols),
        *tile_cols,
    )
    enriched = candidates.join(encoded.select("id", "code", "factors"), "id").join(
        vectors.drop(*_DIGEST_COLUMNS), "id"
    )
    matches = tiles.map_tiles(
        enriched, partial(_verify_candidates, codes), "id", "first_id", "links", "root"
    )
    return labels, materialize(matches)


def _members(labelled: DataFrame) -> DataFrame:
    """Explode each encoded vector into one row per band and assign its bucket."""
    banded = labelled.select("*", posexplode("keys").alias("band", "key"))
    bucket = xxhash64("dimension", "band", "key")
    return banded.withColumns({"bucket": bucket, "weight": lit(1)}).drop("keys", "key")


def _encode(vectors: DataFrame, codes: BinaryCodes) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in rebatch_by_key([batch.sort_by("dimension")], "dimension"):
                packed_codes, factors = codes.encode(
                    normalise_vectors(to_matrix(group["embedding"]))
                )
                row_offsets = np.arange(len(packed_codes) + 1)
                yield pa.record_batch(
                    {
                        "id": group["id"],
                        "dimension": group["dimension"],
                        "code": to_binary_array(
                            packed_codes.ravel(), row_offsets * packed_codes.shape[1]
                        ),
                        "factors": to_list_array(
                            factors.ravel(), row_offsets * factors.shape[1]
                        ),
                        "keys": to_list_array(
                            codes.band_keys(packed_codes).ravel(),
                            row_offsets * codes.bands,
                        ),
                    }
                )

    schema = (
        "id long, dimension int, code binary, factors array<float>, keys array<long>"
    )
    return vectors.select("id", "dimension", "embedding").mapInArrow(
        encode_batches, schema
    )


def _assign_cliques(
    vectors: DataFrame, leader_candidates: DataFrame, threshold: float
) -> DataFrame:
    """Label each vector with a sufficiently close candidate leader, or with its own id if there is none.

    Vectors within half the threshold angle of the same leader are all linked to each other, so a large group
    of near-duplicates can be counted with one cosine computation per member.
    """

    def filter_by_similarity(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in rebatch_by_key([batch.sort_by("dimension")], "dimension"):
                members, leaders = (
                    normalise_vectors(to_matrix(group[name]))
                    for name in ("embedding", "leading")
                )
                is_near = (members * leaders).sum(axis=1) >= math.sqrt(
                    (1 + threshold) / 2
                ) + _ROUNDING_TOLERANCE
                yield group.select(["id", "rank"]).filter(is_near)

    assignments = (
        leader_candidates.join(vectors.select("id", "dimension", "embedding"), "id")
        .join(vectors.select("id", "embedding").toDF("leader", "leading"), "leader")
        .mapInArrow(filter_by_similarity, leader_candidates.select("id", "rank").schema)
        .groupBy("id")
        .agg(F.max("rank")["id"].alias("leader"))
    )
    return vectors.join(assignments, "id", "left").select(
        "id", coalesce("leader", "id").alias("label")
    )


def _find_candidate_pairs(
    codes: BinaryCodes, tile: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs that may reach the threshold and did not collide in an earlier band."""
    left, right, pair_mask = tiles.get_tile_pairs(tile)
    packed_codes = get_text_buffers(tile["code"])[0].reshape(len(tile), -1)
    factors = to_matrix(tile["factors"])
    band = tile["band"][0].as_py()
    dimension = tile["dimension"][0].as_py()
    left_decoded = codes.restore(packed_codes[left], factors[left], dimension, 0)
    right_decoded = codes.restore(packed_codes[right], factors[right], dimension, 1)
    upper_bounds = left_decoded @ right_decoded.T + codes.margins(
        factors[left], factors[right], dimension
    )
    left_indices, right_indices = np.nonzero(
        pair_mask & (upper_bounds >= codes.threshold)
    )
    left_rows = left[left_indices]
    right_rows = right[right_indices]
    for keys in codes.band_keys(packed_codes).T[:band] if len(left_rows) else []:
        is_new = keys[left_rows] != keys[right_rows]
        left_rows = left_rows[is_new]
        right_rows = right_rows[is_new]
    return left_rows, right_rows


def _screen_candidates(
    codes: BinaryCodes, columns: tuple[str, ...], tile: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    candidate_rows = np.union1d(*_find_candidate_pairs(codes, tile))
    return tuple(
        tile[name].to_numpy(zero_copy_only=False)[candidate_rows] for name in columns
    )


def _verify_candidates(
    codes: BinaryCodes, tile: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    left_rows, right_rows = _find_candidate_pairs(codes, tile)
    unit_vectors, adjacency = normalise_vectors(to_matrix(tile["embedding"])), np.zeros(
        (len(tile), len(tile)), bool
    )
    adjacency[left_rows, right_rows] = (unit_vectors @ unit_vectors.T)[
        left_rows, right_rows
    ] >= codes.threshold
    adjacency |= adjacency.T
    ids, first_ids, copy_counts = (
        tile[name].to_numpy() for name in ("id", "first_id", "copies")
    )
    link_counts = adjacency @ copy_counts
    return tuple(
        column[link_counts > 0]
        for column in (
            ids,
            first_ids,
            link_counts,
            find_local_roots(adjacency, first_ids),
        )
    )
