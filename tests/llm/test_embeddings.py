"""Test embedding groups against brute-force pairwise comparison, and similarity estimates against their bounds."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from slipway.llm import queries
from slipway.llm.dedup.binary_codes import BinaryCodes, normalise_vectors
from slipway.llm.dedup.embeddings import find_embedding_groups
from slipway.llm.definitions import EMBEDDING_DEDUP_SQL
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    run_duckdb_query,
    find_connected_components,
)
from tests.support import (
    assert_same_rows,
    make_df,
    sort_rows,
    collect_records,
    collect_sorted_tuples,
)

SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_at_cosine(
    rng: np.random.Generator, unit_vectors: np.ndarray, cosines: np.ndarray | float
) -> np.ndarray:
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalise_vectors(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


@pytest.mark.parametrize(
    ("dimension", "corpus"), [(3, 10**3), (64, 10**5), (300, 10**7)]
)
def test_estimates_are_unbiased_and_pairs_at_the_threshold_are_found(dimension, corpus):
    rng = np.random.default_rng(1)
    codes = BinaryCodes.for_corpus(corpus, 0.9, 1e-3)
    vectors = normalise_vectors(rng.standard_normal((2_000, dimension)))
    left = codes.encode(vectors)
    right = codes.encode(make_vectors_at_cosine(rng, vectors, 0.9))
    estimates = (
        codes.restore(*left, dimension, 0) * codes.restore(*right, dimension, 1)
    ).sum(axis=1)
    margins = codes.margins(left[1], right[1], dimension).diagonal()
    assert estimates.mean() == pytest.approx(0.9, abs=0.005)
    assert (estimates + margins >= 0.9).all() and np.median(margins) < 0.3
    assert (codes.band_keys(left[0]) == codes.band_keys(right[0])).any(
        axis=1
    ).mean() >= 0.995


def make_correlated_vectors(
    rng: np.random.Generator, count: int, mean_cosine: float
) -> np.ndarray:
    return normalise_vectors(
        math.sqrt(mean_cosine)
        + math.sqrt(1 - mean_cosine) * rng.standard_normal((count, 64))
    )


@pytest.mark.parametrize(
    ("mean_cosine", "most_pairs"), [(0, 0.05), (0.5, 0.25), (0.7, 0.6)]
)
def test_correlated_vectors_produce_few_candidate_pairs(mean_cosine, most_pairs):
    rng = np.random.default_rng(3)
    vectors = make_correlated_vectors(rng, 3_000, mean_cosine)
    codes = BinaryCodes.for_corpus(100_000, 0.9, 1e-3, samples=[vectors[:1_000]])
    encoded = codes.encode(vectors)
    encoded_neighbours = codes.encode(make_vectors_at_cosine(rng, vectors, 0.9))
    bucket_sizes = np.concatenate(
        [
            np.unique(keys, return_counts=True)[1]
            for keys in codes.band_keys(encoded[0]).T
        ]
    )
    assert (bucket_sizes * (bucket_sizes - 1)).sum() / len(vectors) ** 2 < most_pairs

    def compute_upper_bounds(left, right) -> np.ndarray:
        return codes.restore(*left, 64, 0) @ codes.restore(
            *right, 64, 1
        ).T + codes.margins(left[1], right[1], 64)

    assert (
        np.triu(compute_upper_bounds(encoded, encoded) >= 0.9, 1).mean()
        < 0.1 * mean_cosine**2 + 1e-4
    )
    shares_bucket = (
        codes.band_keys(encoded[0]) == codes.band_keys(encoded_neighbours[0])
    ).any(axis=1)
    assert (
        shares_bucket
        & (compute_upper_bounds(encoded, encoded_neighbours).diagonal() >= 0.9)
    ).mean() >= 0.995


def test_query_has_high_recall_on_correlated_vectors(spark, tmp_path):
    rng = np.random.default_rng(4)
    originals = make_correlated_vectors(rng, 2_500, 0.5)
    vectors = np.vstack(
        [
            originals,
            make_vectors_at_cosine(
                rng, originals[:500], rng.uniform(0.88, 0.96, (500, 1))
            ),
        ]
    )
    pq.write_table(
        pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)}),
        tmp_path / "embeddings.parquet",
    )
    expected = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    actual = np.array(
        sorted(
            collect_sorted_tuples(
                queries.embedding_dedup(spark, str(tmp_path)), "vec_id", "n_links"
            )
        )
    )[:, 1]
    assert (
        expected.sum() > 600
        and (actual <= expected).all()
        and actual.sum() >= 0.99 * expected.sum()
    )


@pytest.mark.parametrize("tile_size", [512, 100])
def test_dense_cluster_and_borderline_pairs_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(2)
    originals = normalise_vectors(rng.standard_normal((500, 32)))
    borderline = make_vectors_at_cosine(
        rng, originals[:200], rng.uniform(0.88, 0.92, (200, 1))
    )
    cluster = make_vectors_at_cosine(
        rng, np.tile(originals[-1], (400, 1)), rng.uniform(0.93, 1, (400, 1))
    )
    vectors = rng.permutation(
        np.vstack([originals, borderline, cluster, cluster[:20], borderline[:20]])
    )
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    vectors_df = make_df(
        spark,
        SCHEMA,
        enumerate((vectors * rng.choice([1, 8], (len(vectors), 1))).tolist()),
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert collect_sorted_tuples(
        find_embedding_groups(vectors_df, miss_rate=1e-6, tile_size=tile_size)
    ) == sort_rows(expected)


def test_invalid_vectors_are_singletons_and_duplicate_rows_are_grouped(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 1e299]),
        (3, [1e-320, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [
        (5, [1.0, 0.0, 0.0]),
        (6, [1.0]),
        (None, [1.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = make_df(spark, SCHEMA, rows).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _ in rows[4:]]
    duplicates = [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (3, 3, 1, False)]
    assert collect_sorted_tuples(find_embedding_groups(vectors_df)) == sort_rows(
        duplicates + singletons
    )
    assert (
        collect_sorted_tuples(find_embedding_groups(make_df(spark, SCHEMA, []))) == []
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        collect_records(queries.embedding_dedup(spark, small_dir)),
        run_duckdb_query(small_dir, EMBEDDING_DEDUP_SQL),
    )
