"""Test MinHash near-duplicate groups against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from slipway.llm import queries
from slipway.llm.dedup.minhash import drop_near_duplicates, find_near_duplicate_groups
from slipway.llm.dedup.prefixes import build_prefix_buckets
from slipway.llm.dedup.signatures import MinHash
from slipway.llm.definitions import MINHASH_DEDUP_SQL
from slipway.llm.support import tiles
from tests.llm.corpora import (
    documents,
    run_duckdb_query,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    find_connected_components,
    words_of,
)
from tests.support import (
    assert_same_rows,
    make_df,
    sort_rows,
    collect_records,
    collect_sorted_tuples,
)


def groups(rows: list[tuple], shingle_words: int) -> list[tuple]:
    def make_shingles(words: list[str]) -> set[tuple]:
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        return {tuple(words[start : start + shingle_words]) for start in starts}

    shingle_sets = [
        (doc_id, make_shingles(words_of(text))) for doc_id, text, *_ in rows
    ]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(shingle_sets, 2)
        if None not in (id_a, id_b) and a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    roots = find_connected_components((doc_id for doc_id, _ in shingle_sets), edges)
    return sort_rows(
        (doc_id, len(shingles), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        collect_records(queries.minhash_dedup(spark, small_dir)),
        run_duckdb_query(small_dir, MINHASH_DEDUP_SQL),
    )


@pytest.mark.parametrize("tile_size", [512, 12])
def test_dense_clusters_chains_and_borderline_pairs_match_brute_force(spark, tile_size):
    rng = random.Random(6)
    dense_base, sparse_base, boilerplate, chain_text = (
        generate_text(rng, 100) for _ in range(4)
    )
    texts = [apply_random_edits(rng, dense_base, 1) for _ in range(150)] + [
        apply_random_edits(rng, sparse_base, 8) for _ in range(50)
    ]
    texts += [f"{boilerplate} {generate_text(rng, 25)}" for _ in range(40)] + [
        dense_base
    ] * 30
    texts += [chain_text := apply_random_edits(rng, chain_text, 5) for _ in range(12)]
    texts += ["a b c d e", "a b c d e f", "p q r s", "p q r s t"]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), MinHash(shingle_words=2), tile_size
    )
    assert collect_sorted_tuples(groups_df) == groups(rows, 2)


def test_similar_sets_share_a_prefix_bucket(spark):
    rng = random.Random(8)
    sets = [
        set(rng.sample(range(22), rng.choice([4, 5, 16, 17, 18, 19, 20])))
        for _ in range(300)
    ]
    rows = [
        (i, 1, i, np.array(list(shingles), np.int64).tobytes())
        for i, shingles in enumerate(sets)
    ]
    members_df, _ = build_prefix_buckets(
        make_df(spark, "id long, weight long, label long, shingles binary", rows), 0.8
    )
    buckets = defaultdict(list)
    for bucket, *member in sorted(
        collect_sorted_tuples(members_df, "bucket", "id", "label")
    ):
        buckets[bucket].append(member)
    candidate_pairs = {
        (a, b)
        for members in buckets.values()
        for (a, label_a), (b, label_b) in combinations(members, 2)
        if label_a != label_b
    }
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(300), 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    assert len(similar_pairs) > 1_000 and similar_pairs <= candidate_pairs


@pytest.mark.parametrize("own_words", [25, 15])
def test_comparisons_are_bounded_for_templated_documents_in_skewed_buckets(
    spark, monkeypatch, own_words
):
    rng = random.Random(9)
    original_map_tiles = tiles.map_tiles
    pair_counts = []
    template = generate_text(rng, 100)

    def spy_map_tiles(df, *args):
        pair_counts.extend(
            size * (size - 1) // 2
            for _, size in collect_sorted_tuples(df.groupBy("tile").count())
        )
        return original_map_tiles(df, *args)

    monkeypatch.setattr(tiles, "map_tiles", spy_map_tiles)
    texts = [
        template + "".join(f" w{doc_id}.{pos}" for pos in range(own_words))
        for doc_id in range(600)
    ]
    rows = list(
        enumerate(texts + [apply_random_edits(rng, text, 2) for text in texts[::10]])
    )
    assert collect_sorted_tuples(
        find_near_duplicate_groups(documents(spark, rows), MinHash(shingle_words=2), 4)
    ) == groups(rows, 2)
    assert sum(pair_counts) < 25 * len(rows)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_edge_case_rows_are_grouped_and_deduplicated(spark, rows):
    docs_df = documents(spark, rows)
    expected = groups(rows, 5)
    assert collect_sorted_tuples(find_near_duplicate_groups(docs_df)) == expected
    keep_ids = {doc_id for doc_id, *_, is_kept in expected if is_kept}
    assert collect_sorted_tuples(drop_near_duplicates(docs_df)) == sort_rows(
        {row for row in collect_sorted_tuples(docs_df) if row[0] in keep_ids}
    )


def test_signature_collision_rate_follows_jaccard_similarity():
    minhash = MinHash(shingle_words=1)
    rng = random.Random(7)
    word_lists = [[str(rng.random()) for _ in range(50)] for _ in range(1_000)]
    left, right = (
        minhash.signatures(
            *minhash.shingle_sets(
                pa.array(" ".join(words[word_slice]) for words in word_lists)
            )
        )
        for word_slice in (slice(0, 45), slice(5, 50))
    )
    assert (left == right).mean() == pytest.approx(0.8**6, abs=0.01)
    assert (left == right).any(axis=1).all()
    assert (
        np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1).max()
        <= minhash.most_differing_bits
    )
