"""Test tokenization, connected components and tiling against brute-force references."""

from __future__ import annotations

import contextlib
import io
import random
import re
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame

from slipway.llm.support import tiles
from slipway.llm.support.arrays import rebatch_by_bytes, stable_argsort, rebatch_by_key
from slipway.llm.support.packed_shuffle import PackedShuffle
from slipway.llm.support.rows import select_distinct_docs, row_key_columns
from slipway.llm.support.stars import find_local_roots, star_components
from slipway.llm.support.words import TokenizedTexts
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    find_connected_components,
    words_of,
)
from tests.support import make_df, sort_rows, collect_sorted_tuples

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\0",
    "abcdefgh",
    " ",
    " ",
    "\n",
    "\x1c",
    " ",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=8,
)


def count_payload_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the plan that carry full rows, directly or in a `first` aggregate."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(r"\) Exchange\nInput .*\b(?:row|first)#", plan.getvalue()))


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_ngram_hashes_match_iff_words_match(texts, length):
    hashes, offsets = TokenizedTexts.of(
        pa.array(["skipped", *texts], pa.string())[1:]
    ).phrases(length)
    expected = [
        [
            tuple(words[start : start + length])
            for start in range(max(len(words) - length + 1, bool(words)))
        ]
        for words in map(words_of, texts)
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    ngrams = [ngram for doc_ngrams in expected for ngram in doc_ngrams]
    assert (
        len(set(zip(ngrams, hashes.tolist(), strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_rebatch_by_bytes_splits_on_size_and_preserves_rows():
    texts = ["a" * size for size in (1, 3, 4, 50, 2, 0, 9, 9)]
    batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_bytes([pa.record_batch({"text": texts})], 10)
    ]
    assert [text for batch in batches for text in batch] == texts
    assert all(len("".join(batch[:-1])) < 10 for batch in batches)


def test_rebatch_by_key_merges_groups_spanning_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3])
    ]
    assert [group["key"].to_pylist() for group in rebatch_by_key(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
    ]


@pytest.mark.parametrize("shape", ["nothing", "mixed"])
def test_star_components_finds_min_node_of_each_component(spark, either_way, shape):
    rng = random.Random(4)
    chain = list(pairwise(rng.sample(range(-40, 0), 40)))
    star = [(500, leaf) for leaf in range(300, 700)]
    random_edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(90)]
    edges = [] if shape == "nothing" else chain + star + 2 * random_edges
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_sorted_tuples(
        star_components(make_df(spark, "one long, other long", edges))
    )
    assert actual == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )


def test_local_roots_resolve_transitively():
    ids = np.array([9, 3, 7, 5, 1])
    adjacency = np.zeros((5, 5), bool)
    adjacency[[0, 2], [2, 1]] = True
    assert find_local_roots(adjacency | adjacency.T, ids).tolist() == [3, 3, 3, 5, 1]


def test_each_cross_label_pair_is_compared_in_exactly_one_bounded_tile(spark):
    def get_label(bucket: int, member: int) -> int:
        return member if bucket == 0 or member % 20 == 1 else 0

    sizes = [60, 400, 1, 5]
    rows = [
        (bucket, n, 1, get_label(bucket, n))
        for bucket, size in enumerate(sizes)
        for n in range(size)
    ]
    members = make_df(spark, "bucket long, id long, weight long, label long", rows)
    assignments = (
        tiles.assign_tiles(
            members, tiles.find_mixed_label_buckets(members, len(rows), 10)[0]
        )
        .toArrow()
        .sort_by("tile")
    )

    actual_pairs = []
    for tile in rebatch_by_key(assignments.to_batches(), "tile"):
        (left, right, pair_mask), ids = (
            tiles.get_tile_pairs(tile),
            tile["id"].to_pylist(),
        )
        actual_pairs += [
            tuple(sorted((ids[left[i]], ids[right[j]])))
            for i, j in np.argwhere(pair_mask)
        ]
        assert len(tile) <= 40
    expected_pairs = [
        (a[1], b[1]) for a, b in combinations(rows, 2) if a[0] == b[0] and a[3] != b[3]
    ]
    assert sorted(actual_pairs) == sorted(expected_pairs)
    assert len(assignments) < 5 * len(rows)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10MB"])
def test_select_distinct_docs_deduplicates_with_one_payload_shuffle(
    spark, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    docs = documents(session, make_edge_case_documents() * 2)
    selected_df = docs.filter("doc_id IS NULL OR doc_id > 5")
    distinct_df = select_distinct_docs(docs, selected_df.select(*row_key_columns()))
    assert count_payload_shuffles(distinct_df) == 1
    assert collect_sorted_tuples(distinct_df) == sort_rows(
        set(collect_sorted_tuples(selected_df))
    )


@given(st.lists(st.one_of(st.integers(0, 5), st.integers(0, 2**64 - 1))))
@settings(deadline=None, database=None)
def test_stable_argsort_matches_builtin_sort(values):
    assert stable_argsort(np.array(values, np.uint64)).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )


@pytest.mark.parametrize(
    ("tasks", "fan_out"), [(3, 16), (7, 2)], ids=["direct", "relayed twice"]
)
def test_packed_shuffle_groups_records_by_key_with_bounded_row_count(
    spark, tasks, fan_out
):
    shuffle = PackedShuffle(
        np.dtype([("key", "i8"), ("value", "u2")]), "key", tasks, fan_out
    )

    def make_records(batches):
        for batch in batches:
            yield np.array(
                [(row_id % 50 - 25, row_id) for row_id in batch["id"].to_pylist()],
                shuffle.record,
            )

    def collect_by_key(batches):
        for key, records in shuffle.receive_by_key(batches):
            yield pa.record_batch(
                {"key": [key], "values": [sorted(records["value"].tolist())]}
            )

    packed_df = shuffle.send(spark.range(5_000, numPartitions=3), make_records)
    received = sorted(
        collect_sorted_tuples(
            packed_df.mapInArrow(collect_by_key, "key long, values array<long>")
        )
    )
    assert received == [(key - 25, list(range(key, 5_000, 50))) for key in range(50)]
    assert packed_df.count() <= 48
