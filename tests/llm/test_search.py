"""BM25 search against scoring every document."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from slipway.llm import queries
from slipway.llm.search.bm25 import search
from slipway.llm.search.index import Shard, build_index
from slipway.llm.search.wand import WandSearcher
from slipway.sinks.scratch import materialize
from tests.llm.corpora import (
    documents,
    lowercase_ascii,
    make_edge_case_documents,
    generate_text,
    read_sample_table,
)
from tests.support import sort_rows, collect_sorted_tuples


def brute_force_top_k(rows: list[tuple], asked: list[tuple], k: int) -> list[tuple]:
    def terms(text: str | None) -> Counter:
        return Counter(
            re.findall(
                rf"[^\x20\x09-\x0D{re.escape(string.punctuation)}]+",
                lowercase_ascii(text),
            )
        )

    docs = [(doc_id, terms(text)) for doc_id, text, *_ in rows if doc_id is not None]
    holders = Counter(term for _, counts in docs for term in counts)
    mean_length = sum(counts.total() for _, counts in docs) / max(len(docs), 1)

    def score(wanted: set[str], counts: Counter) -> float:
        damping = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        rarity = {
            term: math.log(
                1 + (len(docs) - holders[term] + 0.5) / (holders[term] + 0.5)
            )
            for term in wanted
        }
        return math.fsum(
            rarity[term] * counts[term] * 2.2 / (counts[term] + damping)
            for term in wanted
        )

    hits = []
    for query_id, text, *_ in asked:
        wanted = terms(text).keys()
        ranked = sorted(
            (-score(shared, own), n)
            for n, own in docs
            if (shared := wanted & own.keys())
        )
        hits += [
            (query_id, rank, n, -negated)
            for rank, (negated, n) in enumerate(ranked[:k], 1)
        ]
    return sort_rows(hits)


def assert_same_hits(found, expected: list[tuple]) -> None:
    assert collect_sorted_tuples(found) == [
        (*hit[:3], pytest.approx(hit[3], rel=1e-6)) for hit in expected
    ]


def test_many_shards_waves_and_query_blocks_merge_exactly(spark):
    dice = random.Random(8)
    texts = [generate_text(dice, dice.randint(1, 80)) for _ in range(1_500)]
    rows = list(
        zip(dice.sample(range(10_000), 1_800), texts + texts[:1] * 300, strict=True)
    )
    asked = [*rows[:12], (-1, "ka"), (-2, "unheard"), (-3, "KA, lo!")]
    shards = materialize(build_index(documents(spark, rows).repartition(18)))
    wanted = documents(spark, asked).withColumnRenamed("doc_id", "query_id")
    assert_same_hits(
        search(shards, wanted, k=5, block_terms=250), brute_force_top_k(rows, asked, 5)
    )


@pytest.mark.parametrize(
    ("rows", "asked"),
    [
        (make_edge_case_documents(), make_edge_case_documents()),
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None)], [(1, "a"), (2, "")]),
    ],
    ids=["odd", "no documents", "no queries", "no terms"],
)
def test_odd_documents_and_queries(spark, rows, asked):
    wanted = documents(spark, asked).withColumn("query_id", col("doc_id"))
    found = search(materialize(build_index(documents(spark, rows))), wanted, k=3)
    assert_same_hits(found, brute_force_top_k(rows, asked, 3))


@pytest.mark.parametrize("limit", ["MOST_LISTED_KEYS", "MOST_BROADCAST_ROWS"])
def test_terms_are_counted_alike_however_many_the_queries_have(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(f"slipway.operators.prefilter.{limit}", 0)
    dice = random.Random(14)
    rows = [(number, generate_text(dice, 30)) for number in range(60)]
    asked = [*rows[:3], (-1, "unheard")]
    shards = materialize(build_index(documents(spark, rows).repartition(3)))
    wanted = documents(spark, asked).withColumnRenamed("doc_id", "query_id")
    assert_same_hits(
        search(shards, wanted, k=3, block_terms=50), brute_force_top_k(rows, asked, 3)
    )


def test_the_query_equals_brute_force_on_the_sample(spark, small_dir):
    rows = read_sample_table(small_dir, "documents", "doc_id", "text")
    asked = [row for row in rows if row[0] % 100 == 0]
    assert_same_hits(
        queries.bm25_search(spark, small_dir), brute_force_top_k(rows, asked, 10)
    )


def test_pruning_skips_most_postings_and_changes_no_hit():
    dice, docs = np.random.default_rng(3), 20_000
    shares = np.geomspace(0.9, 0.001, 40)[:, None]
    scores = (dice.random((40, docs)) < shares) * np.ceil(
        -np.log(shares) * dice.integers(4, 9, (40, docs))
    )
    terms, postings = np.nonzero(scores)
    ids, unused = dice.permutation(docs), np.empty(0)
    shard = Shard(ids, unused, unused, np.bincount(terms), postings, unused)
    searcher = WandSearcher(shard, scores[terms, postings])
    exhaustive = 0
    for k in [1, 10, 50] * 20:
        lists = dice.choice(40, 8, replace=False)
        totals = scores[lists].sum(axis=0)
        best = np.lexsort((ids, -totals))[:k]
        for floor in (0.0, totals[best[-1]]):
            found_ids, found_scores = searcher.best(lists, k, floor)
            assert (found_ids.tolist(), found_scores.tolist()) == (
                ids[best].tolist(),
                totals[best].tolist(),
            )
            exhaustive += shard.holders[lists].sum()
    assert searcher.postings_read < exhaustive / 3
