from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, lower

from slipway.llm import queries
from slipway.llm.dedup.chunking import ChunkingStrategy
from slipway.llm.dedup.exact import (
    chunk_corpus,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
)
from slipway.llm.definitions import EXACT_DEDUP_SQL
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    run_duckdb_query,
    make_edge_case_documents,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    make_df,
    sort_rows,
    collect_records,
    collect_sorted_tuples,
)

COLLISION_PRONE_CHUNKING = ChunkingStrategy(mean_bytes=64, hash_bits=2)


def generate_sentences(rng, count):
    return [f"{generate_text(rng, rng.randint(8, 20))}." for _ in range(count)]


def brute_force_deduplicate(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    keep_ids = {
        text: max((id_ for id_ in ids if id_ is not None), default=None)
        for text, ids in groups.items()
    }
    return sort_rows(
        (id_, keep_ids[text], len(ids), id_ == keep_ids[text])
        for text, ids in groups.items()
        for id_ in ids
    )


def collect_chunks(spark, chunking, *texts):
    chunks_df = make_df(spark, "number int, text string", enumerate(texts)).select(
        "number", chunking.chunks(col("text"))
    )
    return [chunks for _, chunks in sorted(collect_sorted_tuples(chunks_df))]


def test_query_matches_reference_sql_without_python_workers(spark, small_dir):
    result_df = queries.exact_dedup(spark, small_dir)
    assert_same_rows(
        collect_records(result_df), run_duckdb_query(small_dir, EXACT_DEDUP_SQL)
    )
    assert result_df.filter("not kept").count() > 0
    for df in chunk_corpus(spark.read.parquet(f"{small_dir}/documents.parquet")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "chunking",
    [ChunkingStrategy(), COLLISION_PRONE_CHUNKING],
    ids=["wide hashes", "colliding hashes"],
)
def test_edge_case_rows_match_brute_force(spark, either_way, chunking):
    parts = generate_sentences(random.Random(1), 30)
    variants = [
        parts,
        parts,
        parts[::-1],
        parts[:-1],
        [*parts, parts[-1]],
        [*parts, " "],
    ]
    rows = make_edge_case_documents() + [
        (100 + i, "".join(variant), "a") for i, variant in enumerate(variants)
    ]
    rows += [(200 + i, f"word {i % 20}", "a") for i in range(30)] + [
        (None, "alone", "a")
    ]
    result_df = find_exact_duplicate_groups(
        documents(spark, rows).withColumn("kept", lit("old")), chunking=chunking
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == brute_force_deduplicate(rows)
    assert result_df.columns == [
        "doc_id",
        "source",
        *CONFLICTING_COLUMN_NAMES,
        "kept",
        "keep_id",
        "group_size",
    ]


@pytest.mark.parametrize(
    "chunking",
    [ChunkingStrategy(256), COLLISION_PRONE_CHUNKING],
    ids=["wide hashes", "colliding hashes"],
)
def test_chunked_corpus_round_trips_every_text(spark, chunking):
    corpus = chunk_corpus(
        documents(spark, make_edge_case_documents()), chunking=chunking
    )
    chunk_rows = [
        (tuple(chunk_id.values()), chunk)
        for chunk_id, chunk in collect_sorted_tuples(corpus.chunks)
    ]
    chunks_by_id = dict(chunk_rows)
    assert len(chunk_rows) == len(chunks_by_id) == len(set(chunks_by_id.values()))
    restored = [
        (
            doc_id,
            "".join(
                chunks_by_id[tuple(chunk_ref.values())] for chunk_ref in chunk_refs
            ),
        )
        for doc_id, chunk_refs in collect_sorted_tuples(
            corpus.recipes, "doc_id", "recipe"
        )
    ]
    assert sort_rows(restored) == sort_rows(
        (doc_id, text or "") for doc_id, text, _ in make_edge_case_documents()
    )


def test_insertion_changes_only_nearby_chunks(spark):
    text = " ".join(generate_sentences(random.Random(2), 1_000))
    before, after = collect_chunks(
        spark,
        ChunkingStrategy(1_024),
        text,
        f"New words {text[:40_000]} and more {text[40_000:]}",
    )
    assert 700 < len(text.encode()) / len(before) < 1_500
    assert len(set(before) - set(after)) <= 4


def test_chunk_size_is_bounded_without_content_defined_boundaries(spark):
    texts = ["x" * 100_000, "🙂" * 50_000, "." * 100_000, "ab " * 30_000]
    for text, chunks in zip(
        texts, collect_chunks(spark, ChunkingStrategy(256), *texts), strict=True
    ):
        assert "".join(chunks) == text
        assert max(map(len, chunks)) <= 16 * 256 and min(map(len, chunks[:-1])) >= 32


def test_invalid_utf8_is_compared_bytewise(spark):
    # Deliberately invalid synthetic UTF-8, plus a valid string equal to its hex encoding.
    raw_df = make_df(
        spark,
        "doc_id long, text binary",
        [(1, b"a\xff"), (2, b"a\xfe"), (3, b"a\xff"), (4, b"61FF")],
    )
    groups_df = find_exact_duplicate_groups(
        raw_df.withColumn("text", col("text").cast("string"))
    )
    assert collect_sorted_tuples(groups_df, "doc_id", "keep_id") == [
        (1, 3),
        (2, 2),
        (3, 3),
        (4, 4),
    ]


def test_dedup_keeps_one_unchanged_row_per_normalised_text(spark):
    docs_df = documents(
        spark, [(1, "Tide"), (2, "TIDE"), (2, "TIDE"), (3, "ebb"), (4, ""), (5, None)]
    )
    deduplicated_df = drop_exact_duplicates(docs_df, normalise=lower)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (2, "TIDE"),
        (3, "ebb"),
        (5, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_records(find_exact_duplicate_groups(documents(spark, []))) == []
    assert collect_records(drop_exact_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize(
    "settings", [{"mean_bytes": 8}, {"hash_bits": 0}, {"hash_bits": 65}]
)
def test_rejects_invalid_chunking_settings(settings):
    with pytest.raises(ValueError):
        ChunkingStrategy(**settings)
