"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from slipway.llm.tables import read_table
from slipway.sinks.scratch import materialize
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_table,
    token_ids,
    words_of,
)
from tests.llm.test_lines import expected_cleaned_rows
from tests.llm.test_minhash import groups
from tests.llm.test_packing import validate_and_count_sequences
from tests.support import make_df, sort_rows, collect_sorted_tuples


def run_stages(spark, docs, data_dir: str) -> list:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    return results[1:]


def assert_stages_take_effect(docs, results: list) -> None:
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    filtered, cleaned, deduplicated, mixed = (
        collect_sorted_tuples(result, "doc_id", "text") for result in results[:-1]
    )
    assert cleaned == sort_rows(
        row[:2] for row in expected_cleaned_rows(filtered, filtered)
    )
    assert all(
        n_chars == (text if text is None else len(text))
        for text, n_chars in collect_sorted_tuples(results[1], "text", "n_chars")
    )
    retained_ids = {doc_id for doc_id, *_, is_kept in groups(cleaned, 5) if is_kept}
    assert deduplicated == sort_rows({row for row in cleaned if row[0] in retained_ids})
    assert (
        set(mixed) <= set(deduplicated) and max(Counter(mixed).values(), default=0) <= 3
    )

    token_counts = Counter()
    for doc_id, text in mixed:
        token_counts[doc_id] += len(token_ids(text)) + 1
    assert (
        dict(collect_sorted_tuples(results[-1].groupBy("doc_id").sum("length")))
        == token_counts
    )
    assert (
        results[-1].count()
        == results[-1].select("doc_id", "copy", "piece", "ids").distinct().count()
    )
    assert (
        validate_and_count_sequences(results[-1], 1024)
        <= 1.05 * token_counts.total() / 1024 + 1
    )


def test_each_stage_produces_expected_output_on_sample_data(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    results = run_stages(spark, docs, small_dir)
    assert_stages_take_effect(docs, results)

    retained_ids = {doc_id for (doc_id,) in collect_sorted_tuples(results[0], "doc_id")}
    labels = read_sample_table(small_dir, "labels", "doc_id", "quality", "toxic")
    assert (
        statistics.mean(
            doc_id in retained_ids
            for doc_id, quality, toxic in labels
            if quality and not toxic
        )
        >= 0.98
    )
    assert (
        statistics.mean(
            doc_id in retained_ids for doc_id, quality, _ in labels if not quality
        )
        <= 0.05
    )
    words_before_mix, words_after_mix = (
        sum(len(words_of(text)) for (text,) in collect_sorted_tuples(df, "text"))
        for df in results[2:4]
    )
    assert words_after_mix == pytest.approx(words_before_mix, rel=0.02)


def with_labelled_neighbours(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    """Append enough labelled documents to fit the classifier, and return the rows and labels.

    Synthetic low-quality documents are marked with exclamation marks.
    """
    rng, doc_ids = random.Random(1), range(100, 160)
    training_rows = [
        (doc_id, generate_text(rng, 70).replace(" ", " " if doc_id % 3 else "!! "), "a")
        for doc_id in doc_ids
    ]
    return rows + training_rows, [
        (doc_id, int(doc_id % 3 > 0), 0) for doc_id in doc_ids
    ] + [(None, 0, 1), (1, None, None), (6, 1, 0), (6, 1, 0)]


@pytest.mark.parametrize(
    ("rows", "labels"),
    [
        (make_edge_case_documents(), []),
        with_labelled_neighbours(make_edge_case_documents()),
        ([], []),
    ],
    ids=["odd", "odd with a fitted classifier", "empty"],
)
def test_all_stages_handle_edge_case_documents(spark, tmp_path, rows, labels):
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": lit(None).cast("long"),
        "shard": lit("extra"),
    }
    docs = documents(spark, rows).withColumns(extra_columns | {"n_lines": lit("extra")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    if rows:
        assert_stages_take_effect(docs, run_stages(spark, docs, str(tmp_path)))
    else:
        assert collect_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
