"""Test full and incremental line deduplication against SQL and pure Python reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from slipway.llm import queries
from slipway.llm.dedup.lines import LineIndex, drop_common_lines
from slipway.llm.definitions import LINE_DEDUP_SQL
from tests.llm.corpora import (
    documents,
    run_duckdb_query,
    lowercase_ascii,
    make_edge_case_documents,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    sort_rows,
    collect_records,
    collect_sorted_tuples,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def expected_cleaned_rows(rows: list[tuple], indexed_rows: list[tuple]) -> list[tuple]:
    def normalise(line: str) -> str:
        return lowercase_ascii(line.strip(" \t\n\v\f\r"))

    ids_by_line, results = defaultdict(set), []
    for doc_id, text, *_ in indexed_rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalise(line)] |= {doc_id} - {None}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalise(line)) < 20
            or len(ids_by_line[normalise(line)]) < 3
            or doc_id == max(ids_by_line[normalise(line)])
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(results)


def test_query_matches_reference_sql(spark, small_dir):
    assert_same_rows(
        collect_records(queries.line_dedup(spark, small_dir)),
        run_duckdb_query(small_dir, LINE_DEDUP_SQL),
    )


def test_threshold_and_normalisation_edge_cases(spark):
    common = "é" * 19 + "a"
    short = "é" * 19
    rare = "in only two documents at all"
    accented = "É" * 19 + "a"
    rows = [
        (1, f" {common}\r\n{short}\n{rare}\n{rare}\n"),
        (2, f"{short}\n{'é' * 19}A\n{accented}\n {common}"),
        (3, common),
        (4, f"{common}\n{short}\n{common}\n{rare}"),
    ]
    assert collect_sorted_tuples(
        drop_common_lines(documents(spark, rows), batches=2), *RESULT_COLUMNS
    ) == [
        (1, f"{short}\n{rare}\n{rare}\n", 5, 1),
        (2, f"{short}\n{accented}\n {common}", 4, 1),
        (3, "", 1, 1),
        (4, rows[3][1], 4, 0),
    ]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_edge_case_rows_preserve_passthrough_columns(spark, rows):
    docs_df = documents(spark, rows)
    result_df = drop_common_lines(docs_df, batches=2)
    assert collect_sorted_tuples(result_df, *RESULT_COLUMNS) == expected_cleaned_rows(
        rows, rows
    )
    assert collect_sorted_tuples(
        result_df.drop("text", "n_lines", "n_dropped")
    ) == collect_sorted_tuples(docs_df.drop("text"))


def test_incremental_index_handles_restarts_replays_and_compaction(
    spark, tmp_path, capsys
):
    rng, indexed_rows = random.Random(5), []
    lines = [generate_text(rng, 8) for _ in range(40)]
    for batch_id in range(5):
        rows = [
            (rng.randrange(10**9), "\n".join(rng.choices(lines, k=4))) for _ in range(6)
        ]
        indexed_rows += rows
        index = LineIndex(
            spark, str(tmp_path / "the club's index"), fanout=2, buckets=3 + batch_id
        )
        for _ in range(2 if batch_id == 1 else 1):
            assert collect_sorted_tuples(
                index.add(documents(spark, rows), batch_id), *RESULT_COLUMNS
            ) == expected_cleaned_rows(rows, indexed_rows)

    older_run, newer_run = index.store.runs()
    assert (older_run, newer_run) == ((0, 3, 3), (4, 4, 3))
    merged_keys = collect_sorted_tuples(index.store.read(older_run), *index.store.key)
    assert len(merged_keys) == len(set(merged_keys))
    index.store.read(newer_run).join(
        index.store.read(older_run).hint("merge"), index.store.key, "left_anti"
    ).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    with pytest.raises(ValueError, match="before batch 5"):
        index.add(documents(spark, []), 7)
