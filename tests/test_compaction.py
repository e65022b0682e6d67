"""Tests for small-file compaction of append-only tables and for the order lines index."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, left, lit, md5

from slipway.jobs.compaction import compact_tables
from slipway.jobs.order_load import (
    LOADED_LINES_SCHEMA,
    load_deliveries,
    open_line_table,
)
from slipway.sinks import folders
from slipway.sinks.bucketed import BUCKET_BYTES_SETTING
from slipway.sinks.tables import BY_WORKSHEET, AppendTable, SnapshotTable
from tests.support import (
    list_data_files,
    make_order_deliveries,
    make_df,
    table,
    collect_sorted_tuples,
)
from tests.test_ingest import make_order_payload


def make_single_row_df(spark, row_id: int):
    return spark.range(row_id, row_id + 1, numPartitions=1)


def test_compaction_merges_small_files_and_replay_adds_no_duplicates(spark, tmp_path):
    log_table = AppendTable(spark, str(tmp_path / "log"))
    for row_id in range(200):
        log_table.append(make_single_row_df(spark, row_id))
    assert compact_tables(spark, str(tmp_path)) == {log_table.path: 199}

    assert len(list_data_files(tmp_path)) == 2
    assert sorted(collect_sorted_tuples(spark.read.parquet(log_table.path), "id")) == [
        (row_id,) for row_id in range(200)
    ]
    assert collect_sorted_tuples(log_table.append_new(spark.range(201), "id")) == [
        (200,)
    ]
    assert log_table.not_stored(make_single_row_df(spark, 201), "id").inputFiles() == []


def test_compaction_preserves_partitioning_and_skips_snapshot_tables(spark, tmp_path):
    sheets_table = AppendTable(
        spark, str(tmp_path / "bookings" / "sheets"), BY_WORKSHEET
    )
    rows = [(1, 2022, "Kids"), (2, 2023, None), (3, 2022, "Kids"), (4, 2023, "Racing")]
    for batch in ([], *zip(rows)):
        sheets_table.append(
            make_df(spark, "id long, report_year int, worksheet string", batch)
        )
    SnapshotTable(spark, str(tmp_path / "snapshot")).replace(
        make_single_row_df(spark, 0)
    )
    assert compact_tables(spark, str(tmp_path)) == {sheets_table.path: 4}

    assert (
        collect_sorted_tuples(
            spark.read.parquet(sheets_table.path), "id", "report_year", "worksheet"
        )
        == rows
    )
    assert (
        len(list(tmp_path.glob("bookings/sheets/*/*/report_year=*/sheet=*/*.parquet")))
        == 3
    )
    assert compact_tables(spark, str(tmp_path)) == {sheets_table.path: 0}


def test_large_commits_are_not_rewritten(spark, tmp_path):
    log_table = AppendTable(spark, str(tmp_path))
    for batch_df in (
        make_single_row_df(spark, 0),
        spark.range(1, 9_000),
        make_single_row_df(spark, 9_000),
        make_single_row_df(spark, 9_001),
    ):
        log_table.append(batch_df)
    large_commit_files = list_data_files(tmp_path / "commit=1")
    assert log_table.compact(small_bytes=10_000) == 2
    assert (
        log_table.commits() == [1, 2, 3]
        and list_data_files(tmp_path / "commit=1") == large_commit_files
    )
    assert log_table.append_new(spark.range(9_002), "id").isEmpty()


def test_next_append_completes_interrupted_compaction(spark, tmp_path, monkeypatch):
    log_table = AppendTable(spark, str(tmp_path))
    original_retire = folders.retire
    for row_id in range(4):
        log_table.append(make_single_row_df(spark, row_id))

    def retire_and_interrupt(*args):
        original_retire(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "retire", retire_and_interrupt)
        log_table.compact()
    assert collect_sorted_tuples(log_table.append_new(spark.range(5), "id")) == [(4,)]
    assert collect_sorted_tuples(spark.read.parquet(log_table.path), "id") == [
        (row_id,) for row_id in range(5)
    ]


def test_rows_scanned_per_delivery_stay_bounded_as_table_grows_tenfold(
    spark, tmp_path, setting
):
    setting(BUCKET_BYTES_SETTING, 20_000)
    line_id = left(md5(col("id").cast("string")), lit(24)).alias("id")
    rows_scanned = []
    for num_rows in (4_000, 40_000):
        line_table = open_line_table(
            spark, str(tmp_path / str(num_rows)), spark.range(num_rows).select(line_id)
        )
        matches_df = line_table.holders(spark.range(-1, 1).select(line_id))
        assert matches_df.count() == 1
        assert all("/_index/" in file for file in matches_df.inputFiles())
        rows_scanned.append(
            sum(
                pq.read_metadata(urlparse(file).path).num_rows
                for file in matches_df.inputFiles()
            )
        )
    assert max(rows_scanned) < 2_500


def test_index_tracks_external_writes_and_survives_compaction(spark, tmp_path):
    line_table = open_line_table(
        spark, str(tmp_path / "lines"), table(spark, "order_lines", [{"id": "stored"}])
    )
    quarantine = AppendTable(spark, str(tmp_path / "quarantine"))
    first, second, *rest = make_order_deliveries(
        make_order_payload("a"),
        make_order_payload("b"),
        make_order_payload("a"),
        make_order_payload("by hand"),
        make_order_payload("stored"),
        make_order_payload("c"),
    )
    for delivery in (first, second):
        load_deliveries(table(spark, "order_hooks", [delivery]), line_table, quarantine)
    assert compact_tables(spark, str(tmp_path))[line_table.path] == 2
    AppendTable(spark, line_table.path).append(
        table(spark, "order_lines", [{"id": "by hand"}]).to(LOADED_LINES_SCHEMA)
    )

    inserted_df = load_deliveries(
        table(spark, "order_hooks", [first, second, *rest]), line_table, quarantine
    )
    assert collect_sorted_tuples(inserted_df, "id") == [("c",)]
    rejected_rows = collect_sorted_tuples(quarantine.read(), "delivery_id", "reason")
    assert rejected_rows == [
        (3, "duplicate"),
        (4, "already_loaded"),
        (5, "already_loaded"),
    ]
    assert collect_sorted_tuples(line_table.index.read(), "id") == [
        ("a",),
        ("b",),
        ("by hand",),
        ("stored",),
    ]
