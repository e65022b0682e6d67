"""Tests for incremental page file ingestion: each file version is read once, regardless of its name."""

from __future__ import annotations

import json
import os
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, explode, lit, xxhash64

from slipway.jobs.page_load import MergedDocuments, PageTable, load_new_pages
from slipway.sinks.bucketed import BUCKET_BYTES_SETTING
from slipway.sources.pages import ORDERS, PAYMENTS, read_feed_folders
from slipway.streaming.landed_pages import LandedPages
from tests.support import order, page, payment, table, collect_sorted_tuples


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landed [1]"


def write_page_file(landing: Path, name: str, *order_numbers: str) -> Path:
    file = landing / "orders" / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text(page(0, *map(order, order_numbers))["body"])
    return file


def test_catch_up_reads_only_new_and_modified_files(spark, tmp_path, landing):
    def run() -> list[list[str]]:
        batches = []

        def record_batch(pages_df) -> None:
            responses = [
                json.loads(body) for (body,) in collect_sorted_tuples(pages_df, "body")
            ]
            batches.append(
                sorted(
                    doc["orderNumber"]
                    for response in responses
                    for doc in response["result"]
                )
            )

        LandedPages(spark, str(landing), files_per_batch=2).catch_up(
            ORDERS, str(tmp_path / "progress"), record_batch
        )
        return sorted(filter(None, batches))

    first_file = write_page_file(landing, "monday 1+1/1.json", "a")
    write_page_file(landing, "latest %20/1.json", "b")
    assert run() == [["a", "b"]]

    # Corrupt the file but preserve its size and mtime, so a run only sees the corruption if it rereads the file.
    file_stat = first_file.stat()
    first_file.write_text("x" * file_stat.st_size)
    os.utime(first_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
    write_page_file(landing, "tuesday/1.json", "c")
    write_page_file(landing, "latest %20/1.json", "d")
    (landing / "orders" / "unfinished.json").touch()
    assert run() == [["c"], ["d"]]

    os.utime(write_page_file(landing, "restored/1.json", "old"), (0, 0))
    write_page_file(landing, "unfinished.json", "e")
    assert sorted(sum(run(), [])) == ["e", "old"]
    assert run() == []


def test_interrupted_batch_is_loaded_exactly_once_on_restart(
    spark, tmp_path, landing, monkeypatch
):
    write_page_file(landing, "1.json", "a", "b")
    pages = LandedPages(spark, str(landing))
    output_dir = str(tmp_path / "out")

    def raise_interrupted(_files):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr("slipway.streaming.landed_pages._versions", raise_interrupted)
        load_new_pages(pages, ORDERS, output_dir)
    load_new_pages(pages, ORDERS, output_dir)
    load_new_pages(read_feed_folders(spark, str(landing)), ORDERS, output_dir)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/documents"), "order_number"
    ) == [("a",), ("b",)]


def make_hashed_pages(spark, start: int, end: int):
    return spark.range(start, end).select(
        xxhash64("id").alias("page_id"), col("id").cast("int").alias("number")
    )


def test_page_lookup_scan_stays_bounded_as_table_grows_tenfold(
    spark, tmp_path, setting
):
    setting(BUCKET_BYTES_SETTING, 10_000)
    for size in (3_000, 30_000):
        documents = PageTable(spark, str(tmp_path / str(size)))
        documents.append(
            make_hashed_pages(spark, 0, size).withColumn(
                "doc_no", explode(lit([1, 2, 3]))
            )
        )
        new_pages_df = documents.not_stored(make_hashed_pages(spark, -1, 1), "page_id")
        assert collect_sorted_tuples(new_pages_df, "number") == [(-1,)]
        assert all("/_index/" in file for file in new_pages_df.inputFiles())
        assert (
            sum(
                pq.read_metadata(urlparse(file).path).num_rows
                for file in new_pages_df.inputFiles()
            )
            < 3_000
        )


def test_pages_are_deduplicated_across_appends_and_compaction(spark, tmp_path):
    documents = PageTable(spark, str(tmp_path))
    for end in (2, 4, 6):
        assert (
            documents.append_new(make_hashed_pages(spark, 0, end), "page_id").count()
            == 2
        )
    assert documents.compact() == 2
    assert collect_sorted_tuples(
        documents.append_new(make_hashed_pages(spark, 0, 7), "page_id"), "number"
    ) == [(6,)]
    assert collect_sorted_tuples(spark.read.parquet(documents.path), "number") == [
        (number,) for number in range(7)
    ]


def test_monotonically_increasing_page_ids_need_no_index(spark, tmp_path):
    documents = PageTable(spark, str(tmp_path))
    for start in (0, 5):
        assert (
            documents.append_new(
                spark.range(start, start + 5).toDF("page_id"), "page_id"
            ).count()
            == 5
        )
    assert documents.index.buckets() is None


def test_feed_without_landed_files_is_initialized_from_seed(spark, tmp_path, landing):
    write_page_file(landing, "1.json", "a")
    payments = MergedDocuments(spark, str(tmp_path / "out"), PAYMENTS)
    payments.catch_up(
        LandedPages(spark, str(landing)),
        seed=table(spark, "payment_docs", [payment("1")]),
    )
    assert collect_sorted_tuples(payments.read(), "payment_id") == [("p-1",)]


def test_landing_dir_without_feeds_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_new_pages(LandedPages(spark, str(tmp_path)), ORDERS, str(tmp_path / "out"))
