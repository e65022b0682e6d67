"""Tests for tables hash-partitioned by key, as seen by any Parquet reader."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, md5, pmod, xxhash64

from slipway.sinks import bucketed, folders, partitions
from slipway.sinks.bucketed import (
    BUCKET_BYTES_SETTING,
    MIN_BUCKETS_SETTING,
    BucketedTable,
)
from slipway.sinks.tables import BY_WORKSHEET, BY_YEAR
from tests.support import list_data_files, make_df, sort_rows, collect_sorted_tuples

KEY_VALUE_SCHEMA = "key int, value string"


def read_raw_parquet(path, *columns: str) -> list[tuple]:
    """Read the table as sorted tuples with PyArrow, bypassing Spark and this library."""
    return sort_rows(
        tuple(row.values())
        for row in pq.read_table(path, columns=list(columns)).to_pylist()
    )


def make_numbered_df(spark, num_rows: int, value: str = "first"):
    return make_df(spark, KEY_VALUE_SCHEMA, [(key, value) for key in range(num_rows)])


@pytest.mark.parametrize("buckets", [1, 5])
def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path, setting, buckets):
    setting(MIN_BUCKETS_SETTING, buckets)
    table, expected, rng = (
        BucketedTable(spark, str(tmp_path), ["key"]),
        {},
        random.Random(5),
    )
    for step, (num_upserts, num_deletes) in enumerate(
        [(0, 1), (3, 3), (20, 3), (3, 3), (0, 1), (0, 0), (0, 21), (9, 1)]
    ):
        upserts = dict.fromkeys(rng.sample([None, *range(20)], num_upserts), str(step))
        deleted_keys = rng.sample([None, *range(20)], num_deletes)
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        table.merge(
            make_df(spark, KEY_VALUE_SCHEMA, upserts.items()),
            replacing=make_df(spark, "key int", zip(deleted_keys)),
        )
        assert read_raw_parquet(tmp_path, "key", "value") == sort_rows(expected.items())

    assert collect_sorted_tuples(
        spark.read.parquet(table.path), "key", "value"
    ) == sort_rows(expected.items())
    subset_df = table.read(
        among=make_df(spark, "key long", [(0,), (1,), (2,), (None,)])
    )
    assert collect_sorted_tuples(subset_df) == sort_rows(
        item for item in expected.items() if item[0] in (0, 1, 2, None)
    )
    assert [path.name for path in tmp_path.iterdir()] == [f"buckets={buckets}"]


def test_single_key_batch_reads_and_rewrites_one_small_bucket(spark, tmp_path, setting):
    setting(MIN_BUCKETS_SETTING, 10)
    table = BucketedTable(spark, str(tmp_path), ["key"])
    key_df = make_df(spark, "key int", [(7,)])
    table.merge(make_numbered_df(spark, 1_000))
    files_before = list_data_files(tmp_path)
    table.merge(key_df.withColumn("value", lit("changed")))

    (removed_file,), (added_file,) = (
        files_before - list_data_files(tmp_path),
        list_data_files(tmp_path) - files_before,
    )
    assert (
        removed_file.parent == added_file.parent
        and pq.read_metadata(added_file).num_rows < 150
    )
    result_df = table.read(among=key_df)
    assert collect_sorted_tuples(result_df) == [(7, "changed")] and [
        Path(file).name for file in result_df.inputFiles()
    ] == [added_file.name]
    assert len(files_before) == 10 and len(read_raw_parquet(tmp_path, "key")) == 1_000


def test_multi_key_read_prunes_unrelated_buckets(spark, tmp_path, setting):
    setting(MIN_BUCKETS_SETTING, 8)
    table = BucketedTable(spark, str(tmp_path), ["key"])
    df = make_numbered_df(spark, 3_000)
    table.merge(df)
    expected_df = df.filter(pmod(xxhash64("key"), 8).isin(2, 5))
    result_df = table.read(among=expected_df.select("key"))
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(expected_df)
    assert {Path(file).parent.name for file in result_df.inputFiles()} == {
        "bucket=2",
        "bucket=5",
    }


def test_merge_moves_row_between_partitions_and_removes_empty_directories(
    spark, tmp_path, setting
):
    setting(MIN_BUCKETS_SETTING, 50)
    schema = "key int, report_year int, worksheet string"
    table = BucketedTable(spark, str(tmp_path), ["key"], BY_WORKSHEET)
    table.merge(
        make_df(
            spark,
            schema,
            [(1, 2022, "Été / 1"), (1, 2022, "Kids"), (2, None, None), (3, 2023, "")],
        )
    )
    table.merge(
        make_df(spark, schema, [(1, 2023, "Racing")]),
        replacing=make_df(spark, "key int", [(2,)]),
    )

    assert read_raw_parquet(tmp_path, "key", "report_year", "worksheet") == [
        (1, 2023, "Racing"),
        (3, 2023, ""),
    ]
    assert all(
        list_data_files(folder) for folder in tmp_path.rglob("*") if folder.is_dir()
    )


def test_timestamp_in_session_time_zone_dst_gap_is_valid_key(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), ["key"])
    dst_gap_time = datetime(2023, 3, 12, 2, 30)
    for value in ("old", "new"):
        table.merge(
            make_df(spark, "key timestamp_ntz, value string", [(dst_gap_time, value)])
        )
    assert collect_sorted_tuples(
        table.read(among=make_df(spark, "key timestamp_ntz", [(dst_gap_time,)]))
    ) == [(dst_gap_time, "new")]


def test_replacing_one_partition_leaves_others_unchanged(spark, tmp_path, setting):
    setting(MIN_BUCKETS_SETTING, 3)
    table = BucketedTable(spark, str(tmp_path), ["key"], BY_YEAR)
    schema = "key int, report_year int"
    table.replace(
        make_df(spark, schema, [(0, 2022), *((key, 2023) for key in range(9))])
    )
    (untouched_file,) = tmp_path.glob("*/*/report_year=2022/*.parquet")
    table.replace(make_df(spark, schema, [(4, 2023)]), "report_year=2023")
    assert (
        read_raw_parquet(tmp_path, "key", "report_year") == [(0, 2022), (4, 2023)]
        and untouched_file.exists()
    )


def test_growing_table_is_rebucketed_to_bound_file_size(spark, tmp_path, setting):
    setting(BUCKET_BYTES_SETTING, 20_000)
    table = BucketedTable(spark, str(tmp_path), ["id"])
    bucket_counts = []
    for start, end in [(0, 100), (100, 3_000), (3_000, 3_100), (3_100, 9_000)]:
        table.merge(
            spark.range(start, end).withColumn("value", md5(col("id").cast("string")))
        )
        bucket_counts.append(table.buckets())
        assert max(file.stat().st_size for file in list_data_files(tmp_path)) < 50_000
    assert (
        1 == bucket_counts[0] < bucket_counts[1] == bucket_counts[2] < bucket_counts[3]
    )
    assert sorted(read_raw_parquet(tmp_path, "id")) == [(i,) for i in range(9_000)]


def test_append_compacts_bucket_only_when_file_limit_is_exceeded(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketed, "MOST_APPENDED_FILES", 3)
    table = BucketedTable(spark, str(tmp_path), ["id"])
    file_counts = []
    for i in range(5):
        table.append(spark.range(i, i + 1))
        file_counts.append(len(list_data_files(tmp_path)))
    assert file_counts == [1, 2, 3, 1, 2] and len(read_raw_parquet(tmp_path, "id")) == 5


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), ["key"])
    original_df = make_numbered_df(spark, 9)
    table.merge(original_df)
    for write in (table.merge, table.replace):
        with pytest.raises(PySparkException):
            write(
                make_numbered_df(spark, 9, "second")
                .repartition(3)
                .filter(assert_true(col("key") < 8).isNull())
            )
    assert read_raw_parquet(tmp_path, "key", "value") == collect_sorted_tuples(
        original_df
    )


@pytest.mark.parametrize("renames_done", range(8))
def test_merge_interrupted_at_any_rename_is_atomic_after_recovery(
    spark, tmp_path, setting, monkeypatch, renames_done
):
    setting(MIN_BUCKETS_SETTING, 3)
    table = BucketedTable(spark, str(tmp_path), ["key"])
    original_df = make_numbered_df(spark, 30)
    updated_df = make_numbered_df(spark, 30, "second").filter(
        pmod(xxhash64("key"), 3) > 0
    )
    table.merge(original_df)
    original_publish = folders.publish
    allowed_renames = iter(range(renames_done))

    def publish_or_interrupt(*args):
        if next(allowed_renames, None) is None:
            raise InterruptedError
        original_publish(*args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "_own_folders", set())
        patch.setattr(folders, "publish", publish_or_interrupt)
        table.merge(updated_df, replacing=original_df)
    assert set(read_raw_parquet(tmp_path, "key", "value")) <= {
        *collect_sorted_tuples(original_df),
        *collect_sorted_tuples(updated_df),
    }

    monkeypatch.setattr(folders, "_own_folders", set())
    was_committed = (tmp_path / "_pending").exists()
    table.recover()
    assert read_raw_parquet(tmp_path, "key", "value") == collect_sorted_tuples(
        updated_df if was_committed else original_df
    )
    assert len(list(tmp_path.glob("_replaced/*/*.parquet"))) == (
        3 if was_committed else 0
    )


def test_read_times_out_while_commit_is_pending(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "SWAP_PATIENCE_SECONDS", 0)
    (tmp_path / "_pending").mkdir()
    with pytest.raises(TimeoutError):
        BucketedTable(spark, str(tmp_path), ["key"]).read()


def test_replace_rejects_directory_containing_another_table(spark, tmp_path):
    make_numbered_df(spark, 3).write.parquet(str(tmp_path / "other"))
    with pytest.raises(FileExistsError):
        BucketedTable(spark, str(tmp_path / "other"), ["key"]).replace(
            make_numbered_df(spark, 1)
        )
    assert len(read_raw_parquet(tmp_path / "other", "key")) == 3
