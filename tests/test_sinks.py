"""Tests for atomic table commits, CSV exports, and the shared scratch folder."""

from __future__ import annotations

import csv
import random
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, udf

from slipway.sinks import folders
from slipway.sinks.csv import export_csv, export_worksheets, read_csv, read_worksheets
from slipway.sinks.parallel import run_in_parallel
from slipway.sinks.partitions import replace_partition
from slipway.sinks.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    materialize_and_clean_up,
    release,
    scratch_folder,
    scratch_scope,
)
from slipway.sinks.tables import BY_WORKSHEET, AppendTable, SnapshotTable
from tests.support import make_df, sort_rows, collect_sorted_tuples

KEY_VALUE_SCHEMA = "key int, value string"


def read_csv_rows(path: Path) -> list[list[str]]:
    with path.open(encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def test_append_new_skips_existing_keys(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"))
    table.append_new(make_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]), "key")
    appended_df = table.append_new(
        make_df(spark, KEY_VALUE_SCHEMA, [(2, "changed"), (3, "c")]), "key"
    )
    assert collect_sorted_tuples(appended_df) == [(3, "c")]
    assert collect_sorted_tuples(spark.read.parquet(table.path), "key", "value") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]


def test_append_table_skips_empty_commits_and_prunes_by_key_range(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for start in (0, 10, 20, 20, 5):
        table.append_new(spark.range(start, start + 10), "id")
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "commit=0",
        "commit=1",
        "commit=2",
    ]
    assert table.not_stored(spark.range(30, 40), "id").inputFiles() == []
    assert {
        Path(file).parents[1].name
        for file in table.not_stored(spark.range(25, 40), "id").inputFiles()
    } == {"commit=2"}


@pytest.mark.parametrize(
    ("kind", "write"), [(AppendTable, "append"), (SnapshotTable, "replace")]
)
def test_failed_write_leaves_table_unchanged(spark, tmp_path, kind, write):
    table = kind(spark, str(tmp_path))
    df = spark.range(9)
    getattr(table, write)(df)
    with pytest.raises(PySparkException):
        getattr(table, write)(df.filter(assert_true(col("id") < 8).isNull()))
    assert collect_sorted_tuples(table.read(df.schema)) == collect_sorted_tuples(df)


def test_publish_does_not_overwrite_existing_commit(spark, tmp_path):
    for name in ("_staged", "commit=0"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        folders.publish(spark, str(tmp_path / "_staged"), str(tmp_path / "commit=0"))


def test_snapshot_preserves_arbitrary_worksheet_titles_and_drops_empty_partitions(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path), BY_WORKSHEET)
    titles = [(2023, title) for title in (None, "", "2021", "Été ", "a/b", "x" * 999)]
    df = make_df(spark, "report_year int, worksheet string", titles)
    assert collect_sorted_tuples(table.replace(df)) == sort_rows(titles)
    table.replace(df.filter(col("worksheet") == "a/b"))

    assert collect_sorted_tuples(table.read()) == [("a/b", 2023)]
    assert len(list(tmp_path.rglob("sheet=*"))) == 1


def test_replace_archives_commit_from_previous_run(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "commit=0"))
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    assert spark.read.parquet(str(tmp_path)).count() == 1
    assert spark.read.parquet(*map(str, tmp_path.glob("_replaced/*"))).count() == 3


def test_replace_partition_evaluates_input_once(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda value: call_count.add(1) or value, "long"
    ).asNondeterministic()
    df = spark.range(5).select(counting_udf("id").alias("id")).filter(col("id") >= 0)
    replace_partition(df, str(tmp_path), "year", 2023, format="parquet")
    assert call_count.value == spark.read.parquet(str(tmp_path)).count() == 5


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng, tokens = random.Random(2), [
        *"a0,;\"'\\# \t\n\r\0é🙂\ufeff\u2028",
        "\r\n",
        '""',
        "null",
    ]
    values = [
        "",
        None,
        "a" * 50_000,
        *("".join(rng.choices(tokens, k=n % 5 + 1)) for n in range(1500)),
    ]
    rows = [
        ("first", "second"),
        *zip(values, reversed(values), strict=True),
        (None, None),
    ]
    export_csv(make_df(spark, "first string, second string", rows), str(tmp_path), 2023)

    expected = sort_rows((first or "", second or "") for first, second in rows)
    files = [read_csv_rows(path) for path in tmp_path.glob("report_year=2023/*.csv")]
    assert all(lines[0] == ["first", "second"] for lines in files)
    assert sort_rows(tuple(row) for lines in files for row in lines[1:]) == expected
    assert (
        collect_sorted_tuples(
            read_csv(spark, str(tmp_path / "report_year=2023"), ["first", "second"])
        )
        == expected
    )


def test_export_overwrites_only_target_year_even_with_empty_input(spark, tmp_path):
    for year, values in [
        (2022, ["kept"]),
        (2023, ["old"]),
        (2024, ["old"]),
        (2023, ["new"]),
        (2024, []),
    ]:
        export_csv(
            make_df(spark, "text string", zip(values)),
            str(tmp_path),
            year,
            {"text": "A.b #1"},
        )
    actual = [
        [read_csv_rows(path) for path in tmp_path.glob(f"report_year={year}/*.csv")]
        for year in (2022, 2023, 2024)
    ]
    assert actual == [[[["A.b #1"], ["kept"]]], [[["A.b #1"], ["new"]]], [[["A.b #1"]]]]


def test_each_part_file_starts_with_its_worksheet_header(spark, either_way, tmp_path):
    sheets = {
        "Large": (["Id", "Size", "size"], 40),
        None: (["Id", 'Say "hi",\nplease'], 2),
    }
    rows = [
        (2023, title, header, [str(number), None, "a,\nb"][: len(header)])
        for title, (header, count) in sheets.items()
        for number in range(count)
    ]
    schema = (
        "report_year int, worksheet string, header array<string>, cells array<string>"
    )
    export_worksheets(
        make_df(spark, schema, rows), str(tmp_path / "out"), bytes_per_file=150
    )

    files = [
        read_csv_rows(path) for path in tmp_path.glob("out/report_year=2023/*/*/part-*")
    ]
    written_rows = [(lines[0], cells) for lines in files for cells in lines[1:]]
    assert sort_rows(written_rows) == sort_rows(
        (row[2], [cell or "" for cell in row[3]]) for row in rows
    )
    assert len(files) == 5
    reloaded_rows = collect_sorted_tuples(read_worksheets(spark, str(tmp_path / "out")))
    assert reloaded_rows == sort_rows(
        (*row[:3], [cell or "" for cell in row[3]]) for row in rows
    )


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        shared_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_folder_raises_on_cluster_without_shared_folder():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_folder(cluster_session)


def test_scratch_scope_removes_only_its_own_folders(spark):
    before_dir = scratch_folder(spark)
    with scratch_scope():
        scoped_dirs = [
            scratch_folder(spark),
            *run_in_parallel(spark, lambda: scratch_folder(spark)),
        ]
    after_dir = scratch_folder(spark)
    assert [
        folders.exists(spark, path) for path in (before_dir, *scoped_dirs, after_dir)
    ] == [True, False, False, True]


def test_materialized_result_survives_scratch_cleanup_until_released(spark):
    scratch_dirs = []
    result_df = materialize_and_clean_up(
        lambda: scratch_dirs.append(scratch_folder(spark)) or spark.range(3)
    )
    files = result_df.inputFiles()
    assert result_df.count() == 3 and not folders.exists(spark, scratch_dirs[0])
    release(result_df)
    assert not any(folders.exists(spark, file) for file in files)
