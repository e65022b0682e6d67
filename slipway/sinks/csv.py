"""CSV exports for spreadsheets. All values are quoted, and nulls are written as empty strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from slipway.functions.text import folder_name
from slipway.operators.skew import salted_join
from slipway.operators.unnest import with_column_evaluated_once
from slipway.sinks import folders
from slipway.sinks.partitions import create_empty_df, replace_partition
from slipway.sinks.scratch import materialize, materialize_with_metric, release
from slipway.sources.schemas import INT, TEXT, record

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
ROWS_PER_FILE = 500_000
BYTES_PER_WORKSHEET_FILE = 16 << 20
_TITLES = "_titles"


def export_csv(
    rows: DataFrame, path: str, year: int, headings: Mapping[str, str] | None = None
) -> None:
    """`export_partition` to `<path>/report_year=<year>`."""
    export_partition(rows, path, "report_year", year, headings)


def export_partition(
    rows: DataFrame,
    path: str,
    column: str,
    value: int | str,
    headings: Mapping[str, str] | None = None,
) -> None:
    """Overwrite `<path>/<column>=<value>` with CSV files, each with a header. Empty input writes only the header.

    `headings` optionally maps column names to header labels.
    """
    string_df = rows.select(
        *(col(name).cast("string") for name in rows.columns)
    ).fillna("")
    write_options = {
        "format": "csv",
        "quoteAll": True,
        "emptyValue": "",
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    renamed_df = string_df.withColumnsRenamed(dict(headings or {}))
    replace_partition(renamed_df, path, column, value, **write_options, **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read exported files as non-null string columns. Fails if a header does not match `columns`."""
    schema = record(**dict.fromkeys(columns, TEXT))
    if not folders.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.csv(
        path, schema, multiLine=True, enforceSchema=False, **_CSV_OPTIONS
    ).fillna("")


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read exported files into `headings` and `cells` string arrays. Fails if headers differ between files."""
    rows = spark.read.csv(path, multiLine=True, enforceSchema=False, **_CSV_OPTIONS)
    cells_df = rows.toDF(*(f"cell{i}" for i in range(len(rows.columns)))).fillna("")
    return cells_df.select(
        lit(rows.columns).alias("headings"), array(*cells_df.columns).alias("cells")
    )


def export_worksheets(
    rows: DataFrame, path: str, bytes_per_file: int = BYTES_PER_WORKSHEET_FILE
) -> None:
    """Write worksheets with different schemas in one pass, creating a folder per `report_year` and `worksheet`.

    Each row contains its `cells` and its worksheet's `header`. Large worksheets are split into parts of
    about `bytes_per_file`, which are written in parallel and each start with the header. Not every
    worksheet title is a valid folder name, so the original titles are stored in `_titles`.
    """
    sheet_key = ["report_year", "sheet", "header"]
    lines_df, row_count = materialize_with_metric(
        rows.select(
            "report_year",
            "worksheet",
            folder_name(col("worksheet")).alias("sheet"),
            _format_csv_line(col("header")).alias("header"),
            _format_csv_line(col("cells")).alias("line"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    num_parts = ceil(F.sum(octet_length("line")) / bytes_per_file).alias("parts")
    sheets_df = materialize(lines_df.groupBy(*sheet_key, "worksheet").agg(num_parts))
    part_id = concat_ws(
        "-", F.hex(xxhash64("header")), pmod(xxhash64("row_no"), "parts")
    )
    header = when(col("line_no") == 1, col("header"))
    partition_cols = ["report_year", "sheet", "part"]
    (
        salted_join(
            lines_df,
            sheets_df.drop("worksheet"),
            sheet_key,
            nulls_match=True,
            row_count=row_count,
        )
        .withColumn("part", part_id)
        .withColumn(
            "line_no",
            row_number().over(Window.partitionBy(*partition_cols).orderBy("line")),
        )
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, concat_ws("\n", header, "line").alias("value"))
        .write.partitionBy(*partition_cols)
        .text(path)
    )
    sheets_df.select("sheet", "worksheet").distinct().write.parquet(
        f"{path}/{_TITLES}/rows"
    )
    release(lines_df, sheets_df)


def read_worksheets(spark: SparkSession, path: str) -> DataFrame:
    """Read exported worksheets, returning each row's year, `worksheet`, file `headings` and `cells`."""
    titles_df = spark.read.schema(record(sheet=TEXT, worksheet=TEXT)).parquet(
        f"{path}/{_TITLES}/rows"
    )
    reader = spark.read.schema(
        record(value=TEXT, report_year=INT, sheet=TEXT, part=TEXT)
    )
    if titles_df.isEmpty():
        files_df = create_empty_df(
            spark, record(value=TEXT, report_year=INT, sheet=TEXT)
        )
    else:
        files_df = reader.text(path, wholetext=True)
    lines = regexp_extract_all("value", lit('((?:"[^"]*+"|,)++)\n'))
    rows = (
        with_column_evaluated_once(files_df, "lines", lines)
        .select(
            "report_year",
            "sheet",
            "lines",
            _parse_csv_line(col("lines")[0]).alias("headings"),
        )
        .withColumn("line", explode(F.slice("lines", 2, size("lines"))))
        .select(
            "report_year",
            "sheet",
            "headings",
            _parse_csv_line(col("line")).alias("cells"),
        )
    )
    # The titles are scanned directly from files, so AQE can split this join when a very large worksheet skews it.
    return rows.join(titles_df, "sheet").select(
        "report_year", "worksheet", "headings", "cells"
    )


def _format_csv_line(cells: Column) -> Column:
    escaped = transform(cells, lambda cell: replace(cell, lit('"'), lit('""')))
    return concat(lit('"'), array_join(escaped, '","', null_replacement=""), lit('"'))


def _parse_csv_line(line: Column) -> Column:
    escaped = regexp_extract_all(line, lit('"((?:[^"]++|"")*+)"'))
    return transform(escaped, lambda cell: replace(cell, lit('""'), lit('"')))
