"""Readers for input tables stored in a folder as `<name>.parquet` files or subfolders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slipway.sinks import folders
from slipway.sources.schemas import BALANCE_TXNS, TABLES, record

# Maps `balance_txns` columns to the card provider's field names, where they differ.
_STATEMENT_FIELD_MAP = {"txn_type": "type", "source_id": "source"}
_JSON_TABLES = ("order_hooks", "api_pages")
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.schema(TABLES[name]).parquet(path).select(*TABLES[name].names)
    return _repartition_for_parsing(df, path, name)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    stream = reader.parquet(f"{folders.escape_glob(folder)}/{{{name}.parquet}}")
    return _repartition_for_parsing(stream, f"{folder}/{name}.parquet", name)


def read_statement(spark: SparkSession, path: str) -> DataFrame:
    """Read the card provider's JSON Lines transaction export into the `balance_txns` schema.

    A malformed line fails the job, because an incomplete statement would produce incorrect balances.
    """
    export_schema = record(
        **{_STATEMENT_FIELD_MAP.get(f.name, f.name): f.dataType for f in BALANCE_TXNS}
    )
    return spark.read.json(path, schema=export_schema, mode="FAILFAST").toDF(
        *BALANCE_TXNS.names
    )


def _repartition_for_parsing(df: DataFrame, path: str, name: str) -> DataFrame:
    """Repartition JSON bodies if the scan is too small to use all cores: parsing costs far more than the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        name in _JSON_TABLES
        and folders.size(df.sparkSession, path) < parallelism * _MIN_SPLIT_BYTES
    ):
        return df.repartition(parallelism)
    return df
