"""Read corpus tables from a directory of `<name>.parquet` files or subdirectories.

- `documents`: `doc_id`, `text`, `lang`, `source` and `n_chars`.
- `labels`: `doc_id` and the 0/1 labels `quality` and `toxic`, for a subset of the documents.
- `embeddings`: `vec_id` and `embedding`, an array of floats or doubles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
