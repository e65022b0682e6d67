"""Helpers for computing results on narrow projections of documents and joining them back to the full rows.

The row key is `doc_id` plus a `row_hash` of the values an operator reads. Results therefore match their rows
even when ids are null or duplicated, and the row's other columns never collide with the operator's own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def row_key_columns(extra_cols: Sequence[Column] = ()) -> list[Column]:
    """Return `doc_id` and `row_hash`, a hash of the id, the text and `extra_cols`."""
    # xxhash64 skips nulls, so hash a null indicator alongside each column.
    hash_inputs = [expr for column in extra_cols for expr in (column.isNull(), column)]
    return [doc_id(), xxhash64(doc_id(), text(), *hash_inputs).alias("row_hash")]


def join_on_row_key(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on `doc_id` (null-safe) and `row_hash`."""
    right = right.withColumnsRenamed({"doc_id": "other_id", "row_hash": "other_hash"})
    condition = col("doc_id").eqNullSafe(col("other_id")) & (
        col("row_hash") == col("other_hash")
    )
    return left.join(right, condition, how).drop("other_id", "other_hash")


def pack_rows(docs: DataFrame, extra_cols: Sequence[Column] = ()) -> DataFrame:
    """Select each document's row key and nest all of its columns in a `row` struct."""
    return docs.select(*row_key_columns(extra_cols), struct("*").alias("row"))


def unpack_rows(packed: DataFrame, **result_cols: Column) -> DataFrame:
    """Expand the `row` struct and append `result_cols`, replacing same-named columns in place."""
    row_cols = [
        result_cols.pop(name.lower(), col("row")[name]).alias(name)
        for name in packed.schema["row"].dataType.names
    ]
    return packed.select(
        *row_cols, *(column.alias(name) for name, column in result_cols.items())
    )


def select_distinct_docs(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return one full document per `doc_id` and `row_hash` in `row_keys`, shuffling the texts only once.

    Struct equality is null-safe, so the join can reuse the partitioning from the deduplication.
    `join_on_row_key` would partition by different expressions and shuffle all texts a second time.
    """
    key = struct("doc_id", "row_hash").alias("key")
    deduplicated = pack_rows(docs).select(key, "row").dropDuplicates(["key"])
    return unpack_rows(deduplicated.join(row_keys.select(key), "key", "left_semi"))
