"""Remove boilerplate lines shared by many documents, such as menus and notices, using only built-in functions.

Texts are split on line feeds. Each line is normalised into a key by trimming ASCII whitespace and
lowercasing A-Z. Keys are identified by a 128-bit hash.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from slipway.llm.dedup.sorted_runs import SortedRuns
from slipway.llm.support import rows
from slipway.llm.support.words import WHITESPACE
from slipway.sinks.scratch import materialize, scratch_folder

_KEY_COLUMNS = ["hash_high", "hash_low"]


class LineIndex:
    """An incremental index of each line key's document frequency and largest document ID across batches.

    Lines whose key has at least `min_chars` code points and occurs in at least `min_docs` documents are
    removed from every document except the one with that largest ID.

    Null or empty text counts as one empty line, and text with no removed lines is unchanged. Rows that share
    an ID count as one document and must arrive in the same batch. Rows with a null ID aren't counted, but
    their common lines are still removed. All rows and columns are preserved; `n_lines` and `n_dropped`
    overwrite columns of the same name. Text and line lengths are unlimited, and empty input returns no rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_docs: int = 3,
        min_chars: int = 20,
        *,
        fanout: int = 3,
        buckets: int | None = None,
    ) -> None:
        self.store = SortedRuns(
            spark, path, _KEY_COLUMNS, ["n_docs", "keeper"], fanout, buckets
        )
        self.min_docs = min_docs
        self.min_chars = min_chars

    def add(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Index the documents as batch `batch_id` and return them with common lines removed.

        Batch IDs start at 0, as in Structured Streaming. A replayed batch isn't counted again.
        """
        lines = materialize(self._long_lines(docs))
        self._count(lines, batch_id)
        return self._strip(docs, lines)

    def add_corpus(self, docs: DataFrame, batches: int) -> DataFrame:
        """Like `add` for the first `batches` batches, but index all of them before removing any lines."""
        lines = materialize(self._long_lines(docs))
        for batch_id in range(batches):
            self._count(
                lines.filter(pmod(xxhash64("doc_id"), batches) == batch_id), batch_id
            )
        return self._strip(docs, lines)

    def _long_lines(self, docs: DataFrame) -> DataFrame:
        """Return the position and key hash of every line whose key has at least `min_chars` code points."""
        texts = docs.select(*rows.row_key_columns(), rows.text())
        lines = texts.select(
            "*", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        trimmed = lines.withColumn("line", btrim("line", lit(WHITESPACE)))
        keys = trimmed.filter(length("line") >= self.min_chars).withColumn(
            "key", _ascii_lower(col("line"))
        )
        hashes = [
            xxhash64(lit(seed), "key").alias(name)
            for seed, name in enumerate(_KEY_COLUMNS)
        ]
        return keys.select("doc_id", "row_hash", "line_no", *hashes)

    def _count(self, lines: DataFrame, batch_id: int) -> None:
        """Append a sorted run with the batch's new keys and updated totals for its existing keys."""
        if batch_id < (expected_id := self.store.next_batch()):
            return
        if batch_id > expected_id:
            raise ValueError(
                f"Batch {batch_id} can't be added before batch {expected_id}."
            )
        batch_counts = self.store.aligned(
            lines.groupBy(*_KEY_COLUMNS).agg(
                count_distinct("doc_id").alias("n_docs"),
                F.max("doc_id").alias("keeper"),
            )
        )
        new_keys, updates = batch_counts, []
        for run in self.store.runs():
            existing = (
                self.store.read(run)
                .toDF(*_KEY_COLUMNS, "earlier_docs", "earlier_keeper")
                .hint("merge")
            )
            new_keys = new_keys.join(existing, _KEY_COLUMNS, "left_anti")
            updates.append(
                batch_counts.join(existing, _KEY_COLUMNS).select(
                    *_KEY_COLUMNS,
                    col("n_docs") + col("earlier_docs"),
                    greatest("keeper", "earlier_keeper"),
                )
            )
        self.store.append(reduce(DataFrame.union, updates, new_keys))

    def _strip(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        key_counts = reduce(DataFrame.union, map(self.store.read, self.store.runs()))
        common_keys = key_counts.filter(col("n_docs") >= self.min_docs)
        # Materialize this side so that Spark can split join partitions skewed by very common lines.
        keep_ids = materialize(
            common_keys.groupBy(*_KEY_COLUMNS).agg(F.max("keeper").alias("keeper"))
        )
        dropped_lines = (
            lines.join(keep_ids, _KEY_COLUMNS)
            .filter(~col("doc_id").eqNullSafe(col("keeper")))
            .groupBy("doc_id", "row_hash")
            .agg(collect_set("line_no").alias("dropped"))
        )
        joined = rows.join_on_row_key(
            rows.pack_rows(docs), dropped_lines, "left"
        ).withColumn("text", col("row.text"))
        kept_indices = array_except(sequence(lit(0), size("lines") - 1), "dropped")
        cleaned_text = array_join(
            transform(kept_indices, lambda index: col("lines")[index]), "\n"
        )
        return rows.unpack_rows(
            joined.withColumn("lines", split(rows.text(), "\n")),
            text=when(col("dropped").isNull(), col("text")).otherwise(cleaned_text),
            n_lines=size("lines").cast("long"),
            n_dropped=coalesce(array_size("dropped"), lit(0)).cast("long"),
        )


def drop_common_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4
) -> DataFrame:
    """Remove common lines from a corpus as described in `LineIndex`, adding `n_lines` and `n_dropped`.

    The corpus is loaded into a new index in `batches` batches. The batch count doesn't affect the result.
    """
    spark = docs.sparkSession
    return LineIndex(spark, scratch_folder(spark), min_docs, min_chars).add_corpus(
        docs, batches
    )


def _ascii_lower(line: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster but also changes non-ASCII letters, so it handles only ASCII lines."""
    translated = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(line) == length(line), lower(line)).otherwise(translated)
