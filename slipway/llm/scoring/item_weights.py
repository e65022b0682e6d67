"""Count corpus items, such as words or byte n-grams, and sum item weights per document.

The weight table can be arbitrarily large. A bounded number of its most frequent items (the head) are
broadcast, which resolves nearly all occurrences map-side. Only the remaining items (the tail) are joined
with the table, and those keys are too rare to cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
)

from slipway.llm.support import rows
from slipway.llm.support.arrays import (
    rebatch_by_bytes,
    to_list_array,
    reduce_lists,
    get_run_offsets,
    value_counts_per_list,
)
from slipway.sinks.scratch import materialize, release

# Maps a batch of texts to a flat array of int64 items and per-text offsets.
Itemizer = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

HEAD_ITEMS = 1_500_000
_MAX_BUFFERED_ITEMS = 2_000_000
_BATCH_TEXT_BYTES = 1 << 20


def count_items(docs: DataFrame, itemize: Itemizer) -> DataFrame:
    """Return the `count` of each distinct `item`. Tasks pre-aggregate counts in a bounded buffer."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, unmerged_size = [], 0
        for batch in rebatch_by_bytes(batches, _BATCH_TEXT_BYTES):
            items = np.sort(itemize(batch["text"])[0])
            run_offsets = get_run_offsets(items)
            buffer.append((items[run_offsets[:-1]], np.diff(run_offsets)))
            unmerged_size += len(run_offsets)
            if unmerged_size >= _MAX_BUFFERED_ITEMS // 2:
                buffer, unmerged_size = [_merge_counts(buffer)], 0
                if len(buffer[0][0]) >= _MAX_BUFFERED_ITEMS:
                    yield pa.record_batch(list(buffer.pop()), ["item", "count"])
        if buffer:
            yield pa.record_batch(list(_merge_counts(buffer)), ["item", "count"])

    partial_counts = docs.select(rows.text()).mapInArrow(
        count_partition, "item long, count long"
    )
    return partial_counts.groupBy("item").agg(F.sum("count").alias("count"))


def sum_weights(
    docs: DataFrame,
    itemize: Itemizer,
    weight_table: DataFrame,
    estimate_unknown_weights: Callable[[DataFrame], DataFrame],
    head_items: int = HEAD_ITEMS,
) -> DataFrame:
    """Return each row's key, `n_items`, `n_known` (items found in the table) and `total` weight.

    `weight_table` must be materialized and have `item`, `count` and `weight` columns.
    `estimate_unknown_weights` receives the distinct items missing from it and adds a `weight` column.
    `head_items` limits the number of broadcast items and does not affect the result.
    """
    head_sums = _sum_head_weights(docs, itemize, weight_table, head_items)
    tail = head_sums.select("row_no", inline(arrays_zip("item", "times")))
    joined = materialize(
        tail.join(weight_table.select("item", "weight"), "item", "left")
    )
    known = joined.where(col("weight").isNotNull())
    unknown = joined.where(col("weight").isNull())
    estimates = materialize(estimate_unknown_weights(unknown.select("item").distinct()))
    tail_sums = (
        known.withColumn("known", col("times"))
        .unionByName(
            unknown.drop("weight").join(estimates, "item").withColumn("known", lit(0))
        )
        .groupBy("row_no")
        .agg(
            F.sum("known").alias("tail_known"),
            F.sum(col("times") * col("weight")).alias("tail_total"),
        )
    )
    sums = materialize(
        head_sums.join(tail_sums, "row_no", "left").select(
            "doc_id",
            "row_hash",
            "n_items",
            (col("head_known") + coalesce("tail_known", lit(0))).alias("n_known"),
            (col("head_total") + coalesce("tail_total", lit(0.0))).alias("total"),
        )
    )
    release(head_sums, joined, estimates)
    return sums


def _sum_head_weights(
    docs: DataFrame, itemize: Itemizer, weight_table: DataFrame, head_items: int
) -> DataFrame:
    """Sum the head weights per row, and return the tail items and their counts as `item` and `times`."""
    head_broadcast = docs.sparkSession.sparkContext.broadcast(
        _collect_head_weights(weight_table, head_items)
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = head_broadcast.value
        for batch in rebatch_by_bytes(batches, _BATCH_TEXT_BYTES):
            items, offsets = itemize(batch["text"])
            head_indices = index.get_indexer(items)
            misses = np.flatnonzero(head_indices < 0)
            miss_offsets = np.searchsorted(misses, offsets)
            tail_items, tail_counts, tail_offsets = value_counts_per_list(
                items[misses], miss_offsets
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_hash": batch["row_hash"],
                    "n_items": np.diff(offsets),
                    "head_known": np.diff(offsets - miss_offsets),
                    "head_total": reduce_lists(np.add, weights[head_indices], offsets),
                    "item": to_list_array(tail_items, tail_offsets),
                    "times": to_list_array(tail_counts, tail_offsets),
                }
            )

    schema = (
        "doc_id long, row_hash long, n_items long, head_known long, head_total double, "
        "item array<long>, times array<long>"
    )
    partial_sums = docs.select(*rows.row_key_columns(), rows.text()).mapInArrow(
        sum_partition, schema
    )
    head_sums = materialize(
        partial_sums.withColumn("row_no", monotonically_increasing_id())
    )
    head_broadcast.destroy()
    return head_sums


def _collect_head_weights(
    weight_table: DataFrame, max_items: int
) -> tuple[pd.Index, np.ndarray]:
    """Collect up to `max_items` of the most frequent items and their weights, plus a trailing 0 for misses.

    Items seen only once are excluded because they are cheaper to join than to broadcast.
    """
    frequency_bucket = floor(8 * log2("count"))
    weight_table = weight_table.where(col("count") > 1)
    head_buckets, capacity = [], max_items
    for bucket, item_count in sorted(
        weight_table.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if (capacity := capacity - item_count) >= 0:
            head_buckets.append(bucket)
    head = (
        weight_table.where(frequency_bucket.isin(head_buckets))
        .select("item", "weight")
        .toArrow()
    )
    return pd.Index(head["item"].to_numpy()), np.append(head["weight"].to_numpy(), 0.0)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    items, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(items, kind="stable")
    run_offsets = get_run_offsets(items[order])
    return items[order[run_offsets[:-1]]], reduce_lists(
        np.add, counts[order], run_offsets
    )
