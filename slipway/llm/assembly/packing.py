"""Bin packing of document pieces into as few training sequences as possible, without further splitting."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from slipway.llm.assembly.bins import best_fit_decreasing, bin_count_lower_bound
from slipway.llm.support.arrays import rebatch_by_key
from slipway.llm.support.rows import unpack_rows
from slipway.sinks.scratch import materialize_with_metric

_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, is_open boolean, "
    "partition long, lower_bound long, saved long"
)


@dataclass(frozen=True)
class PackingResult:
    """The result of `pack`.

    Attributes:
        pieces: The input rows with `sequence_id` and `offset`. Pieces in a sequence are contiguous from offset 0.
        certificates: `n_sequences` and its `lower_bound` per `exchange` (0 is the initial pass) and `partition`.
            When the two are equal, the partition is packed optimally.
    """

    pieces: DataFrame
    certificates: DataFrame


def pack(
    pieces: DataFrame, capacity: int, partition_size: int = 50_000
) -> PackingResult:
    """Pack rows into sequences whose total `length` is at most `capacity`.

    A full-length piece forms its own sequence and skips the shuffle. The rest are hashed into partitions
    of about `partition_size` rows to avoid skew by source or length. Each partition is packed with
    best-fit decreasing and is final if it meets its lower bound. Otherwise it keeps its full sequences
    and the remainder are repartitioned for another pass. A repacking is accepted only if it reduces the
    partition's sequence count, and iteration stops when no partition improves.

    Every row is placed exactly once, including duplicates, and pieces of equal length are interchangeable.
    A null length is treated as 0; a negative length or one above `capacity` raises `ValueError`. Empty input
    produces no sequences. The two output columns overwrite input columns of the same name.
    """
    length = coalesce(col("length").cast("long"), lit(0))
    items, (num_pending, num_invalid) = materialize_with_metric(
        pieces.select(
            struct("*").alias("row"),
            length.alias("length"),
            monotonically_increasing_id().alias("item"),
        ),
        array(count_if(length < capacity), count_if(~length.between(0, capacity))),
    )
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces have a length outside 0 to {capacity}.")
    singletons = items.withColumns(
        {"sequence_id": col("item"), "offset": lit(0).cast("long")}
    )
    is_short = col("length") < capacity

    passes, pending = [], singletons.filter(is_short)
    for pass_index in count():
        repacked, (num_pending, max_saved) = materialize_with_metric(
            _repack(
                pending,
                capacity,
                max(math.ceil(num_pending / partition_size), 1),
                pass_index,
            ),
            array(count_if("is_open"), F.max("saved")),
        )
        passes.append(repacked.withColumn("exchange", lit(pass_index)))
        pending = repacked.filter("is_open")
        if not (num_pending and max_saved):
            break

    history = reduce(DataFrame.unionByName, passes)
    placements = history.filter(~col("is_open") | (col("exchange") == len(passes) - 1))
    packed = items.filter(is_short).join(
        placements.select("item", "sequence_id", "offset"), "item"
    )
    return PackingResult(
        pieces=unpack_rows(
            packed.unionByName(singletons.filter(~is_short)),
            sequence_id=col("sequence_id"),
            offset=col("offset"),
        ),
        certificates=history.groupBy("exchange", "partition").agg(
            count_if(col("item") == col("sequence_id")).alias("n_sequences"),
            F.max("lower_bound").alias("lower_bound"),
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its token `ids` and its pieces' `doc_ids` and `lengths` in order."""
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _repack(
    placements: DataFrame, capacity: int, num_partitions: int, seed: int
) -> DataFrame:
    """Hash-partition by sequence and repack each partition. Shuffles piece lengths but no token data."""

    def repack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition in rebatch_by_key(batches, "partition"):
            yield _repack_partition(partition, capacity)

    return (
        placements.select("item", "length", "sequence_id", "offset")
        .withColumn(
            "partition", pmod(xxhash64(lit(seed), "sequence_id"), num_partitions)
        )
        .repartition("partition")
        .sortWithinPartitions("partition", "item")
        .mapInArrow(repack_batches, _PLACEMENT_SCHEMA)
    )


def _repack_partition(partition: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    """Repack one partition, keeping the new packing only if it uses fewer sequences.

    A sequence takes the item id of its first piece, so ids are unique without coordination between tasks.
    """
    items, lengths, sequence_ids, offsets, partition_ids = (
        column.to_numpy() for column in partition.columns
    )
    first_item_indices, new_offsets = best_fit_decreasing(lengths, capacity)
    num_saved = max(
        len(np.unique(sequence_ids)) - len(np.unique(first_item_indices)), 0
    )
    if num_saved:
        sequence_ids = items[first_item_indices]
        offsets = new_offsets
    _, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    loads = np.bincount(sequence_indices, lengths)
    lower_bound = max(
        bin_count_lower_bound(*np.unique(lengths, return_counts=True), capacity), 1
    )
    return pa.record_batch(
        {
            "item": items,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "is_open": (loads[sequence_indices] < capacity)
            & (len(loads) > lower_bound),
            "partition": partition_ids,
            "lower_bound": np.full(len(items), lower_bound),
            "saved": np.full(len(items), num_saved),
        }
    )
