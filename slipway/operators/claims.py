"""Atomic FIFO allocation of items, equivalent to serial transactions under a unique constraint."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

from pyarrow import RecordBatch
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode, lit

from slipway.operators.skew import get_hot_key_threshold, salted_join
from slipway.sinks.scratch import materialize, materialize_with_metric, release


def allocate_in_order(
    requests: DataFrame, allocated_items: DataFrame, claim_count: int | None = None
) -> DataFrame:
    """Return the requests that succeed when processed sequentially.

    `requests` has a unique, sortable `turn` and a non-empty array of distinct `items`;
    `allocated_items` has one row per `item` that is already allocated. A request gets all its items
    if all are available at its turn. Otherwise it gets none and does not block later requests.
    `claim_count` is the total number of items across all requests, if known.

    Each pass grants requests that no earlier pending request can block, then drops all requests for
    a granted item. The first pass resolves any number of duplicates. Only chains of partially
    overlapping requests remain, and those are scanned sequentially within each partition. Once the
    pending claims fit in one task, as in a micro-batch, a single scan resolves them all.
    """
    granted = [requests.filter(lit(False))]
    threshold = get_hot_key_threshold(requests.sparkSession)
    pending, claim_count = _filter_eligible_requests(
        requests, allocated_items, claim_count
    )
    while claim_count and claim_count > threshold:
        selected = (
            _get_unblocked_requests(pending)
            if len(granted) == 1
            else _allocate_by_range(pending, claim_count)
        )
        granted.append(materialize(selected))
        previous_pending = pending
        pending, claim_count = _filter_eligible_requests(
            previous_pending, _explode_claims(granted[-1]), claim_count
        )
        release(previous_pending)
    if claim_count:
        granted.append(
            _allocate_within_partitions(
                pending.withColumn("earliest_rival", col("turn")).coalesce(1)
            )
        )
    return reduce(DataFrame.unionByName, granted)


def _explode_claims(requests: DataFrame) -> DataFrame:
    return requests.select("turn", explode("items").alias("item"))


def _get_earliest_claims(pending: DataFrame) -> DataFrame:
    return (
        _explode_claims(pending).groupBy("item").agg(F.min("turn").alias("first_turn"))
    )


def _filter_eligible_requests(
    requests: DataFrame, allocated_items: DataFrame, claim_count: int | None
) -> tuple[DataFrame, int | None]:
    """Return the requests whose items are all available, and their total item count."""
    conflicts = salted_join(
        _explode_claims(requests),
        allocated_items.select("item"),
        ["item"],
        "left_semi",
        row_count=claim_count,
    )
    eligible = requests.join(conflicts.select("turn"), "turn", "left_anti")
    return materialize_with_metric(eligible, F.sum(array_size("items")))


def _get_unblocked_requests(pending: DataFrame) -> DataFrame:
    earliest_claim_counts = (
        _get_earliest_claims(pending).groupBy(col("first_turn").alias("turn")).count()
    )
    return (
        pending.join(earliest_claim_counts, "turn")
        .filter(col("count") == array_size("items"))
        .drop("count")
    )


def _allocate_by_range(pending: DataFrame, claim_count: int) -> DataFrame:
    """Allocate within range partitions of `turn`. The first is always fully resolved, regardless of chain length."""
    earliest_conflicts = (
        salted_join(
            _explode_claims(pending),
            _get_earliest_claims(pending),
            ["item"],
            "inner",
            row_count=claim_count,
        )
        .groupBy("turn")
        .agg(F.min("first_turn").alias("earliest_rival"))
    )
    return _allocate_within_partitions(
        pending.join(earliest_conflicts, "turn").repartitionByRange("turn")
    )


def _allocate_within_partitions(pending: DataFrame) -> DataFrame:
    """Allocate in order per partition, deferring requests that depend on an `earliest_rival` in another."""

    def allocate_partition(batches: Iterable[RecordBatch]) -> Iterator[RecordBatch]:
        seen_turns = set()
        allocated_items = set()
        unresolved_items = set()
        for batch in batches:
            granted_mask = []
            for request in batch.select(
                ["name", "earliest_rival", "items"]
            ).to_pylist():
                seen_turns.add(request["name"])
                items = request["items"]
                is_available = allocated_items.isdisjoint(items)
                is_resolved = request[
                    "earliest_rival"
                ] in seen_turns and unresolved_items.isdisjoint(items)
                if is_available:
                    (allocated_items if is_resolved else unresolved_items).update(items)
                granted_mask.append(is_available and is_resolved)
            yield batch.filter(granted_mask)

    id_columns = {
        "name": col("turn").cast("string"),
        "earliest_rival": col("earliest_rival").cast("string"),
    }
    sorted_requests = pending.withColumns(id_columns).sortWithinPartitions("turn")
    return sorted_requests.mapInArrow(allocate_partition, sorted_requests.schema).drop(
        *id_columns
    )
