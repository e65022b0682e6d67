"""Shuffle tiny records in packed binary blocks, since per-row overhead would far exceed their size.

Each task fills a buffer and splits it into a fixed number of blocks, so the row count stays proportional to
the data size at any scale. If there are more receiving tasks than this fan-out, the blocks pass through
intermediate shuffle stages, each of which splits its input again by the same fan-out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from slipway.llm.support.arrays import (
    to_binary_array,
    get_run_offsets,
    stable_argsort,
    get_text_buffers,
    rebatch_by_key,
)
from slipway.llm.support.words import mix64

Batches = Iterator[pa.RecordBatch]

_BUFFER_BYTES = 8 << 20
_PACKED_SCHEMA = "route long, records binary"


@dataclass(frozen=True)
class PackedShuffle:
    """Hash-partitions NumPy records into `tasks` partitions by the 64-bit field `key`."""

    record: np.dtype
    key: str
    tasks: int
    fan_out: int = 256

    def send(
        self, df: DataFrame, to_records: Callable[[Batches], Iterable[np.ndarray]]
    ) -> DataFrame:
        """Pack and shuffle the records that `to_records` builds from `df`. Unpack the result with `receive`."""
        span = 1
        while span * self.fan_out < self._boxes:
            span *= self.fan_out
        packed = df.mapInArrow(partial(self._pack, to_records, span), _PACKED_SCHEMA)
        while span > 1:
            shuffled = packed.repartition(
                self.tasks, "route", pmod(xxhash64("records"), span)
            )
            span //= self.fan_out
            packed = shuffled.sortWithinPartitions("route").mapInArrow(
                partial(self._pack, self.receive, span), _PACKED_SCHEMA
            )
        return packed.repartitionById(
            self.tasks, col("route").cast("int")
        ).sortWithinPartitions("route")

    def receive(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield one unordered array per hash bucket, containing all records for that bucket's keys."""
        for bucket in rebatch_by_key(batches, "route"):
            yield get_text_buffers(bucket["records"])[0].view(self.record)

    def receive_by_key(self, batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
        """Yield `(key, records)` pairs. Intended for keys with many records each."""
        for records in self.receive(batches):
            for key in np.unique(records[self.key]).tolist():
                yield key, records.compress(records[self.key] == key)

    @property
    def _boxes(self) -> int:
        return max(self.tasks, self.fan_out)

    def _pack(
        self,
        to_records: Callable[[Batches], Iterable[np.ndarray]],
        span: int,
        batches: Batches,
    ) -> Batches:
        """Pack records into one row per buffer and `route`. A route covers `span` adjacent hash buckets."""
        for records in self._buffers(to_records(batches)):
            key_hashes = mix64(records[self.key].astype(np.uint64)) >> 32
            routes = (key_hashes * self._boxes >> 32) // span
            order = stable_argsort(routes << 32)
            offsets = get_run_offsets(routes[order])
            blocks = to_binary_array(
                records.take(order).view(np.uint8), offsets * records.itemsize
            )
            yield pa.record_batch(
                {
                    "route": routes[order[offsets[:-1]]].astype(np.int64),
                    "records": blocks,
                }
            )

    def _buffers(self, chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        buffer = bytearray()
        for records in chunks:
            buffer += records.view(np.uint8).data
            if len(buffer) >= _BUFFER_BYTES:
                yield np.frombuffer(buffer, self.record)
                buffer = bytearray()
        if buffer:
            yield np.frombuffer(buffer, self.record)
