"""Moving between Arrow batches and flat numpy arrays inside a task.

Lists of varying length are kept as one array of values and their `bounds`: list `i` is
`values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

BATCH_BYTES = 2 << 20


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, and their bounds. Null counts as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(filled):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per list, holding the raw bytes of its elements."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One Arrow list per list."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def to_matrix(lists: pa.Array) -> np.ndarray:
    """A column of equally long lists, one per row."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive lists with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each value, the number of its list."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start up to `start + length`, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def reduce_lists(
    function: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Each list's sum, maximum or the like; 0 for an empty list."""
    filled = bounds[1:] > bounds[:-1]
    reduced = function.reduceat(values, bounds[:-1][filled])
    result = np.zeros(len(filled), reduced.dtype)
    result[filled] = reduced
    return result


def get_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """A stable `argsort` of unsigned 64-bit values, several times as fast if their high bits tell them apart."""
    bits = len(hashes).bit_length()
    tagged = np.sort(hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64))
    order = (tagged & (1 << bits) - 1).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def value_counts_per_list(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each list's distinct values in order, how often each occurs in it, and their bounds."""
    ordered = values.copy()
    for start, end in pairwise(bounds.tolist()):
        ordered[start:end].sort()
    is_edge = np.ones(len(ordered) + 1, bool)
    is_edge[1:-1] = ordered[1:] != ordered[:-1]
    is_edge[bounds] = True
    edges = np.flatnonzero(is_edge)
    return ordered[edges[:-1]], np.diff(edges), np.searchsorted(edges, bounds)


def iter_chunk_ranges(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive lists into spans of about `size` values; a longer list ends its span."""
    return pairwise(get_run_offsets(bounds[:-1] // size).tolist())


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in batches with about `size` bytes of `text`, which bounds a task's working memory."""
    for batch in batches:
        _, bounds = get_text_buffers(batch["text"])
        for first, end in iter_chunk_ranges(bounds, size):
            yield batch.slice(first, end - first)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """One batch per value of a sorted key. For many small groups this is cheaper than `applyInArrow`."""
    parts, current = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(get_run_offsets(keys).tolist()):
            if parts and keys[start] != current:
                yield _concat_batches(parts)
                parts = []
            current = keys[start]
            parts.append(batch.slice(start, end - start))
    if parts:
        yield _concat_batches(parts)


def _concat_batches(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return parts[0] if len(parts) == 1 else pa.concat_batches(parts)
