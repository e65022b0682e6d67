"""Test bin packing against exhaustive search, and the round trip from documents to packed sequences and back."""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slipway.llm import queries
from slipway.llm.assembly.bins import best_fit_decreasing, bin_count_lower_bound
from slipway.llm.assembly.packing import pack, assemble_sequences
from slipway.llm.assembly.tokens import tokenize_and_split
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    read_sample_table,
    token_ids,
)
from tests.support import make_df, sort_rows, collect_records, collect_sorted_tuples


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    loads: list[int] = []
    for size in sorted(sizes, reverse=True):
        if feasible_loads := [load for load in loads if load + size <= capacity]:
            loads[loads.index(max(feasible_loads))] += size
        else:
            loads.append(size)
    return loads


def optimal_bin_count(
    sizes: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not sizes:
        return len(loads)
    placements = [
        (*loads[:i], load + sizes[0], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        optimal_bin_count(sizes[1:], capacity, placement)
        for placement in placements
        if max(placement) <= capacity
    )


def expected_pieces(
    text: str | None, capacity: int
) -> list[tuple[int, int, int, bytes]]:
    ids = np.array([*token_ids(text), 2], "<u4")
    ends = range(len(ids), 0, -capacity)[::-1]
    spans = [(max(end - capacity, 0), end) for end in ends]
    return [
        (piece, start, end - start, ids[start:end].tobytes())
        for piece, (start, end) in enumerate(spans)
    ]


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_tuples(packed_df.fillna(0), "sequence_id", "offset", "length")
    ):
        assert offset == loads[sequence_id] and offset + length <= capacity
        loads[sequence_id] += length
    return len(loads)


@given(
    st.integers(1, 30).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), max_size=8))
    )
)
@settings(max_examples=300, deadline=None, database=None)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity, sizes = case
    bin_ids, _ = best_fit_decreasing(np.array(sizes, int), capacity)
    loads = np.bincount(bin_ids, sizes)
    assert sorted(loads[loads > 0]) == sorted(reference_best_fit(sizes, capacity))
    lower_bound = bin_count_lower_bound(
        *np.unique(np.array(sizes, int), return_counts=True), capacity
    )
    assert (
        math.ceil(sum(sizes) / capacity)
        <= lower_bound
        <= optimal_bin_count(sizes, capacity)
        <= len(set(bin_ids))
    )


@pytest.mark.parametrize(
    ("sizes", "counts", "bins"),
    [([51], [10], 10), ([34], [10], 5), ([70, 35], [4, 4], 6)],
)
def test_lower_bound_accounts_for_unusable_capacity(sizes, counts, bins):
    assert bin_count_lower_bound(np.array(sizes), np.array(counts), 100) == bins


def test_exchanges_reduce_sequence_count_for_small_partitions(spark):
    rng = random.Random(3)
    lengths = [rng.randint(20, 80) for _ in range(1_500)]
    pieces_df = make_df(spark, "length int", zip(lengths))
    packing = pack(pieces_df, 100, partition_size=60)
    assert collect_sorted_tuples(packing.pieces, "length") == sort_rows(zip(lengths))

    certificates = collect_records(packing.certificates.filter("exchange = 0"))
    assert validate_and_count_sequences(packing.pieces, 100) < sum(
        row["n_sequences"] for row in certificates
    )
    assert min(row["n_sequences"] - row["lower_bound"] for row in certificates) == 0


def test_single_partition_certificate_reports_sequence_count(spark):
    packing = pack(make_df(spark, "length int", zip([60, 60, 60, 30, 30])), 100)
    assert collect_sorted_tuples(
        packing.certificates, "n_sequences", "lower_bound"
    ) == [(validate_and_count_sequences(packing.pieces, 100), 3)]


def test_edge_case_documents_round_trip_through_sequences(spark):
    packed_df = pack(
        tokenize_and_split(documents(spark, make_edge_case_documents()), 64, 2), 64
    ).pieces
    expected = [
        (doc_id, *piece)
        for doc_id, text, _ in make_edge_case_documents()
        for piece in expected_pieces(text, 64)
    ]
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == sort_rows(expected)

    sequences = collect_records(assemble_sequences(packed_df))
    unpacked = []
    for sequence in sequences:
        parts = np.split(
            np.frombuffer(sequence["ids"], "<u4"), np.cumsum(sequence["lengths"])[:-1]
        )
        unpacked += zip(
            sequence["doc_ids"], (part.tobytes() for part in parts), strict=True
        )
    assert len(sequences) == validate_and_count_sequences(packed_df, 64)
    assert sort_rows(unpacked) == sort_rows((piece[0], piece[-1]) for piece in expected)


def test_handles_null_lengths_column_name_collisions_and_empty_input(spark):
    schema = "length int, item string, offset string"
    packed_df = pack(
        make_df(
            spark,
            schema,
            [(None, "a", "x"), (0, None, "x"), (5, "a", "x"), (5, "a", "x")],
        ),
        10,
    ).pieces
    assert packed_df.columns == ["length", "item", "offset", "sequence_id"]
    assert validate_and_count_sequences(packed_df, 10) == 1 and packed_df.count() == 4
    assert (
        collect_sorted_tuples(
            pack(tokenize_and_split(documents(spark, []), 8, 2), 8).pieces
        )
        == []
    )
    with pytest.raises(ValueError, match="outside"):
        pack(make_df(spark, schema, [(11, None, None)]), 10)


def test_sequence_packing_query_is_no_worse_than_single_node_best_fit(spark, small_dir):
    packed_df = queries.sequence_packing(spark, small_dir)
    expected = [
        (doc_id, *piece[:3], zlib.crc32(piece[3]))
        for doc_id, text in read_sample_table(small_dir, "documents", "doc_id", "text")
        for piece in expected_pieces(text, 1024)
    ]
    assert collect_sorted_tuples(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sort_rows(expected)
    assert validate_and_count_sequences(packed_df, 1024) <= len(
        reference_best_fit([piece[3] for piece in expected], 1024)
    )
