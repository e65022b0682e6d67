"""An inverted index stored as self-contained shards, one per DataFrame row.

Shards are independent, so they can be stored as Parquet and new ones can be appended at any time.
Corpus-wide statistics are computed at query time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, xxhash64

from slipway.llm.support import rows
from slipway.llm.support.arrays import (
    lengths_to_offsets,
    rebatch_by_bytes,
    to_list_array,
    concat_ranges,
    get_run_offsets,
    value_counts_per_list,
)
from slipway.llm.support.words import WHITESPACE_AND_PUNCTUATION, TokenizedTexts

SHARD_POSTINGS = 3_000_000
_LIST_FIELDS = ("doc_ids", "lengths", "terms", "holders")
_PACKED_FIELDS = ("postings", "frequencies")


@dataclass(frozen=True)
class Shard:
    """Posting lists for a subset of the corpus.

    Attributes:
        doc_ids, lengths: Documents sorted by ascending length, so that adjacent ones have similar scores.
        terms, holders: Sorted term hashes and their document frequencies within the shard.
        postings, frequencies: Sorted document indices and their term frequencies, grouped by term.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    holders: np.ndarray
    postings: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, row: int) -> Shard:
        """Deserialize a shard from one row of a record batch."""
        lists = {name: batch[name][row].values.to_numpy() for name in _LIST_FIELDS}
        packed = {name: batch[name][row].as_buffer() for name in _PACKED_FIELDS}
        n_postings = lists["holders"].sum()
        widths = {
            name: len(data) // n_postings if n_postings else 1
            for name, data in packed.items()
        }
        return cls(
            **lists,
            **{
                name: np.frombuffer(packed[name], f"<u{widths[name]}")
                for name in _PACKED_FIELDS
            },
        )

    def to_row(self) -> pa.RecordBatch:
        """Serialize the shard to one row. Postings and frequencies use the smallest integer type that fits."""
        row = {}
        for name, values in vars(self).items():
            if name in _PACKED_FIELDS:
                row[name] = pa.array(
                    [values.astype(np.min_scalar_type(values.max(initial=0))).tobytes()]
                )
            else:
                row[name] = to_list_array(values, np.array([0, len(values)]))
        return pa.record_batch(row)


def extract_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms, term frequencies, distinct term count and length in tokens.

    Texts are split on ASCII whitespace and punctuation. Terms are ASCII-lowercased and hashed to 64 bits.
    """
    words = TokenizedTexts.of(texts, WHITESPACE_AND_PUNCTUATION)
    terms, frequencies, offsets = value_counts_per_list(
        words.hashes.view(np.int64), words.bounds
    )
    return terms, frequencies.astype(np.uint32), np.diff(offsets), words.counts


def build_index(docs: DataFrame, shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """Build a full-text inverted index in shards of about `shard_postings` postings, without a shuffle.

    Every row with an id is indexed as a document, including duplicates. Null or empty texts count toward
    corpus statistics but never match. Rows with a null id are dropped because a hit could not identify them.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, buffered_size = [], 0
        for batch in rebatch_by_bytes(batches):
            chunks.append(
                (batch["doc_id"].to_numpy().copy(), *extract_terms(batch["text"]))
            )
            buffered_size += len(batch) + len(chunks[-1][1])
            if buffered_size >= shard_postings:
                yield _build_shard(chunks).to_row()
                chunks, buffered_size = [], 0
        if chunks:
            yield _build_shard(chunks).to_row()

    columns = [
        *(f"{name} array<long>" for name in _LIST_FIELDS),
        *(f"{name} binary" for name in _PACKED_FIELDS),
    ]
    valid_docs = docs.select(rows.doc_id(), rows.text()).filter(
        col("doc_id").isNotNull()
    )
    # Hash each shard into [0, 1) to determine which wave searches it.
    search_order = shiftrightunsigned(xxhash64("doc_ids"), 11) / 2**53
    return valid_docs.mapInArrow(index_partition, ", ".join(columns)).withColumn(
        "lot", search_order
    )


def _build_shard(chunks: list[tuple[np.ndarray, ...]]) -> Shard:
    doc_ids, terms, frequencies, term_counts, lengths = map(
        np.concatenate, zip(*chunks, strict=True)
    )
    length_order = np.argsort(lengths, kind="stable")
    doc_order = concat_ranges(
        lengths_to_offsets(term_counts)[length_order], term_counts[length_order]
    )
    term_order = np.argsort(terms[doc_order], kind="stable")
    postings = np.repeat(
        np.arange(len(doc_ids), dtype=np.uint32), term_counts[length_order]
    )[term_order]
    order = doc_order[term_order]
    offsets = get_run_offsets(terms[order])
    distinct_terms = terms[order[offsets[:-1]]]
    return Shard(
        doc_ids[length_order],
        np.sort(lengths),
        distinct_terms,
        np.diff(offsets),
        postings,
        frequencies[order],
    )
