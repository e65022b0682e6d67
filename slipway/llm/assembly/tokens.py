"""Token counting and splitting of documents into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, octet_length

from slipway.llm.assembly.encoders import distribute_encoder
from slipway.llm.support import rows
from slipway.llm.support.arrays import (
    BATCH_BYTES,
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_bytes,
    iter_chunk_ranges,
    get_parent_indices,
    concat_ranges,
    get_text_buffers,
)


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add the UTF-8 byte count `n_bytes` and token count `n_tokens` of the full `text`.

    BOS and EOS tokens are not counted. Python workers return only the counts, and no shuffle is needed.
    Texts are batched by byte size. With a byte-level BPE, a long text is split across batches at
    whitespace boundaries; other tokenizers have no safe split points and encode it whole.

    All rows are preserved, including duplicates. A null or empty text has 0 bytes and tokens, and empty input
    produces empty output. Other columns pass through unless overwritten by an output column of the same name.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counts = np.zeros(len(texts), np.int64)
        for start, end in iter_chunk_ranges(get_text_buffers(texts)[1], BATCH_BYTES):
            counts[start:end] = get_encoder().lengths(texts.slice(start, end - start))
        return pa.array(counts)

    return docs.withColumns(
        {
            "n_bytes": octet_length(rows.text()).cast("long"),
            "n_tokens": token_count(rows.text()),
        }
    )


def tokenize_and_split(
    docs: DataFrame,
    capacity: int,
    eos_id: int,
    tokenizer_path: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces of at most `capacity` tokens.

    Every piece except a document's first has exactly `capacity` tokens. Output columns are `doc_id`, `piece`
    (zero-based), `start` (token offset within the document), `length`, and `ids` (packed as little-endian
    uint32 values).

    Each row is a separate document, even with a null or duplicate id. A null or empty text yields one piece
    containing only `eos_id`, and empty input yields no pieces. Columns in `keep` are placed after `doc_id`;
    other input columns are dropped.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            ids, offsets = get_encoder().ids(batch["text"])
            full_pieces, remainder = np.divmod(np.diff(offsets), capacity)
            doc_index, piece_index = get_parent_indices(
                lengths_to_offsets(full_pieces + 1)
            ), concat_ranges(0, full_pieces + 1)
            first_length = remainder[doc_index] + 1
            length = np.where(piece_index == 0, first_length, capacity)
            yield pa.record_batch(
                {
                    **{name: batch[name].take(doc_index) for name in ("doc_id", *keep)},
                    "piece": piece_index.astype(np.int32),
                    "start": first_length + piece_index * capacity - length,
                    "length": length,
                    "ids": to_binary_array(
                        np.insert(ids, offsets[1:], eos_id), lengths_to_offsets(length)
                    ),
                }
            )

    texts = docs.select(rows.doc_id(), *keep, rows.text())
    return texts.mapInArrow(
        split_documents,
        f"{texts.drop('text').schema.toDDL()}, piece int, start long, length long, ids binary",
    )
