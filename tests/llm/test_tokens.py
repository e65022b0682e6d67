"""Test token ids and counts against the tokenizer libraries' output for unsplit texts."""

from __future__ import annotations

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from slipway.llm import queries
from slipway.llm.assembly import encoders
from slipway.llm.assembly.tokens import count_tokens
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_table,
    token_ids,
    tokenizer_file,
)
from tests.support import sort_rows, collect_sorted_tuples

SPACES = [chr(code) for code in range(0x3001) if chr(code).isspace()] + ["᠎", "​", "﻿"]
TEXT_FRAGMENTS = [
    *SPACES,
    *" \n" * 10,
    "a",
    "Word",
    "é",
    "à",
    "漢",
    "🙂",
    "1",
    "'s",
    "'",
    "!",
    "\0",
    "<|endoftext|>",
]
TEXTS = (
    st.none()
    | st.text(max_size=20)
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
)


@pytest.fixture(scope="module")
def encoder() -> encoders.Encoder:
    return encoders.load_encoder(tokenizer_file().read_bytes(), ".json")


@given(texts=st.lists(TEXTS, max_size=8))
@settings(max_examples=500, deadline=None, database=None)
def test_splitting_at_segment_boundaries_preserves_tokens(encoder, texts):
    assert isinstance(encoder, encoders.SegmentEncoder)
    ids, offsets = encoder.ids(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(token_ids, texts)
    )
    assert encoder.lengths(pa.array(texts, pa.string())).tolist() == [
        len(token_ids(text)) for text in texts
    ]


def test_encodes_long_text_across_batches_and_cache_evictions(encoder, monkeypatch):
    monkeypatch.setattr(encoders, "BATCH_BYTES", 500)
    monkeypatch.setattr(encoders, "_REMEMBERED_SEGMENTS", 200)
    text = generate_text(random.Random(1), 5_000)
    assert encoder.ids(pa.array([text]))[0].tolist() == token_ids(text)


def test_count_tokens_handles_edge_cases_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_documents())
    counts_df = count_tokens(docs.withColumn("n_tokens", docs["source"]))
    expected = [
        (doc_id, len((text or "").encode()), len(token_ids(text)))
        for doc_id, text, _ in make_edge_case_documents()
    ]
    assert collect_sorted_tuples(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == sort_rows(expected)
    assert collect_sorted_tuples(
        counts_df.drop("n_bytes", "n_tokens")
    ) == collect_sorted_tuples(docs)
    assert collect_sorted_tuples(count_tokens(documents(spark, []))) == []


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_non_default_tokenizer_counts_match_reference_libraries(spark, name):
    path = str(tokenizer_file(name))
    texts = [text or "" for _, text, _ in make_edge_case_documents()]
    if name.endswith(".json"):
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    else:
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    counts_df = count_tokens(documents(spark, enumerate(texts)), path)
    assert collect_sorted_tuples(counts_df, "doc_id", "n_tokens") == sort_rows(
        enumerate(map(len, encoded))
    )


def test_token_counts_query_covers_every_sample_document(spark, small_dir):
    expected = [
        (doc_id, len(text.encode()), count := len(token_ids(text)), count > 1024)
        for doc_id, text in read_sample_table(small_dir, "documents", "doc_id", "text")
    ]
    assert collect_sorted_tuples(queries.token_counts(spark, small_dir)) == sort_rows(
        expected
    )
