"""Batch tokenization of texts inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from slipway.llm.support.arrays import (
    BATCH_BYTES,
    to_binary_array,
    lengths_to_offsets,
    iter_chunk_ranges,
    reduce_lists,
    get_text_buffers,
)
from slipway.llm.support.words import WHITESPACE, ascii_char_mask

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_REMEMBERED_SEGMENTS = 600_000
_MAX_CACHED_SEGMENT_BYTES = 32
_SEGMENTS_PER_CALL = 64
# The last two UTF-8 bytes of every non-ASCII whitespace character. U+180E was whitespace in older Unicode versions.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace() or code == 0x180E
]


class Encoder:
    """Encodes texts without splitting them, which works with any tokenizer."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]) -> None:
        self._encode = encode

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened uint32 token ids and per-text offsets. Null texts are treated as empty."""
        encoded = self._encode(texts.cast(pa.large_string()).fill_null("").to_pylist())
        lengths = np.fromiter(map(len, encoded), np.int64)
        return np.fromiter(chain.from_iterable(encoded), "<u4"), lengths_to_offsets(
            lengths
        )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.ids(texts)[1])


class SegmentEncoder(Encoder):
    """Byte-level BPE encoder that splits texts at boundaries no token can span.

    The resulting segments are mostly single words. They are batched by byte size regardless of text
    length, and recently seen segments are cached to avoid re-encoding them.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        token_byte_lengths: np.ndarray,
    ) -> None:
        super().__init__(encode)
        self._token_bytes = token_byte_lengths
        self._remembered: dict[bytes, bytes] = {}

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        segments, offsets = _split_segments(texts)
        encoded = [ids.take(indices) for ids, indices in self._in_batches(segments)]
        data, id_offsets = get_text_buffers(
            pa.chunked_array(encoded, pa.binary()).combine_chunks()
        )
        return data.view("<u4"), id_offsets[offsets] // 4

    def lengths(self, texts: pa.Array) -> np.ndarray:
        segments, offsets = _split_segments(texts)
        sizes = [
            pc.binary_length(ids).take(indices)
            for ids, indices in self._in_batches(segments)
        ]
        return (
            reduce_lists(
                np.add, pa.chunked_array(sizes, pa.int32()).to_numpy(), offsets
            )
            // 4
        )

    def _in_batches(self, segments: pa.Array) -> Iterator[tuple[pa.Array, pa.Array]]:
        """For each batch, yield the token ids of its distinct segments and each segment's dictionary index."""
        for start, end in iter_chunk_ranges(
            get_text_buffers(segments)[1], 2 * BATCH_BYTES
        ):
            if len(self._remembered) > _REMEMBERED_SEGMENTS:
                self._remembered.clear()
            batch = segments.slice(start, end - start).dictionary_encode()
            distinct = batch.dictionary.to_numpy(zero_copy_only=False).tolist()
            ids = list(map(self._remembered.get, distinct))
            misses = [index for index, cached in enumerate(ids) if cached is None]
            for index, encoded in zip(
                misses,
                self._encode_segments([distinct[i] for i in misses]),
                strict=True,
            ):
                ids[index] = encoded
                if len(distinct[index]) <= _MAX_CACHED_SEGMENT_BYTES:
                    self._remembered[distinct[index]] = encoded
            yield pa.array(ids, pa.binary()), batch.indices

    def _encode_segments(self, segments: list[bytes]) -> list[bytes]:
        """Return each segment's token ids, concatenating segments at safe split points to reduce call overhead."""
        data, offsets = get_text_buffers(pa.array(segments, pa.binary()))
        is_call_start = ~find_split_points(data)[offsets]
        is_call_start[::_SEGMENTS_PER_CALL] = True
        ids, _ = super().ids(to_binary_array(data, offsets[is_call_start]))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return to_binary_array(ids, id_offsets).to_numpy(zero_copy_only=False).tolist()


def find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, including the end offset, marking where whitespace begins.

    A byte-level BPE only merges whitespace with what follows it and has no lookbehind, so the text on
    either side of such an offset can be encoded independently.
    """
    is_space = ascii_char_mask(data, WHITESPACE)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = is_space[1:] & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_split[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_split[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    return is_split


def distribute_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Broadcast a `.json` (tokenizers) or `.model` (sentencepiece) file to the executors.

    Returns a factory that tasks call to get their encoder. The default file is read from `$TOKENIZER_DIR`.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER)
    )
    if file.suffix not in (".json", ".model"):
        raise ValueError(f"{file} is neither a .json nor a .model tokenizer.")
    content = spark.sparkContext.broadcast(file.read_bytes())
    suffix = file.suffix
    return lambda: load_encoder(content.value, suffix)


@lru_cache(maxsize=1)
def load_encoder(content: bytes, suffix: str) -> Encoder:
    """Build an encoder from a tokenizer file, with special tokens, truncation and padding disabled."""
    if suffix == ".model":
        processor = SentencePieceProcessor(model_proto=content)
        return Encoder(lambda texts: processor.encode(texts, num_threads=1))

    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    if not _is_plain_byte_level(tokenizer):
        return Encoder(encode)
    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return SegmentEncoder(encode, token_byte_lengths)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    """Check that `find_split_points` is valid for the tokenizer and each token character represents one byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
        and all(
            all("!" <= char <= "~" for char in token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at every safe split point and return the segments with their per-text offsets."""
    data, text_offsets = get_text_buffers(texts)
    is_split = find_split_points(data)
    is_split[text_offsets] = True
    split_points = np.flatnonzero(is_split)
    return to_binary_array(data, split_points), np.searchsorted(
        split_points, text_offsets
    )
