"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from slipway.llm.support.arrays import (
    lengths_to_offsets,
    concat_ranges,
    get_text_buffers,
)

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_AND_PUNCTUATION = WHITESPACE + string.punctuation

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def ascii_char_mask(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match any of the given ASCII characters."""
    table = bytes(chr(byte) in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts tokenized into words.

    Attributes:
        data: Concatenated bytes of the texts, with ASCII letters lowercased.
        starts, ends: Start and end byte offsets of each word in `data`.
        bounds: Offsets into `starts` and `ends` that delimit each text's words.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: str = WHITESPACE) -> TokenizedTexts:
        """Tokenize texts into maximal runs of non-separator characters. Null texts produce no words."""
        data, text_offsets = get_text_buffers(texts)
        in_word = ~ascii_char_mask(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
        return cls(lowercased, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each full word, computed in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            chunks = (
                uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(chunks + remaining_bytes.view(np.uint64) * _GOLDEN_GAMMA)

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        starts = self.starts[long_words]
        ends = self.ends[long_words]
        extra_chunks = (ends - starts - 1) // 8
        chunk_hashes = hash_chunks(
            np.repeat(starts, extra_chunks) + 8 * concat_ranges(1, extra_chunks),
            np.repeat(ends, extra_chunks),
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(chunk_hashes, lengths_to_offsets(extra_chunks)[:-1])
        )
        return hashes

    def phrases(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each text's word n-grams, in order, and their per-text offsets.

        A text with fewer than `n` words produces a single n-gram of all its words, or none if it has no words.
        """
        ngram_counts = np.where(self.counts > n, self.counts - n + 1, self.counts > 0)
        starts = concat_ranges(self.bounds[:-1], ngram_counts)
        ends = starts + np.repeat(np.minimum(self.counts, n), ngram_counts)
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        ), lengths_to_offsets(ngram_counts)

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Prefix sums for a polynomial rolling hash over the word hashes, and the inverse powers of its base."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.starts), base, np.uint64))
            for base in (_GOLDEN_GAMMA, pow(_GOLDEN_GAMMA, -1, 1 << 64))
        )
        return (
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * powers)]),
            inverse_powers,
        )
