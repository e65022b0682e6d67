"""Extract full-text statistics and hashed bag-of-words features for the document classifier."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from slipway.llm.support.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    reduce_lists,
    value_counts_per_list,
    get_text_buffers,
)
from slipway.llm.support.words import (
    WHITESPACE_AND_PUNCTUATION,
    TokenizedTexts,
    ascii_char_mask,
    mix64,
)

WORD_BUCKETS = 1 << 21

_SENTENCE_MARKS = ".,"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_MARKS,
    "".join(char for char in string.punctuation if char not in _SENTENCE_MARKS),
    "\n",
)
_SHORT_WORD_BYTES = (3, 5)
# Log-odds thresholds above which a word counts as a defect marker.
_MARKER_STRENGTHS = (1.0, 2.0, 3.0, 4.0)


@dataclass(frozen=True)
class TextFeatures:
    """Features for a batch of texts.

    Attributes:
        shape: Dense features, one row per text: length, byte-class and short-word ratios, and repetition.
        buckets, counts, bounds: Hash buckets and counts of each text's distinct words, and per-text offsets.
    """

    shape: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextFeatures:
        """Extract features from `texts`, treating nulls as empty strings."""
        data, byte_offsets = get_text_buffers(texts)
        words = TokenizedTexts.of(texts, WHITESPACE_AND_PUNCTUATION)
        distinct_hashes, counts, offsets = value_counts_per_list(
            words.hashes, words.bounds
        )
        trigrams, trigram_offsets = words.phrases(3)
        repeated_trigrams = np.diff(trigram_offsets) - np.diff(
            value_counts_per_list(trigrams, trigram_offsets)[2]
        )
        n_bytes = np.maximum(np.diff(byte_offsets), 1)
        n_words = np.maximum(words.counts, 1)
        word_lengths = words.ends - words.starts

        ratios = [
            *(
                _count(ascii_char_mask(data, chars), byte_offsets) / n_bytes
                for chars in _BYTE_CLASSES
            ),
            *(
                _count(word_lengths <= limit, words.bounds) / n_words
                for limit in _SHORT_WORD_BYTES
            ),
            (words.counts - np.diff(offsets)) / n_words,
            reduce_lists(np.maximum, counts - 1, offsets) / n_words,
            repeated_trigrams / n_words,
        ]
        length_features = [np.log(n_words), n_words**-0.5, np.log(n_bytes / n_words)]
        dense_features = np.column_stack([*length_features, *ratios, *np.sqrt(ratios)])
        return cls(
            dense_features,
            (distinct_hashes % WORD_BUCKETS).astype(np.int32),
            counts,
            offsets,
        )

    def with_evidence(self, word_weights: np.ndarray) -> np.ndarray:
        """Return `shape` extended with each text's maximum word weight and marker-word counts and densities.

        A few insults can make a long text toxic, and averaging over all its words would dilute that signal.
        """
        n_words = np.maximum(np.diff(lengths_to_offsets(self.counts)[self.bounds]), 1)
        text_indices = get_parent_indices(self.bounds)
        columns = [self.shape, reduce_lists(np.maximum, word_weights, self.bounds)]
        for threshold in _MARKER_STRENGTHS:
            is_marker = word_weights > threshold
            marker_counts = np.bincount(
                text_indices[is_marker], self.counts[is_marker], len(n_words)
            )
            columns += [
                np.minimum(marker_counts, 3),
                np.minimum(marker_counts / (n_words + 100), 0.02),
            ]
        return np.column_stack(columns)


def compute_similarity_keys(texts: pa.Array) -> np.ndarray:
    """Combine two word-trigram MinHashes into a key that near-duplicates usually share and other texts rarely do."""
    trigrams, offsets = TokenizedTexts.of(texts).phrases(3)
    minhash_a, minhash_b = (
        reduce_lists(np.minimum, hashes, offsets)
        for hashes in (trigrams, mix64(trigrams))
    )
    return (mix64(minhash_a) + minhash_b).view(np.int64)


def _count(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))
