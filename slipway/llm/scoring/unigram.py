"""A unigram language model, used as a baseline for other language models."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, log10

from slipway.llm.scoring.item_weights import HEAD_ITEMS, count_items, sum_weights
from slipway.llm.support.words import TokenizedTexts
from slipway.sinks.scratch import materialize_with_metric

_END_TOKEN = 0


@dataclass(frozen=True)
class UnigramModel:
    """Per-token training `counts`, with the total token count (`tokens`) and vocabulary size (`distinct`).

    Texts are split on ASCII whitespace, and each token is ASCII-lowercased and hashed to 64 bits. An end
    token is appended to every text, so a null or empty text contains only that token.
    """

    counts: DataFrame
    tokens: int
    distinct: int

    @classmethod
    def train(cls, docs: DataFrame) -> UnigramModel:
        """Train a model by counting the tokens in every row."""
        totals = array(coalesce(F.sum("count"), lit(0)), count("*"))
        counts, (token_count, vocab_size) = materialize_with_metric(
            count_items(docs, _tokenize), totals
        )
        return cls(counts, token_count, vocab_size)

    def score(self, docs: DataFrame, head_items: int = HEAD_ITEMS) -> DataFrame:
        """Return each row's `doc_id`, `row_hash`, `n_tokens`, `n_known` (in vocabulary) and log10 `score`.

        Uses add-one smoothing and treats all out-of-vocabulary tokens as a single extra token type.
        """
        unknown_log_prob = -math.log10(self.tokens + self.distinct + 1)
        weights = self.counts.withColumn(
            "weight", log10(col("count") + 1) + unknown_log_prob
        )

        def estimate_unknown_weights(items: DataFrame) -> DataFrame:
            return items.withColumn("weight", lit(unknown_log_prob))

        sums = sum_weights(
            docs, _tokenize, weights, estimate_unknown_weights, head_items
        )
        return sums.withColumnsRenamed({"n_items": "n_tokens", "total": "score"})


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(texts)
    tokens = np.insert(words.hashes.view(np.int64), words.bounds[1:], _END_TOKEN)
    return tokens, words.bounds + np.arange(len(words.bounds))
