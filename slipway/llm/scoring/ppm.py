"""Score texts with a prediction by partial matching (PPM) model pretrained on a corpus.

Each byte is coded in the longest context seen in training. If the byte never followed that context, the
model codes an escape and backs off to the next shorter context, excluding bytes the longer one ruled out.
Below the empty context, the distribution is uniform. Escape probabilities use Howard's method D: each
distinct byte in a context contributes half a count to the escape.

The context trie is stored as a table, so it need not fit on one machine. A trie path (a byte n-gram) is
packed into a long with a leading sentinel bit. Dropping its last byte gives its context, and dropping its
first byte gives its backoff path.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    max_by,
    sequence,
    shiftright,
    try_divide,
    when,
)

from slipway.llm.scoring.item_weights import HEAD_ITEMS, count_items, sum_weights
from slipway.llm.support.arrays import concat_ranges, get_text_buffers
from slipway.sinks.scratch import materialize, release

# These sentinel bytes never occur in valid UTF-8.
BEFORE_START, END = b"\xfe", b"\xff"
ALPHABET_SIZE = 256


@dataclass(frozen=True)
class PpmModel:
    """A PPM model stored as a trie of contexts of up to `order` bytes.

    Texts are normalized by lowercasing ASCII letters, joining words with single spaces and appending `END`.

    Attributes:
        edges: For each observed `path`, the `count` of its last byte and its context's `total`, in half counts.
        escapes: For each `context`, the log10 escape probability, including the exclusion adjustment.
    """

    order: int
    edges: DataFrame
    escapes: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int = 5) -> PpmModel:
        """Train a model by counting every byte of every row in all its contexts, without pruning."""
        if not 1 <= order <= 6:
            raise ValueError("The order must lie between 1 and 6.")
        max_order_counts = materialize(
            count_items(docs, partial(_extract_paths, order)).toDF("path", "times")
        )
        suffix_counts = max_order_counts.groupBy(
            _path_suffix(lit(order)).alias("path")
        ).agg(F.sum("times").alias("times"))
        lower_order_counts = (
            suffix_counts.withColumn("size", explode(sequence(lit(1), lit(order))))
            .groupBy(_path_suffix(col("size")).alias("path"), "size")
            .agg(F.sum("times").alias("times"))
        )
        total = 2 * F.sum("times").over(Window.partitionBy(_context()))
        edges = materialize(
            lower_order_counts.unionByName(
                max_order_counts.withColumn("size", lit(order + 1))
            ).select(
                "path",
                "size",
                (2 * col("times") - 1).alias("count"),
                total.alias("total"),
            )
        )
        release(max_order_counts)
        return cls(order, edges, materialize(_compute_escapes(edges)))

    def score(self, docs: DataFrame, head_items: int = HEAD_ITEMS) -> DataFrame:
        """Return each row's `doc_id`, `row_hash`, `score` (full-text log10 probability) and `bits_per_byte`.

        A null or empty text is coded as `END` alone. Rows with null or duplicate ids each get a result.
        A model trained on an empty corpus assigns 8 bits per byte. Other columns are ignored.
        """
        max_order_edges = self.edges.filter(col("size") == self.order + 1)
        weights = max_order_edges.select(
            col("path").alias("item"), "count", _log_probability().alias("weight")
        )
        sums = sum_weights(
            docs,
            partial(_extract_paths, self.order),
            weights,
            self._escape_down,
            head_items,
        )
        bits = -col("total") * math.log2(10) / col("n_items")
        return sums.select(
            "doc_id",
            "row_hash",
            col("total").alias("score"),
            bits.alias("bits_per_byte"),
        )

    def _escape_down(self, unseen: DataFrame) -> DataFrame:
        """Score unseen paths by backoff: code an escape for each context missing the byte, then the byte."""
        sizes = explode(sequence(lit(1), lit(self.order + 1))).alias("size")
        suffixes = unseen.select("item", col("item").alias("path"), sizes).withColumn(
            "path", _path_suffix(col("size"))
        )
        is_seen = col("count").isNotNull()
        escape_log_prob = coalesce(F.sum(when(~is_seen, col("escape"))), lit(0.0))
        byte_log_prob = max_by(_log_probability(), when(is_seen, col("size")))
        return (
            suffixes.join(self.edges.drop("size"), "path", "left")
            .join(self.escapes, _context() == col("context"), "left")
            .groupBy("item")
            .agg(
                (
                    escape_log_prob
                    + coalesce(byte_log_prob, lit(-math.log10(ALPHABET_SIZE)))
                ).alias("weight")
            )
        )


def _compute_escapes(edges: DataFrame) -> DataFrame:
    """Compute each context's log10 escape probability, adjusted for exclusion.

    Any byte seen after a context was also seen after each of its suffixes. The excluded bytes therefore
    depend only on the context being escaped, so the adjustment can be stored with that context.
    """
    backoff_edges = edges.select("path", "count", "total").toDF(
        "shorter_path", "shorter_count", "shorter_total"
    )
    joined = edges.join(
        backoff_edges, _path_suffix(col("size") - 1) == col("shorter_path"), "left"
    )
    backoff_total = F.max(coalesce("shorter_total", lit(ALPHABET_SIZE)))
    excluded = F.sum(coalesce("shorter_count", lit(1)))
    escape = log10(
        count("*")
        / F.max("total")
        * try_divide(backoff_total, backoff_total - excluded)
    )
    return joined.groupBy(_context().alias("context")).agg(escape.alias("escape"))


def _extract_paths(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pack each coded byte with its `order` preceding bytes, returning the paths and per-text offsets."""
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    )
    normalized = pc.binary_join(words, " ").view(pa.binary())
    data, offsets = get_text_buffers(
        pc.binary_join_element_wise(BEFORE_START * order, normalized, END, b"")
    )
    byte_windows = np.ndarray(
        len(data), ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
    paths = byte_windows >> 8 * (7 - order) | 1 << 8 * (order + 1)
    cross_boundary_indices = concat_ranges(
        offsets[1:] - order, np.full(len(texts), order)
    )
    return np.delete(
        paths.view(np.int64), cross_boundary_indices
    ), offsets - order * np.arange(len(offsets))


def _path_suffix(size: Column) -> Column:
    sentinel_bit = call_function("shiftleft", lit(1).cast("long"), 8 * size)
    return col("path").bitwiseAND(sentinel_bit - 1).bitwiseOR(sentinel_bit)


def _context() -> Column:
    return shiftright("path", 8)


def _log_probability() -> Column:
    return log10(col("count") / col("total"))
