"""Exact top-k BM25 search over a sharded index.

Queries are broadcast in blocks of bounded size, together with corpus-wide statistics. A document's score is
therefore independent of its shard, and per-shard top hits can be merged exactly. Shards are searched in
waves of increasing size, and each wave starts from the score thresholds set by earlier waves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    col,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
)

from slipway.llm.search.index import Shard, extract_terms
from slipway.llm.search.wand import WandSearcher
from slipway.llm.support import rows
from slipway.llm.support.arrays import (
    lengths_to_offsets,
    rebatch_by_bytes,
    to_list_array,
)
from slipway.operators.ordered import with_running_aggregates, running_sum
from slipway.operators.prefilter import prefilter
from slipway.sinks.scratch import materialize, materialize_with_metric, release

BLOCK_TERMS = 2_000_000
_WAVE_GROWTH = 8
# Quantize scores to this unit so that sums are independent of addition order and ties are exact.
_SCORE_UNIT = 2.0**-30


@dataclass(frozen=True)
class _Bm25Scorer:
    k1: float
    b: float
    documents: int
    mean_length: float

    def of_postings(self, shard: Shard, doc_freqs: np.ndarray) -> np.ndarray:
        """Return each posting's BM25 score, given the corpus-wide document frequency of each term."""
        idf = np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = self.k1 * (1 - self.b + self.b * shard.lengths / self.mean_length)
        scores = np.repeat(idf * (self.k1 + 1) / _SCORE_UNIT, shard.holders)
        scores *= shard.frequencies
        scores /= length_norm[shard.postings] + shard.frequencies
        return np.multiply(np.ceil(scores, out=scores), _SCORE_UNIT, out=scores)


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries, sorted by query number.

    Attributes:
        numbers: Query numbers in ascending order.
        places, bounds: Each query's indices into `terms`, and per-query offsets.
        terms, holders: The block's distinct terms and their corpus-wide document frequencies.
    """

    numbers: np.ndarray
    places: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    holders: np.ndarray


def search(
    shards: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top `k` documents for each query as `query_id`, `rank`, `doc_id` and `score`.

    `shards` is the materialized output of `build_index`, and `queries` has `query_id` and `text` columns.
    Each distinct term in the query text contributes
    `ln(1 + (N - n + 0.5) / (n + 0.5)) * f * (k1 + 1) / (f + k1 * (1 - b + b * length / mean length))`.
    Ranks start at 1, with ties broken by ascending id. A block holds at most `block_terms` terms plus one query.

    Only documents that share a term with the query match, so a null or empty query has no hits. Each row is a
    separate query, even with a null or duplicate id, and long texts are not truncated. The result is empty
    if there are no queries or no documents. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("At least one hit must be asked for.")
    shard_length = aggregate(
        "lengths", lit(0).cast("long"), lambda acc, length: acc + length
    )
    shard_count, doc_count, total_length = shards.agg(
        count("*"), F.sum(size("lengths")), F.sum(shard_length)
    ).first()
    scorer = _Bm25Scorer(
        k1, b, doc_count or 0, total_length / doc_count if total_length else 1.0
    )

    parsed, query_count = materialize_with_metric(_parse_queries(queries))
    aggregates = {"before": running_sum(col("size"), includes_row=False)}
    query_sizes = parsed.select("query_no", (size("terms") + 1).alias("size"))
    blocks, last_block = materialize_with_metric(
        with_running_aggregates(
            query_sizes, [], ["query_no"], aggregates, row_count=query_count
        ).select("query_no", floor(col("before") / block_terms).alias("block")),
        F.max("block"),
    )
    doc_freqs = _count_document_frequencies(shards, parsed)
    block_hits = []
    for block_id in range((last_block or 0) + 1):
        block = _collect_block(
            parsed.join(blocks.filter(col("block") == block_id), "query_no"), doc_freqs
        )
        block_hits.append(_search_block(shards, shard_count, block, scorer, k))
    release(doc_freqs, blocks)
    hits = reduce(DataFrame.union, block_hits).join(
        parsed.select("query_no", "query_id"), "query_no"
    )
    return hits.select("query_id", "rank", "doc_id", "score")


def _parse_queries(queries: DataFrame) -> DataFrame:
    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            terms, _, term_counts, _ = extract_terms(batch["text"])
            term_lists = to_list_array(terms, lengths_to_offsets(term_counts))
            yield pa.record_batch({"query_id": batch["query_id"], "terms": term_lists})

    texts = queries.select(col("query_id").cast("long"), rows.text())
    parsed = texts.mapInArrow(parse_partition, "query_id long, terms array<long>")
    return parsed.withColumn("query_no", monotonically_increasing_id())


def _count_document_frequencies(shards: DataFrame, queries: DataFrame) -> DataFrame:
    """Compute each query term's corpus-wide document frequency, materialized once for all blocks."""
    query_terms, term_count = materialize_with_metric(
        queries.select(explode("terms").alias("terms")).distinct()
    )
    shard_freqs = prefilter(
        shards.select(inline(arrays_zip("terms", "holders"))),
        query_terms,
        ["terms"],
        term_count,
    )
    doc_freqs = materialize(
        shard_freqs.groupBy("terms").agg(F.sum("holders").alias("holders"))
    )
    release(query_terms)
    return doc_freqs


def _search_block(
    shards: DataFrame, shard_count: int, block: _QueryBlock, scorer: _Bm25Scorer, k: int
) -> DataFrame:
    block_broadcast = shards.sparkSession.sparkContext.broadcast(block)
    rank = row_number().over(
        Window.partitionBy("query_no").orderBy(desc("score"), "doc_id")
    )
    early_waves = int(math.log(max(shard_count / 2, 1), _WAVE_GROWTH))
    thresholds = np.zeros(len(block.numbers))
    top_k = None

    for low, high in pairwise(
        [0, *(_WAVE_GROWTH**-wave for wave in range(early_waves, -1, -1))]
    ):
        if top_k is not None:
            kth_hits = top_k.filter(col("rank") == k).toArrow()
            thresholds[
                np.searchsorted(block.numbers, kth_hits["query_no"].to_numpy())
            ] = kth_hits["score"].to_numpy()
        wave_shards = shards.filter((col("lot") >= low) & (col("lot") < high))
        hits = _search_shards(wave_shards, block_broadcast, thresholds, scorer, k)
        candidates = hits if top_k is None else hits.union(top_k.drop("rank"))
        top_k, previous_top_k = (
            materialize(candidates.withColumn("rank", rank).filter(col("rank") <= k)),
            top_k,
        )
        if previous_top_k is not None:
            release(previous_top_k)
    block_broadcast.destroy()
    return top_k


def _collect_block(queries: DataFrame, all_doc_freqs: DataFrame) -> _QueryBlock:
    """Collect a query block to the driver. The collected data is bounded by the block's term count."""
    table = queries.select("query_no", "terms").toArrow().sort_by("query_no")
    term_lists = table["terms"].combine_chunks()
    terms, term_indices = np.unique(
        term_lists.flatten().to_numpy(), return_inverse=True
    )
    query_terms = queries.select(explode("terms").alias("terms")).distinct()
    matched_freqs = all_doc_freqs.join(
        broadcast(query_terms), "terms", "left_semi"
    ).toArrow()
    doc_freqs = np.zeros(len(terms), np.int64)
    doc_freqs[np.searchsorted(terms, matched_freqs["terms"].to_numpy())] = (
        matched_freqs["holders"].to_numpy()
    )
    offsets = lengths_to_offsets(term_lists.value_lengths().to_numpy())
    return _QueryBlock(
        table["query_no"].to_numpy(),
        term_indices.astype(np.int32),
        offsets,
        terms,
        doc_freqs,
    )


def _search_shards(
    shards: DataFrame,
    block_broadcast: Broadcast[_QueryBlock],
    thresholds: np.ndarray,
    scorer: _Bm25Scorer,
    k: int,
) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_thresholds = thresholds.copy()
        for batch in batches:
            for row in range(len(batch)) if len(task_thresholds) else []:
                yield _search_shard(
                    Shard.from_row(batch, row),
                    block_broadcast.value,
                    task_thresholds,
                    scorer,
                    k,
                )

    return shards.mapInArrow(
        search_partition, "query_no long, doc_id long, score double"
    )


def _search_shard(
    shard: Shard,
    block: _QueryBlock,
    thresholds: np.ndarray,
    scorer: _Bm25Scorer,
    k: int,
) -> pa.RecordBatch:
    """Return the shard's top hits that meet `thresholds`, which are updated in place for the task's next shard."""
    _, block_idx, shard_idx = np.intersect1d(
        block.terms, shard.terms, assume_unique=True, return_indices=True
    )
    term_to_list_id = np.full(len(block.terms), -1)
    doc_freqs = shard.holders.copy()
    term_to_list_id[block_idx], doc_freqs[shard_idx] = (
        shard_idx,
        block.holders[block_idx],
    )
    searcher = WandSearcher(shard, scorer.of_postings(shard, doc_freqs))

    hit_ids, hit_scores = [], []
    for query_idx, (start, end) in enumerate(pairwise(block.bounds.tolist())):
        list_ids = term_to_list_id[block.places[start:end]]
        ids, scores = searcher.best(list_ids[list_ids >= 0], k, thresholds[query_idx])
        if len(scores) == k:
            thresholds[query_idx] = scores[-1]
        hit_ids.append(ids)
        hit_scores.append(scores)
    return pa.record_batch(
        {
            "query_no": np.repeat(block.numbers, list(map(len, hit_ids))),
            "doc_id": np.concatenate(hit_ids),
            "score": np.concatenate(hit_scores),
        }
    )
