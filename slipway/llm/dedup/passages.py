"""Find and remove long passages that a document repeats, possibly with edits, from an earlier document.

A rare seed is matched against every earlier document that contains it, and a common seed only against the first.
A passage in a million documents therefore yields a few million pairs rather than a quadratic number. Each pair's
seeds are chained by position alone, and only the excerpt around a chain is fetched for alignment. The excerpt
is widened only if the alignment reaches its boundary.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    element_at,
    floor,
    greatest,
    inline,
    lit,
    rank,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from slipway.llm.dedup.chaining import (
    Alignment,
    align,
    extend_alignment,
    extend_anchors,
)
from slipway.llm.dedup.seed_matches import find_seed_chains
from slipway.llm.dedup.seeds import SeedingStrategy
from slipway.llm.support import rows
from slipway.llm.support.arrays import (
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_bytes,
    get_parent_indices,
    concat_ranges,
    reduce_lists,
    get_run_offsets,
    get_text_buffers,
)
from slipway.llm.support.words import TokenizedTexts
from slipway.operators.prefilter import prefilter
from slipway.sinks.scratch import (
    materialize,
    materialize_and_clean_up,
    materialize_with_metric,
    release,
)

# Round excerpt bounds to a grid so that the many pairs of a common passage reuse the same few excerpts.
_EXCERPT_GRID = 32
_MIN_EDGE_DISTANCE = 8
_MARGIN_GROWTH = 32
_PAIR_KEYS = ["doc_id", "row_hash", "source_id", "source_hash"]
_DOC_EXCERPT_KEYS = ["doc_id", "row_hash", "first", "last"]
_SOURCE_EXCERPT_KEYS = ["source_id", "source_hash", "source_first", "source_last"]
_PASSAGES_TYPE = pa.list_(pa.struct(dict.fromkeys(Alignment._fields, pa.int32())))


def find_repeated_passages(
    docs: DataFrame, min_words: int = 50, max_edit_rate: float = 0.2
) -> DataFrame:
    """Find passages of at least `min_words` words that also occur in a document with a smaller ID.

    Returns `doc_id`, the passage's `start` and `end` word offsets, `source_id`, `source_start`, `source_end`,
    and the alignment's word-level `edits`, fewer than `max_edit_rate` per word. Texts are split into words on
    ASCII whitespace, with A-Z lowercased. Passages may overlap, but a passage contained in another is
    omitted, and identical spans are reported once, with the earliest source.

    Exact repeats are always found, even if shorter fragments of them occur earlier. An edited passage is
    extended from any run of `1 / max_edit_rate` unchanged words. If that run is rare, every document containing
    it is tried. If all runs are common, two about `min_words` apart are needed to bypass the earlier fragments.

    Long texts aren't truncated. Null or short texts have no passages, and empty input returns no rows.
    Rows with a null ID are neither searched nor used as sources, and rows that share an ID aren't compared.
    Rows with the same ID and text count once. Other columns are ignored.
    """
    return _find_passages(docs, min_words, max_edit_rate).drop("row_hash")


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 50, max_edit_rate: float = 0.2
) -> DataFrame:
    """Remove the words matched by `find_repeated_passages`, and their trailing whitespace, from each row's text.

    Adds `n_passages`, `n_removed_words` and the sorted `passages`, overwriting columns of the same name.
    Texts without passages, including null texts, are unchanged.
    """
    matches = _find_passages(docs, min_words, max_edit_rate)
    passages_per_row = matches.groupBy("doc_id", "row_hash").agg(
        array_sort(collect_list(struct(*matches.columns[2:]))).alias("passages")
    )
    has_no_passages = col("passages").isNull()
    removal_result = arrow_udf(_remove_passages, "text string, n_removed long")(
        when(~has_no_passages, col("row.text")),
        col("passages.start"),
        col("passages.end"),
    )
    passages = coalesce("passages", array())
    return rows.unpack_rows(
        rows.join_on_row_key(rows.pack_rows(docs), passages_per_row, "left").withColumn(
            "cut", removal_result
        ),
        text=when(has_no_passages, col("row.text")).otherwise(col("cut.text")),
        n_passages=size(passages).cast("long"),
        n_removed_words=col("cut.n_removed"),
        passages=passages,
    )


def _find_passages(docs: DataFrame, min_words: int, max_edit_rate: float) -> DataFrame:
    if min_words < 8 or not 0 < max_edit_rate <= 0.5:
        raise ValueError(
            "Passages must have at least 8 words, and an edit rate above 0 and up to 0.5."
        )
    texts = docs.select(*rows.row_key_columns(), rows.text()).filter(
        col("doc_id").isNotNull()
    )
    chains = materialize_and_clean_up(
        lambda: _find_chains(texts, min_words, max_edit_rate)
    )
    results = []
    margin = min_words
    chain_count = chains.count()
    while chain_count or not results:
        chains_with_bounds = chains.withColumns(
            {**_excerpt_bounds("", margin), **_excerpt_bounds("source_", margin)}
        )
        excerpts = materialize(
            _extract_excerpts(texts, chains_with_bounds, 2 * chain_count)
        )
        source_excerpts = excerpts.toDF(*_SOURCE_EXCERPT_KEYS, "source_words")
        pairs = chains_with_bounds.join(source_excerpts, _SOURCE_EXCERPT_KEYS).join(
            excerpts, _DOC_EXCERPT_KEYS
        )
        aligned, chain_count = materialize_with_metric(
            _align_chains(pairs, chains.schema, min_words, max_edit_rate),
            count_if("is_cut_short"),
        )
        release(excerpts)
        margin *= _MARGIN_GROWTH
        results.append(aligned)
        truncated = aligned.filter("is_cut_short").withColumn(
            "is_echo", _is_redundant_chain(margin)
        )
        chains = truncated.filter(~col("is_echo")).select(*chains.columns)
    passages = reduce(DataFrame.union, results).select(*_PAIR_KEYS, inline("passages"))
    passage_window = Window.partitionBy("doc_id", "row_hash").orderBy(
        "start", desc("end"), "source_id", "edits", "source_start", "source_end"
    )
    max_previous_end = F.max("end").over(
        passage_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reached", coalesce(max_previous_end, lit(0)))
        .filter(col("end") > col("reached"))
        .select(
            "doc_id",
            "row_hash",
            "start",
            "end",
            "source_id",
            "source_start",
            "source_end",
            "edits",
        )
    )


def _is_redundant_chain(margin: int) -> Column:
    """Check whether a nearby earlier chain starts at the same source position.

    A text that repeats one phrase produces such a chain every few words. Their existing passages are kept,
    but widening all their excerpts would take time quadratic in the text length.
    """
    window = Window.partitionBy(
        *_PAIR_KEYS, "source_chain_start", floor(col("chain_start") / margin)
    )
    return rank().over(window.orderBy("chain_start")) > 1


def _excerpt_bounds(prefix: str, margin: int) -> dict[str, Column]:
    start, end = (
        col(f"{prefix}chain_{name}").cast("long") for name in ("start", "end")
    )
    return {
        f"{prefix}first": floor(greatest(start - margin, lit(0)) / _EXCERPT_GRID)
        * _EXCERPT_GRID,
        f"{prefix}last": ceil((end + margin) / _EXCERPT_GRID) * _EXCERPT_GRID,
    }


def _find_chains(texts: DataFrame, min_words: int, max_edit_rate: float) -> DataFrame:
    """Return every seed chain with its `anchors` and its start and end offsets in both texts."""
    first_anchor = col("anchors")[0]
    last_anchor = element_at("anchors", -1)
    bounds = {}
    for prefix in ("", "source_"):
        bounds[f"{prefix}chain_start"] = first_anchor[f"{prefix}start"]
        bounds[f"{prefix}chain_end"] = (
            last_anchor[f"{prefix}start"] + last_anchor["length"]
        )
    return find_seed_chains(
        texts, SeedingStrategy(min_words, max_edit_rate)
    ).withColumns(bounds)


def _extract_excerpts(texts: DataFrame, chains: DataFrame, max_rows: int) -> DataFrame:
    """Extract each excerpt referenced by a chain, with its `words` encoded as 32-bit hashes."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            words, ranges = TokenizedTexts.of(batch["text"]), batch["wanted"]
            row_indices = get_parent_indices(
                lengths_to_offsets(ranges.value_lengths().to_numpy())
            )
            starts, ends = (field.to_numpy() for field in ranges.flatten().flatten())
            lengths = np.minimum(ends, words.counts[row_indices]) - starts
            hashes = words.hashes[
                concat_ranges(words.bounds[row_indices] + starts, lengths)
            ].astype(np.uint32)
            keys = batch.select(["doc_id", "row_hash"]).take(row_indices).columns
            excerpts = to_binary_array(hashes, lengths_to_offsets(lengths))
            yield pa.record_batch(
                [*keys, starts, ends, excerpts], [*_DOC_EXCERPT_KEYS, "words"]
            )

    excerpt_keys = (
        chains.select(*_DOC_EXCERPT_KEYS)
        .union(chains.select(*_SOURCE_EXCERPT_KEYS))
        .distinct()
    )
    ranges_per_text = excerpt_keys.groupBy("doc_id", "row_hash").agg(
        collect_list(struct("first", "last")).alias("wanted")
    )
    return (
        prefilter(texts, ranges_per_text, ["row_hash"], max_rows)
        .dropDuplicates(["doc_id", "row_hash"])
        .join(ranges_per_text, ["doc_id", "row_hash"])
        .mapInArrow(
            extract, "doc_id long, row_hash long, first long, last long, words binary"
        )
    )


def _align_chains(
    pairs: DataFrame, chain_schema: StructType, min_words: int, max_edit_rate: float
) -> DataFrame:
    """Align candidate chains, adding their `passages` and an `is_cut_short` flag for truncation by the excerpt.

    Each text's chains are processed longest first. A chain is skipped if passages already cover its context.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_row_hash = None
        coverage_mask = bytearray()
        for candidates in batches:
            batch, results = (
                _filter_by_overlap(candidates, min_words, max_edit_rate),
                [],
            )
            for pair in batch.to_pylist():
                if current_row_hash != pair["row_hash"]:
                    current_row_hash = pair["row_hash"]
                    coverage_mask = bytearray()
                excerpt_end = pair["first"] + len(pair["words"]) // 4
                coverage_mask += bytes(max(excerpt_end - len(coverage_mask), 0))
                context_bounds = max(pair["chain_start"] - min_words, 0), min(
                    pair["chain_end"] + min_words, excerpt_end
                )
                needs_alignment = coverage_mask.find(0, *context_bounds) >= 0
                results.append(
                    _align_pair(pair, min_words, max_edit_rate)
                    if needs_alignment
                    else ([], False)
                )
                for passage in results[-1][0]:
                    coverage_mask[passage.start : passage.end] = b"\1" * (
                        passage.end - passage.start
                    )
            yield (
                batch.select(chain_schema.names)
                .append_column(
                    "passages",
                    pa.array([passages for passages, _ in results], _PASSAGES_TYPE),
                )
                .append_column(
                    "is_cut_short",
                    pa.array([is_truncated for _, is_truncated in results], pa.bool_()),
                )
            )

    sort_keys = (
        "row_hash",
        col("chain_start") - col("chain_end"),
        "source_id",
        "source_hash",
        "anchors",
    )
    fields = ", ".join(f"{name}: int" for name in Alignment._fields)
    return (
        pairs.repartition("row_hash")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            align_batches,
            f"{chain_schema.toDDL()}, passages array<struct<{fields}>>, is_cut_short boolean",
        )
    )


def _filter_by_overlap(
    excerpts: pa.RecordBatch, min_words: int, max_edit_rate: float
) -> pa.RecordBatch:
    """Keep excerpt pairs that share enough n-grams for a passage. An edit breaks one unigram and two bigrams."""
    for n in (2, 1):
        excerpts = excerpts.filter(
            _count_shared_ngrams(excerpts, n)
            >= min_words * (1 - n * max_edit_rate) - n + 1
        )
    return excerpts


def _count_shared_ngrams(excerpts: pa.RecordBatch, n: int) -> np.ndarray:
    """Count the n-grams shared by each row's `words` and `source_words`, as a multiset intersection."""

    def count_ngrams(column: str) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_text_buffers(excerpts[column])
        ngram_hashes = sum(
            np.roll(data.view(np.uint32), -shift) * 3**shift for shift in range(n)
        )
        keys = np.sort(get_parent_indices(offsets // 4) << 32 | ngram_hashes)
        return keys[get_run_offsets(keys)[:-1]], np.diff(get_run_offsets(keys))

    (doc_keys, doc_counts), (source_keys, source_counts) = count_ngrams(
        "words"
    ), count_ngrams("source_words")
    indices = np.minimum(np.searchsorted(source_keys, doc_keys), len(source_keys) - 1)
    shared_counts = np.minimum(doc_counts, source_counts[indices]) * (
        source_keys[indices] == doc_keys
    )
    return np.bincount(doc_keys >> 32, shared_counts, len(excerpts))


def _align_pair(
    pair: dict[str, Any], min_words: int, max_edit_rate: float
) -> tuple[list[Alignment], bool]:
    doc_offset = pair["first"]
    source_offset = pair["source_first"]
    words, source_words = (
        memoryview(pair[name]).cast("I") for name in ("words", "source_words")
    )
    relative_anchors = (
        (a["start"] - doc_offset, a["source_start"] - source_offset, a["length"])
        for a in pair["anchors"]
    )
    chain = extend_anchors(words, source_words, relative_anchors)
    alignments = align(words, source_words, chain, max_edit_rate)

    def is_covered(start: int, end: int) -> bool:
        return any(
            span.start <= start and span.end >= max(end, span.start + min_words)
            for span in alignments
        )

    for start, source_start, length in chain:
        # Keep an anchor that is long enough to be a passage, even if a neighbouring alignment covers part of it.
        if length >= min_words and not is_covered(start, start + length):
            alignments += align(
                words, source_words, [(start, source_start, length)], max_edit_rate
            )
    for i, alignment in enumerate(alignments):
        if alignment.end - alignment.start < min_words and not is_covered(
            alignment.start, alignment.end
        ):
            alignments[i] = extend_alignment(
                words, source_words, alignment, max_edit_rate
            )
    offsets = (doc_offset, doc_offset, source_offset, source_offset, 0)
    spans = [Alignment(*map(operator.add, span, offsets)) for span in alignments]
    edge_distances = []
    for span in spans:
        edge_distances += [
            pair["last"] - span.end,
            pair["source_last"] - span.source_end,
        ]
        start_bounds = [(span.start, doc_offset), (span.source_start, source_offset)]
        edge_distances += [start - edge for start, edge in start_bounds if edge > 0]
    return [span for span in spans if span.end - span.start >= min_words], min(
        edge_distances
    ) < _MIN_EDGE_DISTANCE


def _remove_passages(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Return each text with its passages removed, and the number of removed words."""
    results = []
    for batch in rebatch_by_bytes(
        [pa.record_batch({"text": texts, "start": starts, "end": ends})]
    ):
        (data, offsets), words = get_text_buffers(batch["text"]), TokenizedTexts.of(
            batch["text"]
        )
        row_indices = get_parent_indices(
            lengths_to_offsets(batch["start"].value_lengths().fill_null(0).to_numpy())
        )
        start_indices, end_indices = (
            words.bounds[row_indices] + batch[name].flatten().to_numpy()
            for name in ("start", "end")
        )
        end_bytes = np.minimum(
            np.append(words.starts, len(data))[end_indices], offsets[row_indices + 1]
        )
        is_word_removed = np.zeros(len(words.starts), bool)
        is_byte_kept = np.ones(len(data), bool)
        for i in range(len(row_indices)):
            is_word_removed[start_indices[i] : end_indices[i]] = True
            is_byte_kept[words.starts[start_indices[i]] : end_bytes[i]] = False
        cleaned_texts = to_binary_array(
            data[is_byte_kept],
            lengths_to_offsets(reduce_lists(np.add, is_byte_kept, offsets)),
        ).view(pa.string())
        removed_counts = pa.array(reduce_lists(np.add, is_word_removed, words.bounds))
        results.append(
            pa.StructArray.from_arrays(
                [cleaned_texts, removed_counts], ["text", "n_removed"]
            )
        )
    return pa.concat_arrays(results)
