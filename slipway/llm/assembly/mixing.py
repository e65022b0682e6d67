"""Mixing sources to target weights, into shuffled shards. Only built-in functions touch the rows.

Each source's documents are laid end to end in a random order, as often as its target takes. That tape
is cut into blocks, a splitting tree deals the blocks to the shards, and each shard shuffles its own.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from slipway.llm.assembly.splitting_tree import assign_blocks_to_shards
from slipway.llm.support import rows
from slipway.llm.support.words import WORD_PATTERN
from slipway.operators.ordered import (
    running_count,
    with_running_aggregates,
    running_sum,
)
from slipway.operators.skew import get_shuffle_partitions
from slipway.sinks.scratch import materialize, materialize_with_metric

_SLICE_KEYS = ["origin", "slice"]


@dataclass(frozen=True)
class MixResult:
    """The outcome of `mix_sources`.

    Attributes:
        documents: The mixed corpus: each input row as often as it is taken, with its `epoch` (from 0),
            `shard` and `position` in the shard. Each shard lies in one partition, in order.
        usage: Per input row: `doc_id`, `size`, `source_size`, its source's `target`, the words `taken`
            from it, and `source`.
    """

    documents: DataFrame
    usage: DataFrame


def repeating_weights(*pattern: float) -> Column:
    """Weights that repeat over the sources in code point order, null last."""
    return get(
        lit(list(map(float, pattern))), (col("source_no") % len(pattern)).cast("int")
    )


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Column:
    """Weights by the name of the source. Unnamed sources and the null source get `others`."""
    by_name = map_from_arrays(
        lit(list(weights)), lit(list(map(float, weights.values())))
    )
    return coalesce(try_element_at(by_name, "source"), lit(float(others)))


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    *,
    block_words: int = 4_096,
    shard_words: int = 2_000_000,
    seed: int = 0,
) -> MixResult:
    """Take documents, some more than once, until each `source` has its share of the words.

    The sources share `budget` times all words by `weight`, an expression of `source` and its rank
    `source_no`. No target exceeds `max_epochs` times its source, and the excess is shared by the others.
    Documents are taken whole, so a source misses its target by at most half a document. The documents
    of a source are taken equally often, to within one. Reruns agree, however the input is partitioned.

    Null is a source and an id like any other. A document without words is never taken, nor is a source
    whose weight is null or not positive. Rows that are equal in id, source and text count each, and
    are taken together. A long text counts with all its words, and an empty table gives an empty mix. Result
    columns replace those of their names.
    """
    source = col("source").cast("string")
    units = materialize(_build_sampling_units(docs, source, seed))
    slices = materialize(_compute_slice_offsets(units))
    sources, source_count, total = _compute_source_targets(
        slices, weight, budget, max_epochs
    )
    units = _select_units(units, slices, sources)

    quotas = sources.select(
        "source_no", ceil(col("target") / block_words).alias("quota")
    )
    shards = max(math.ceil(total / shard_words), 1)
    blocks = assign_blocks_to_shards(
        quotas.filter(col("quota") > 0), source_count, shards, seed
    )
    copies = _explode_epochs(units, block_words).join(blocks, ["source_no", "block"])
    copies = copies.select("doc_id", "row_hash", "epoch", "shard")

    in_shard = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "row_hash", "epoch"), "doc_id"
    )
    mixed = rows.join_on_row_key(rows.pack_rows(docs, [source]), copies)
    times = copies.groupBy("doc_id", "row_hash").agg(count("*").alias("times"))
    usage = rows.join_on_row_key(units, times, "left").withColumn(
        "each", explode(sequence(lit(1), "rows"))
    )
    taken = col("size") * coalesce("times", lit(0))
    return MixResult(
        documents=rows.unpack_rows(
            mixed,
            epoch=col("epoch"),
            shard=col("shard"),
            position=row_number().over(in_shard) - 1,
        ),
        usage=usage.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            taken.alias("taken"),
            "origin.source",
        ),
    )


def _build_sampling_units(docs: DataFrame, source: Column, seed: int) -> DataFrame:
    """The distinct rows without their texts. `draw` orders a source's tape and `slice` is a stretch of it.

    All later joins and windows go by source and slice, which spreads a large source over all tasks.
    `origin` is the source in a struct, where null equals null.
    """
    size = regexp_count(rows.text(), lit(WORD_PATTERN)).cast("long")
    sized = docs.select(
        *rows.row_key_columns([source]),
        struct(source.alias("source")).alias("origin"),
        size.alias("size"),
    )
    draw = xxhash64(lit(seed), "row_hash")
    slice_bits = get_shuffle_partitions(docs.sparkSession).bit_length()
    return (
        sized.groupBy(*sized.columns)
        .agg(count("*").alias("rows"), F.sum("size").alias("words"))
        .withColumns({"draw": draw, "slice": shiftright(draw, 64 - slice_bits)})
    )


def _compute_slice_offsets(units: DataFrame) -> DataFrame:
    """Each slice's words, and those of its source before it."""
    so_far = F.sum("slice_words").over(Window.partitionBy("origin").orderBy("slice"))
    sums = units.groupBy(*_SLICE_KEYS).agg(F.sum("words").alias("slice_words"))
    return sums.withColumn("slice_start", so_far - col("slice_words"))


def _compute_source_targets(
    slices: DataFrame, weight: Column, budget: float, max_epochs: int
) -> tuple[DataFrame, int, float]:
    """The sources with `source_no`, `source_size` and `target`; their number; and the sum of the targets.

    Every source gets the same number of words per weight, up to its limit. Sources reach their limits in
    the order of limit per weight. Supposing that the first so many are at their limits gives a number of
    words per weight for the others, and the true one is the largest of those.
    """
    sizes, source_count = materialize_with_metric(
        slices.groupBy("origin").agg(F.sum("slice_words").alias("source_size"))
    )
    named = sizes.select(
        "*", "origin.source", col("origin.source").isNull().alias("is_unnamed")
    )
    rank = {"source_no": running_count(includes_row=False)}
    weighed = with_running_aggregates(
        named, [], ["is_unnamed", "source"], rank, row_count=source_count
    ).withColumns(
        {
            "weight": greatest(weight.cast("double"), lit(0.0)),
            "limit": col("source_size") * max_epochs,
        }
    )
    words, weights = weighed.agg(F.sum("source_size"), F.sum("weight")).first()

    before = {
        f"{name}_before": running_sum(col(name), includes_row=False)
        for name in ("limit", "weight")
    }
    wanted = weighed.filter(col("weight") > 0).withColumn(
        "reach", col("limit") / col("weight")
    )
    per_weight = try_divide(
        budget * (words or 0) - col("limit_before"),
        (weights or 0.0) - col("weight_before"),
    )
    filled = with_running_aggregates(
        wanted, [], ["reach", "source_no"], before, row_count=source_count
    )
    target = least(
        "limit", col("weight") * (filled.agg(F.max(per_weight)).first()[0] or 0.0)
    )
    sources, total = materialize_with_metric(
        weighed.select("origin", "source_no", "source_size", target.alias("target")),
        F.sum(ceil("target")),
    )
    return sources, source_count, total or 0


def _select_units(units: DataFrame, slices: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each unit's `start` on the tape, the source's whole `epochs`, and `last_start` in the broken one.

    The broken epoch takes units in order for as long as they fit. Then it adds the one that comes closest
    to the words still missing, if that is an improvement. The others have no `last_start`.
    """
    in_slice = Window.partitionBy(*_SLICE_KEYS).orderBy("draw", "doc_id")
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    start = col("slice_start") + F.sum("words").over(in_slice) - col("words")
    laid = materialize(
        units.join(slices.join(sources, "origin"), _SLICE_KEYS)
        .withColumns({"epochs": epochs, "start": start})
        .withColumn(
            "room", col("target") - col("epochs") * col("source_size") - col("start")
        )
    )

    left_over = laid.filter(col("words") > col("room"))
    gaps = left_over.filter(col("room") > 0).select(
        "origin", col("room").alias("gap"), col("start").alias("gap_start")
    )
    miss = F.abs(col("words") - col("gap"))
    fillers = (
        left_over.join(slices.select(*_SLICE_KEYS).join(gaps, "origin"), _SLICE_KEYS)
        .filter(miss < col("gap"))
        .groupBy("origin")
        .agg(
            F.min(struct(miss, "draw", "doc_id", "row_hash", "gap_start")).alias("best")
        )
        .select("best.doc_id", "best.row_hash", "best.gap_start")
    )
    last_start = when(col("words") <= col("room"), col("start")).otherwise(
        col("gap_start")
    )
    return materialize(
        rows.join_on_row_key(laid, fillers, "left").withColumn("last_start", last_start)
    )


def _explode_epochs(units: DataFrame, block_words: int) -> DataFrame:
    """One row per unit and `epoch` in which it is taken, with the `block` of the tape where it starts."""
    times = col("epochs") + col("last_start").isNotNull().cast("long")
    start = when(col("epoch") < col("epochs"), col("start")).otherwise(
        col("last_start")
    )
    return (
        units.filter((col("words") > 0) & (times > 0))
        .withColumn("epoch", explode(sequence(lit(0), times - 1)))
        .withColumn(
            "block", floor((col("epoch") * col("source_size") + start) / block_words)
        )
    )
