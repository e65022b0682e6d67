"""Exact deduplication by comparing recipes, the ordered list of chunk IDs that makes up each text.

Full texts are never shuffled. Each task shuffles its distinct chunks once for a byte-for-byte comparison,
and later stages shuffle only chunk IDs. Hash collisions therefore can't cause false matches, and a very long
document is distributed across many tasks. No Python code runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    is_valid_utf8,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    struct,
    transform,
    try_element_at,
    when,
)

from slipway.llm.dedup.chunking import ChunkingStrategy
from slipway.llm.support import rows
from slipway.llm.support.sizing import broadcast_if_small
from slipway.operators.skew import salted_join
from slipway.operators.unnest import with_column_evaluated_once
from slipway.sinks.scratch import materialize, materialize_with_metric

Normaliser = Callable[[Column], Column]


class ChunkedCorpus(NamedTuple):
    """A corpus stored as deduplicated chunks. Two chunks have the same ID if and only if they are equal.

    Attributes:
        chunks: `chunk_id` and `chunk`. An ID consists of a `hash` and a `variant` that resolves hash collisions.
        recipes: Each document's row key, its columns other than `text` in the `row` struct, and its `recipe`.
            Invalid UTF-8 is hex-encoded before chunking and flagged by `is_hex`.
    """

    chunks: DataFrame
    recipes: DataFrame


def find_exact_duplicate_groups(
    docs: DataFrame,
    normalise: Normaliser | None = None,
    chunking: ChunkingStrategy = ChunkingStrategy(),
) -> DataFrame:
    """Group exact duplicates, returning every row without `text` and with `keep_id`, `group_size` and `kept`.

    Texts are duplicates if they are identical after the optional `normalise` step. In each group, the row
    with the largest `doc_id` is marked `kept`.

    Null text is treated as empty, and text length is unlimited. A null ID sorts before all others.
    Duplicate rows each count towards `group_size` and get the same result. Empty input returns no rows. Other
    columns pass through, unless an output column has the same name.
    """
    return rows.unpack_rows(
        _group_duplicates(docs, normalise, chunking),
        **{name: col(name) for name in ("keep_id", "group_size", "kept")},
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser | None = None,
    chunking: ChunkingStrategy = ChunkingStrategy(),
) -> DataFrame:
    """Return the original rows that `find_exact_duplicate_groups` keeps. Duplicate rows are returned once."""
    groups = _group_duplicates(docs.select("doc_id", "text"), normalise, chunking)
    return rows.select_distinct_docs(docs, groups.filter("kept"))


def chunk_corpus(
    docs: DataFrame,
    normalise: Normaliser | None = None,
    chunking: ChunkingStrategy = ChunkingStrategy(),
) -> ChunkedCorpus:
    """Split texts into chunks, assign collision-free chunk IDs, and encode each text as a list of those IDs."""
    text = coalesce(normalise(rows.text()), lit("")) if normalise else rows.text()
    is_hex = ~is_valid_utf8(text)
    texts = docs.select(
        *rows.row_key_columns(),
        struct("*").dropFields("text").alias("row"),
        is_hex.alias("is_hex"),
        when(is_hex, F.hex(text)).otherwise(text).alias("text"),
    )
    chunked = with_column_evaluated_once(texts, "chunks", chunking.chunks(col("text")))
    occurrences = chunked.select(
        "doc_id", "row_hash", posexplode("chunks").alias("place", "chunk")
    )
    chunk_hash = chunking.hash(col("chunk"))
    distinct_chunks = (
        occurrences.select("chunk").distinct().withColumn("hash", chunk_hash)
    )
    recipes = chunked.withColumn("hashes", transform("chunks", chunking.hash)).drop(
        "text", "chunks"
    )

    colliding_hashes, collision_count = materialize_with_metric(
        distinct_chunks.groupBy("hash").count().filter(col("count") > 1).select("hash")
    )
    if collision_count:
        collisions = occurrences.withColumn("hash", chunk_hash).join(
            broadcast_if_small(colliding_hashes, collision_count), "hash", "left_semi"
        )
        variants, doc_variants = _resolve_hash_collisions(
            materialize(collisions.distinct())
        )
        distinct_chunks = distinct_chunks.join(variants, ["hash", "chunk"], "left")
        recipes = rows.join_on_row_key(recipes, doc_variants, "left")
    else:
        distinct_chunks = distinct_chunks.withColumn("variant", lit(0))
        recipes = recipes.withColumn("variants", lit(None).cast("map<int,int>"))

    recipe = transform(
        "hashes", lambda hash_, pos: _chunk_id(hash_, try_element_at("variants", pos))
    )
    return ChunkedCorpus(
        chunks=distinct_chunks.select(
            _chunk_id(col("hash"), col("variant")).alias("chunk_id"), "chunk"
        ),
        recipes=recipes.select(
            "doc_id", "row_hash", "row", "is_hex", recipe.alias("recipe")
        ),
    )


def _resolve_hash_collisions(collisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a `variant` number for each colliding chunk, and each document's `variants` keyed by position."""
    variant_number = row_number().over(Window.partitionBy("hash").orderBy("chunk"))
    variants = materialize(
        collisions.select("hash", "chunk")
        .distinct()
        .withColumn("variant", variant_number)
    )
    doc_variants = (
        salted_join(collisions, variants, ["hash", "chunk"], "inner")
        .groupBy("doc_id", "row_hash")
        .agg(
            map_from_entries(collect_list(struct("place", "variant"))).alias("variants")
        )
    )
    return variants, materialize(doc_variants)


def _chunk_id(chunk_hash: Column, variant: Column) -> Column:
    return struct(chunk_hash.alias("hash"), coalesce(variant, lit(0)).alias("variant"))


def _group_duplicates(
    docs: DataFrame, normalise: Normaliser | None, chunking: ChunkingStrategy
) -> DataFrame:
    """Add duplicate group columns to the recipes. Map-side aggregation and a salted join handle skewed groups."""
    recipes, recipe_count = materialize_with_metric(
        chunk_corpus(docs, normalise, chunking).recipes
    )
    group_keys = ["is_hex", "recipe"]
    groups = recipes.groupBy(*group_keys).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter(col("group_size") > 1))
    keep_id = coalesce("keep_id", "doc_id")
    return salted_join(
        recipes, duplicate_groups, group_keys, row_count=recipe_count
    ).withColumns(
        {
            "keep_id": keep_id,
            "group_size": coalesce("group_size", lit(1)),
            "kept": keep_id.eqNullSafe(col("doc_id")),
        }
    )
