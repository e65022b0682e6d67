"""Entry points that run each corpus operator with production settings, given a session and an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2

from slipway.llm.assembly.mixing import mix_sources, repeating_weights
from slipway.llm.assembly.packing import pack
from slipway.llm.assembly.tokens import count_tokens, tokenize_and_split
from slipway.llm.dedup.embeddings import find_embedding_groups
from slipway.llm.dedup.exact import find_exact_duplicate_groups
from slipway.llm.dedup.lines import drop_common_lines
from slipway.llm.dedup.minhash import find_near_duplicate_groups
from slipway.llm.dedup.passages import drop_repeated_passages
from slipway.llm.dedup.signatures import MinHash
from slipway.llm.scoring.ppm import PpmModel
from slipway.llm.scoring.quality import classify_quality
from slipway.llm.scoring.unigram import UnigramModel
from slipway.llm.search.bm25 import search
from slipway.llm.search.index import build_index
from slipway.llm.support.rows import join_on_row_key, text
from slipway.llm.tables import read_table
from slipway.sinks.scratch import materialize

SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's links and near-duplicate group at a cosine similarity of at least 0.9."""
    return find_embedding_groups(read_table(spark, sf_dir, "embeddings"))


def bm25_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches per query, using the full text of every 100th document as a query."""
    docs = read_table(spark, sf_dir, "documents")
    queries = docs.filter(col("doc_id") % 100 == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search(materialize(build_index(docs)), queries)


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its tokens."""
    chunks = tokenize_and_split(
        read_table(spark, sf_dir, "documents"), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    ).pieces


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of common lines dropped from each document and a hash of the remaining text."""
    cleaned = drop_common_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2(text(), 256).alias("kept_sha256")
    )


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that also appear in an earlier document."""
    return drop_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a weighted mix the same size as the corpus."""
    return mix_sources(
        read_table(spark, sf_dir, "documents"), repeating_weights(*SOURCE_WEIGHTS)
    ).usage


def ppm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a PPM model and a unigram baseline, both trained on 6/7 of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    unigram_model = UnigramModel.train(docs.filter(~is_held_out))
    baseline_scores = unigram_model.score(docs).withColumnRenamed("score", "base_score")
    model_scores = (
        PpmModel.train(docs.filter(~is_held_out))
        .score(docs)
        .dropDuplicates(["doc_id", "row_hash"])
    )
    return join_on_row_key(baseline_scores, model_scores).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each document's quality. There is no URL, so `source` is used as the host and `lang` as the path."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return classify_quality(docs, labels, host=col("source"), path=col("lang"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    over_limit = (col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    return count_tokens(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )


def minhash_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on the Jaccard similarity of word bigrams."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), MinHash(shingle_words=2)
    )


def exact_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and text hash. The largest ID in each group is kept."""
    docs = read_table(spark, sf_dir, "documents")
    groups = find_exact_duplicate_groups(
        docs.select("doc_id", "text", sha2(text(), 256).alias("text_sha256"))
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
