"""Turn raw documents into packed training sequences: filter, deduplicate, mix and pack.

Each stage consumes the previous stage's output. All stages except the last preserve the document schema.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <output>
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, crc32, length, lit, row_number, struct

from slipway.llm.assembly.mixing import mix_sources, repeating_weights
from slipway.llm.assembly.packing import pack
from slipway.llm.assembly.tokens import tokenize_and_split
from slipway.llm.dedup.lines import drop_common_lines
from slipway.llm.dedup.minhash import drop_near_duplicates
from slipway.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, SOURCE_WEIGHTS
from slipway.llm.scoring.quality import filter_by_quality
from slipway.llm.support.rows import row_key_columns, unpack_rows
from slipway.llm.tables import read_table
from slipway.session import build_session
from slipway.sinks.scratch import materialize_and_clean_up, release


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality and toxic documents, using the `labels` table as training data.

    Texts are scored in full, and null or empty texts are dropped. A null source or language is treated as a
    regular value. Rows with a null id are also scored, and duplicate rows are kept or dropped together. Extra
    columns are preserved and empty input is supported.
    """
    labels = read_table(spark, sf_dir, "labels")
    return filter_by_quality(docs, labels, host=col("source"), path=col("lang"))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, keeping them in the document with the largest id.

    No rows are dropped, and null or empty texts are unchanged. Rows with the same id count as one document; rows
    with a null id are not counted. There is no limit on text or line length. `n_chars` is recomputed if present.
    Extra columns are preserved and empty input is supported.
    """
    cleaned = drop_common_lines(_with_row_struct(docs))
    size_columns = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unpack_rows(cleaned, text=col("text"), **size_columns)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingles, similarity >= 0.8), keeping the smallest id in each cluster.

    Long texts are compared without truncation. Rows with no words or a null id never match as near-duplicates,
    but identical rows are still deduplicated. Extra columns are preserved and empty input is supported.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights, then shuffle them.

    Documents are sampled whole, at most three times each; those with no words are excluded. Null sources and ids
    are treated as regular values, and duplicate rows are sampled together. Extra columns are preserved and empty
    input is supported.
    """
    mixed = mix_sources(_with_row_struct(docs), repeating_weights(*SOURCE_WEIGHTS))
    return unpack_rows(mixed.documents, text=col("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each document copy, with its token ids and position in a packed sequence.

    `copy` is a zero-based index over rows with the same id and text; a null id is treated as a regular value.
    Only long texts are split, and a null or empty text yields a single end-of-document token. Extra columns are
    dropped, and empty input produces empty output.
    """
    copy_index = (
        row_number().over(Window.partitionBy("doc_id", "row_hash").orderBy("row_hash"))
        - 1
    )
    numbered = docs.select(*row_key_columns(), "text").withColumn("copy", copy_index)
    pieces = tokenize_and_split(
        numbered, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, keep=["copy"]
    )
    packed = pack(pieces, SEQUENCE_TOKENS).pieces.withColumn("ids_crc32", crc32("ids"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
        "copy",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_dedup", dedup_documents),
    ("source_mix", mix),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the cluster's shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous = (
            materialize_and_clean_up(partial(stage, spark, docs, sf_dir)),
            docs,
        )
        release(previous)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.input).write.parquet(args.output)


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns and nest the rest in a `row` struct to avoid name collisions."""
    row = struct("*").withField("text", lit(""))
    return docs.select("doc_id", "text", "source", row.alias("row"))


if __name__ == "__main__":
    main()
