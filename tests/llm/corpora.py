"""Small test corpora and reference implementations for the operators. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import Record, make_df

SYLLABLES = ["ka", "lo", "mi", "nu", "pe", "ra", "si", "tö", "va", "ze", "bé", "do"]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "row_hash",
    "id",
    "label",
    "count",
    "size",
    "length",
    "start",
    "item",
    "lines",
    "a.b",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = rng.choice(
            [[], [f"x{rng.random()}"], [f"y{rng.random()}"]]
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None, str | None]]:
    """Return (doc_id, text, source) rows covering nulls, empty and very long texts, ties and duplicates."""
    rng = random.Random(0)
    shared_text = generate_text(rng, 70)
    long_text = "\n".join(generate_text(rng, 100) for _ in range(300))
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\v\f", "a"),
        (4, "One", "b"),
        (5, "oNE\n", "b"),
        (6, shared_text, "a"),
        (6, shared_text, "a"),
        (7, shared_text.upper().replace("Ö", "ö").replace("É", "é"), None),
        (-8, shared_text, "É"),
        (None, shared_text, "b"),
        (None, None, None),
        (9, long_text, "c"),
        (10, f"{long_text}\n{shared_text}", "c"),
        (11, "Ünï code 漢字 　 🙂\0 <|endoftext|>  it's  end  ", "b"),
        (12, "x" * 20_000, "a"),
        (2**63 - 1, generate_text(rng, 30), "a"),
        (2**63 - 1, generate_text(rng, 40), "a"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding columns that collide with internal names."""
    padded_rows = [(*row, "a")[:3] for row in rows]
    docs_df = make_df(spark, "doc_id long, text string, source string", padded_rows)
    return docs_df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_sample_table(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def run_duckdb_query(data_dir: str, sql: str) -> list[Record]:
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def tokenizer_file(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def _load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file()))


def token_ids(text: str | None) -> list[int]:
    return _load_tokenizer().encode(text or "", add_special_tokens=False).ids
