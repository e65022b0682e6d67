"""Test PPM against a reference coder with explicit escapes and exclusions, and the unigram model against word counts."""

from __future__ import annotations

import math
import random
import statistics
import zlib
from collections import Counter, defaultdict

import pytest

from slipway.llm import queries
from slipway.llm.scoring.ppm import BEFORE_START, END, PpmModel
from slipway.llm.scoring.unigram import UnigramModel
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_table,
    words_of,
)
from tests.support import sort_rows, collect_records, collect_sorted_tuples


class ReferencePpm:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, byte in self.steps(text):
                for start in range(order + 1):
                    self.followers[context[start:]][byte] += 1

    def steps(self, text: str | None) -> list[tuple[bytes, int]]:
        data = BEFORE_START * self.order + " ".join(words_of(text)).encode() + END
        return [
            (data[pos - self.order : pos], data[pos])
            for pos in range(self.order, len(data))
        ]

    def chance(self, context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(context[start:]):
                discounted_counts = {
                    symbol: count - 0.5
                    for symbol, count in counts.items()
                    if symbol not in excluded
                }
                total = sum(discounted_counts.values()) + len(counts) / 2
                if byte in discounted_counts:
                    return escape_prob * discounted_counts[byte] / total
                escape_prob *= len(counts) / 2 / total
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        return sum(
            count * math.log10(self.chance(*ngram))
            for ngram, count in Counter(self.steps(text)).items()
        )


def compute_baseline_scores(
    train_texts: list[str | None], rows: list[tuple]
) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    denominator = counts.total() + len(counts) + 1
    results = []
    for doc_id, text, *_ in rows:
        freqs = [counts[token] for token in [*words_of(text), None]]
        results.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                sum(math.log10((n + 1) / denominator) for n in freqs),
            )
        )
    return approx_rows(results)


def approx_rows(rows: list[tuple]) -> list[tuple]:
    return [(*row[:-1], pytest.approx(row[-1])) for row in sort_rows(rows)]


def test_reference_ppm_probabilities_sum_to_one():
    reference = ReferencePpm(["abracadabra", "a cab"], 2)
    for context in (b"ab", b"ca", b"zz", b"za"):
        assert sum(
            reference.chance(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "head_items"), [(5, 10**6), (2, 100), (6, 0)])
def test_ppm_scores_match_reference_on_edge_cases(spark, order, head_items):
    rng = random.Random(11)
    train_texts = [
        None,
        "",
        "One oNe\tone",
        "漢字",
        *(generate_text(rng, 60) for _ in range(40)),
    ]
    reference = ReferencePpm(train_texts, order)
    model = PpmModel.train(documents(spark, enumerate(train_texts)), order)
    scored_df = model.score(documents(spark, make_edge_case_documents()), head_items)
    assert collect_sorted_tuples(scored_df, "doc_id", "score") == approx_rows(
        [
            (doc_id, reference.score(text))
            for doc_id, text, _ in make_edge_case_documents()
        ]
    )


def test_ppm_trained_on_empty_corpus_scores_eight_bits_per_byte(spark):
    empty_df = documents(spark, [])
    model = PpmModel.train(empty_df)
    assert collect_sorted_tuples(
        model.score(documents(spark, [(1, "Some text")])), "bits_per_byte"
    ) == approx_rows([(8,)])
    assert collect_sorted_tuples(model.score(empty_df)) == []


@pytest.mark.parametrize("trained_on", [0, 9])
def test_unigram_scores_match_reference(spark, trained_on):
    rows = make_edge_case_documents()
    scored_df = UnigramModel.train(documents(spark, rows[:trained_on])).score(
        documents(spark, rows), head_items=5
    )
    expected = compute_baseline_scores([text for _, text, _ in rows[:trained_on]], rows)
    assert (
        collect_sorted_tuples(scored_df, "doc_id", "n_tokens", "n_known", "score")
        == expected
    )


def test_query_holds_out_one_seventh_of_documents_and_compresses_them(spark, small_dir):
    rows = read_sample_table(small_dir, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_texts = [text for doc_id, text in rows if doc_id not in held_out_ids]
    scored_df = queries.ppm_scores(spark, small_dir)
    assert collect_sorted_tuples(
        scored_df, "doc_id", "n_tokens", "n_known", "base_score"
    ) == compute_baseline_scores(train_texts, rows)
    assert set(collect_sorted_tuples(scored_df, "train_tokens")) == {
        (sum(len(words_of(text)) + 1 for text in train_texts),)
    }

    held_out_rows = collect_records(scored_df.filter("held_out"))
    assert {row["doc_id"] for row in held_out_rows} == held_out_ids
    assert statistics.median(row["bits_per_byte"] for row in held_out_rows) < 2.5
