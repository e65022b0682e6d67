from __future__ import annotations

import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from slipway.llm.cleaning.cover_index import DIFFERENCE_COVER, MODULUS, CoverIndex
from slipway.llm.cleaning.periodic_runs import (
    RunRule,
    collapse_periodic_runs,
    find_runs,
    find_periodic_runs,
)
from slipway.llm.support.arrays import lengths_to_offsets
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import sort_rows, collect_records, collect_sorted_tuples

PHRASES = st.tuples(
    st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 25)
)
REPETITIVE_WORDS = st.builds(
    lambda phrases, n_copies: [
        word for phrase, n_repeats in phrases for word in phrase * n_repeats
    ]
    * n_copies,
    st.lists(PHRASES, max_size=3),
    st.integers(1, 4),
)


def split(text):
    return [word.decode() for word in (text or "").encode().split()]


def brute_force_runs(words, rule=RunRule()):
    """Return (start, length, period) for each run by comparing all words at every candidate period."""
    runs = []
    for period in range(1, len(words) // rule.min_repeats + 1):
        start = 0
        for is_equal, group in groupby(
            a == b for a, b in zip(words, words[period:], strict=False)
        ):
            length = len(list(group)) + period
            if is_equal and length >= max(rule.min_words, rule.min_repeats * period):
                run = words[start : start + length]
                if not any(
                    run[shorter_period:] == run[:-shorter_period]
                    for shorter_period in range(1, period)
                ):
                    runs.append((start, length, period))
            start += length - period
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_runs(words, runs):
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in removed_positions]


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % MODULUS for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(MODULUS))


@settings(deadline=None)
@given(REPETITIVE_WORDS.filter(lambda words: len(words) > 1), st.integers(0, 99))
def test_longest_common_extensions_match_direct_comparison(words, seed):
    rng = random.Random(seed)
    pairs = [rng.sample(range(len(words)), 2) for _ in range(200)]
    actual = CoverIndex(np.array(words)).extension(*np.array(pairs).T)
    assert actual.tolist() == [
        len(commonprefix([words[a:], words[b:]])) for a, b in pairs
    ]


@settings(deadline=None)
@given(
    st.lists(REPETITIVE_WORDS, min_size=1, max_size=3),
    st.builds(RunRule, st.integers(1, 30), st.integers(2, 4)),
)
def test_runs_match_brute_force_and_respect_text_boundaries(texts, rule):
    offsets = lengths_to_offsets(np.array([len(words) for words in texts]))
    actual = find_runs(
        np.array([word for words in texts for word in words], np.int32), offsets, rule
    )
    assert actual.tolist() == [
        [offset + start, length, period]
        for offset, words in zip(offsets, texts, strict=False)
        for start, length, period in brute_force_runs(words, rule)
    ]


def test_edge_case_rows_and_nested_runs_match_brute_force(spark):
    rng = random.Random(3)
    verse = f"{generate_text(rng, 9)} {'la ' * 30}{generate_text(rng, 70)}\n"
    texts = [
        verse * 3,
        verse * 2,
        "go " * 23,
        "go " * 24,
        "go Go " * 12,
        "a " * 30 + "a b " * 20,
        "é\0 🙂 " * 40,
    ]
    rows = [row for row in make_edge_case_documents() if row[0] not in (9, 10)] + list(
        enumerate(texts, 20)
    )
    docs = documents(spark, rows).withColumn("runs", lit("old"))
    result = collapse_periodic_runs(docs)
    assert result.columns == [*docs.columns, "n_removed_words"]

    expected = []
    for doc_id, text, *_ in rows:
        runs = brute_force_runs(split(text))
        remaining_words = remove_runs(split(text), runs)
        expected.append(
            (
                doc_id,
                runs,
                remaining_words if runs else text,
                len(split(text)) - len(remaining_words),
            )
        )
    assert sort_rows(
        (
            doc_id,
            [tuple(run.values()) for run in runs],
            split(text) if runs else text,
            n_removed,
        )
        for doc_id, runs, text, n_removed in collect_sorted_tuples(
            result, "doc_id", "runs", "text", "n_removed_words"
        )
    ) == sort_rows(expected)


def test_preserves_whitespace_around_run(spark):
    docs = documents(spark, [(1, " Title\n\n" + "buy\tnow " * 14 + "buy\tnow\n\nEnd ")])
    assert collect_sorted_tuples(collapse_periodic_runs(docs), "text") == [
        (" Title\n\nbuy\tnow\n\nEnd ",)
    ]


def test_searches_long_texts_without_truncation(spark):
    chapter = " ".join(f"w{i}" for i in range(40_000))
    docs = documents(
        spark,
        [(1, f"Preface {chapter} {chapter} {chapter} w0 End"), (2, "ha " * 300_000)],
    )
    assert collect_sorted_tuples(find_periodic_runs(docs)) == [
        (1, 1, 120_001, 40_000),
        (2, 0, 300_000, 1),
    ]


def test_handles_empty_input_and_null_text(spark):
    assert collect_records(collapse_periodic_runs(documents(spark, []))) == []
    assert collect_sorted_tuples(
        collapse_periodic_runs(documents(spark, [(1, None)])), "text", "runs"
    ) == [(None, [])]


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError):
        RunRule(min_repeats=1)
