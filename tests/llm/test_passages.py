"""Test passage deduplication against brute force, and chaining and alignment against naive dynamic programming."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slipway.llm import queries
from slipway.llm.dedup import shared_phrases
from slipway.llm.dedup.chaining import (
    GAP_COST,
    Anchor,
    align,
    compute_chain_scores,
    build_chains,
)
from slipway.llm.dedup.passages import drop_repeated_passages, find_repeated_passages
from slipway.llm.dedup.shared_phrases import (
    CLOSES,
    COMMON,
    OPENS,
    MAX_RARE_OCCURRENCES,
    SHARED,
    Block,
    mark_shared_phrases,
)
from slipway.llm.support.rows import row_key_columns
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    make_edge_case_documents,
    generate_text,
    read_sample_table,
    words_of,
)
from tests.support import sort_rows, collect_records, collect_sorted_tuples


def edit_distance(left: list, right: list) -> int:
    offsets = np.arange(len(right) + 1)
    right_hashes = np.array(list(map(hash, right)))
    row = offsets
    for word in left:
        row = np.append(
            row[0] + 1, np.minimum(row[:-1] + (right_hashes != hash(word)), row[1:] + 1)
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


@given(
    st.lists(
        st.builds(Anchor, st.integers(0, 200), st.integers(0, 200), st.integers(1, 20)),
        max_size=30,
    )
)
@settings(deadline=None, database=None)
def test_fenwick_tree_chain_scores_match_brute_force(anchors):
    anchors, expected = sorted(anchors), []
    for anchor in anchors:
        gains = [0.0]
        for predecessor, score in zip(anchors, expected, strict=False):
            gaps = [
                anchor[side] - predecessor[side] - predecessor.length for side in (0, 1)
            ]
            gains += [score - GAP_COST * sum(gaps)] * (min(gaps) >= 0)
        expected.append(anchor.length + max(gains))
    assert compute_chain_scores(anchors)[0] == pytest.approx(expected)
    assert (
        sorted(anchor for chain in build_chains(anchors) for anchor in chain) == anchors
    )


def test_alignment_reports_exact_edit_distance():
    rng = random.Random(9)
    for _ in range(50):
        flanks, middle = [generate_text(rng, 60) for _ in range(2)], generate_text(
            rng, 10
        )
        source, copy = (
            f"{prefix} {middle} {suffix}".split()
            for prefix, suffix in (
                flanks,
                [apply_random_edits(rng, flank, 4) for flank in flanks],
            )
        )
        start = next(
            pos for pos in range(len(copy)) if copy[pos : pos + 10] == middle.split()
        )
        (alignment,) = align(copy, source, [Anchor(start, 60, 10)], 0.2)
        assert alignment.end - alignment.start >= 100
        aligned_spans = (
            copy[alignment.start : alignment.end],
            source[alignment.source_start : alignment.source_end],
        )
        assert alignment.edits == edit_distance(*aligned_spans)


def test_phrase_flags_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(shared_phrases, "BLOCK_TEXT_BYTES", 400)
    rng = random.Random(10)
    contexts = defaultdict(list)
    lines = [generate_text(rng, size) for size in (1, 2, 3, 5, 8)]
    texts = [
        words_of(" ".join(rng.choices([*lines, generate_text(rng, 4)], k=i % 6)))
        for i in range(80)
    ]
    for words in texts:
        for pos in range(len(words) - 2):
            contexts[tuple(words[pos : pos + 3])].append(
                (words[pos - 1 : pos] if pos else [], words[pos + 3 : pos + 4])
            )

    def expected_flags(phrase: list[str]) -> int:
        prev_words, next_words = zip(*contexts[tuple(phrase)], strict=True)
        opens, closes = (
            not all(side[0] and word == side[0] for word in side)
            for side in (prev_words, next_words)
        )
        flags = (
            SHARED
            | COMMON * (len(prev_words) > MAX_RARE_OCCURRENCES)
            | OPENS * opens
            | CLOSES * closes
        )
        return int(flags) * (len(prev_words) > 1)

    docs = documents(spark, enumerate(map(" ".join, texts))).select(
        *row_key_columns(), "text"
    )
    (blocks_df, n_tasks), actual_flags = mark_shared_phrases(docs, 3, gap=1), {}
    for row in collect_records(blocks_df):
        block = Block.of(row)
        flags = block.flags(block.phrases(3), row["marks"])
        for doc_id, doc_offset in zip(block.doc_ids, block.firsts, strict=True):
            actual_flags.update(
                ((doc_id, pos), flags[doc_offset + pos])
                for pos in range(len(texts[doc_id]))
            )
    assert n_tasks > 1
    for doc_id, words in enumerate(texts):
        assert all(
            actual_flags.get((doc_id, pos), 0) == expected_flags(words[pos : pos + 3])
            for pos in range(len(words) - 2)
        )


def test_removes_exact_fuzzy_and_reordered_passages_but_keeps_short_ones(spark):
    def make_words(prefix: str, count: int) -> list[str]:
        return [f"{prefix}{i}" for i in range(count)]

    at_threshold = make_words("p", 50)
    below_threshold = make_words("q", 49)
    long_passage = make_words("r", 200)
    fuzzy_copy = [
        word if pos % 20 != 10 else "changed"
        for pos, word in enumerate(long_passage)
        if pos != 100
    ]
    parts_by_doc = {
        1: [at_threshold, ["and"], below_threshold, ["or"], long_passage],
        2: [["Before:\n"], at_threshold, ["\tafter"]],
        3: [["only"], below_threshold, ["here"]],
        4: [fuzzy_copy],
        5: [long_passage, make_words("own", 30), at_threshold],
        6: [long_passage[:100], make_words("inserted", 12), long_passage[100:]],
        7: [make_words("clean", 300)],
        **{doc_id: [[f"copy{doc_id}"], at_threshold] for doc_id in range(100, 400)},
    }
    texts = {
        doc_id: " ".join(word for part in parts for word in part)
        for doc_id, parts in parts_by_doc.items()
    }
    result = {
        row["doc_id"]: row
        for row in collect_records(
            drop_repeated_passages(documents(spark, texts.items()))
        )
    }

    def get_spans(doc_id: int) -> list[tuple]:
        return [tuple(passage.values()) for passage in result[doc_id]["passages"]]

    assert all(
        (result[doc_id]["text"], get_spans(doc_id)) == (texts[doc_id], [])
        for doc_id in (1, 3, 7)
    )
    assert (result[2]["text"], get_spans(2)) == (
        "Before:\n after",
        [(1, 51, 1, 0, 50, 0)],
    )
    assert (result[4]["text"], get_spans(4)) == ("", [(0, 199, 1, 101, 301, 11)])
    assert get_spans(5) == [(0, 200, 1, 101, 301, 0), (230, 280, 1, 0, 50, 0)]
    assert get_spans(6) == [(0, 212, 1, 101, 301, 12)]
    assert all(
        (result[doc_id]["text"], result[doc_id]["n_removed_words"])
        == (f"copy{doc_id} ", 50)
        for doc_id in range(100, 400)
    )


def test_fully_removes_duplicate_of_single_word_run(spark):
    result = drop_repeated_passages(
        documents(spark, [(1, "the " * 60_000), (2, "the " * 60_000)])
    )
    assert collect_sorted_tuples(result, "doc_id", "n_removed_words") == [
        (1, 0),
        (2, 60_000),
    ]


def test_short_word_run_does_not_mask_later_long_runs(spark):
    runs = [
        (doc_id, "spam " * n_repeats)
        for doc_id, n_repeats in enumerate([40, 50, 173, 49, 50], 1)
    ]
    result = drop_repeated_passages(documents(spark, runs))
    assert collect_sorted_tuples(result, "doc_id", "n_removed_words") == [
        (1, 0),
        (2, 0),
        (3, 173),
        (4, 0),
        (5, 50),
    ]


def test_short_fragments_do_not_mask_later_duplicates(spark):
    notice = [f"n{i}" for i in range(55)]
    phrase = ["tick", "tock"]
    texts = [
        notice[:49],
        notice[6:],
        notice,
        notice,
        notice,
        phrase * 24,
        phrase * 30,
        phrase * 70,
    ]
    result = drop_repeated_passages(documents(spark, enumerate(map(" ".join, texts))))
    assert collect_sorted_tuples(result, "doc_id", "n_removed_words") == list(
        enumerate([0, 0, 0, 55, 55, 0, 0, 140])
    )


def test_finds_all_repeated_windows_in_boilerplate_texts(spark, monkeypatch):
    monkeypatch.setattr(shared_phrases, "BLOCK_TEXT_BYTES", 10_000)
    rng = random.Random(11)
    lines = [generate_text(rng, size) for size in (7, 13, 20, 31)] + [
        "la " * 23,
        "tick tock " * 9,
    ]
    texts = [" ".join(rng.choices(lines, k=8)) for _ in range(150)]
    detected_positions = set()
    first_doc_by_window = {}
    repeated_positions = set()
    for row in collect_records(
        find_repeated_passages(
            documents(spark, rng.sample(list(enumerate(texts)), 150))
        )
    ):
        detected_positions.update(
            (row["doc_id"], pos) for pos in range(row["start"], row["end"])
        )
    for doc_id, words in enumerate(map(str.split, texts)):
        for start in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[start : start + 50]), doc_id)
                < doc_id
            ):
                repeated_positions.update(
                    (doc_id, pos) for pos in range(start, start + 50)
                )
    assert repeated_positions and not repeated_positions - detected_positions


def test_finds_near_duplicates_with_frequent_edits(spark):
    texts, expected = [], []
    for edit_interval in (6, 7, 8, 10):
        for source_sep, copy_sep in (
            (" old ", " new "),
            (" old ", " "),
            (" ", " new "),
        ):
            source_id = len(texts)
            runs = [
                " ".join(
                    f"w{source_id}.{run}.{pos}" for pos in range(edit_interval - 1)
                )
                for run in range(10)
            ]
            texts += [source_sep.join(runs), copy_sep.join(runs)]
            expected.append((source_id + 1, 0, len(texts[-1].split()), source_id, 9))
    passages_df = find_repeated_passages(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(
        passages_df, "doc_id", "start", "end", "source_id", "edits"
    ) == sort_rows(expected)


def test_extends_single_seed_to_full_passage(spark):
    source = [f"w{i}" for i in range(59)]
    copy = ["changed" if pos % 6 == 5 else word for pos, word in enumerate(source)]
    # The two excerpts hold the first occurrence of every seed except the one at position 0.
    texts = [source[1:35], source[25:], source, copy]
    passages_df = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_sorted_tuples(passages_df) == [(3, 0, 59, 2, 0, 59, 9)]


@pytest.mark.parametrize("copies", [1, 40], ids=["rare seeds", "common seeds"])
def test_excerpts_covering_source_do_not_mask_near_duplicates(spark, copies):
    texts, expected = [], []
    for prefix, edit_interval in (("a", 25), ("b", 10)):
        source = [f"{prefix}{i}" for i in range(200)]
        excerpts = [source[start : start + 40] for start in range(0, 170, 27)] * copies
        texts += [
            *excerpts,
            source,
            [
                "changed" if pos % edit_interval == edit_interval - 1 else word
                for pos, word in enumerate(source)
            ],
        ]
        expected += [0] * len(excerpts) + [0, 199]
    result = drop_repeated_passages(documents(spark, enumerate(map(" ".join, texts))))
    assert collect_sorted_tuples(result, "doc_id", "n_removed_words") == sort_rows(
        enumerate(expected)
    )


def best_local_alignment(words: list[str], source: list[str]) -> range:
    """Return the positions in `words` covered by the best Smith-Waterman local alignment.

    Each aligned word in either text scores 1, and each edit costs 10.
    """
    row = [(0, 0)] * (len(source) + 1)
    best = (0, 0, 0)
    for end, word in enumerate(words, 1):
        prev_row, row = row, [(0, end)]
        for pos, source_word in enumerate(source):
            transitions = [
                (prev_row[pos], 2 if word == source_word else -8),
                (prev_row[pos + 1], -9),
                (row[pos], -9),
            ]
            row.append(
                max(
                    (0, end),
                    *((score + gain, start) for (score, start), gain in transitions),
                )
            )
            best = max(best, (*row[-1], -end))
    return range(best[1], -best[2])


def test_near_duplicates_after_fragments_match_all_pairs_alignment(spark):
    rng, texts = random.Random(12), []

    def make_text_with_excerpt(source: list[str], size: int, n_edits: int) -> list[str]:
        start = rng.randint(0, len(source) - size)
        excerpt = apply_random_edits(
            rng, " ".join(source[start : start + size]), n_edits
        )
        return f"{generate_text(rng, 4)} {excerpt} {generate_text(rng, 4)}".split()

    for _ in range(3):
        source = generate_text(rng, 110).split()
        texts += [
            make_text_with_excerpt(source, rng.randint(25, 40), 0) for _ in range(8)
        ]
        texts += [
            source,
            *(
                make_text_with_excerpt(source, size, rng.randint(2, size // 7))
                for size in (56, 64, 80, 100)
            ),
        ]
    detected_positions = defaultdict(set)
    for row in collect_records(
        find_repeated_passages(documents(spark, enumerate(map(" ".join, texts))))
    ):
        detected_positions[row["doc_id"]].update(range(row["start"], row["end"]))
        copy = texts[row["doc_id"]][row["start"] : row["end"]]
        source = texts[row["source_id"]][row["source_start"] : row["source_end"]]
        assert len(copy) >= 50 and edit_distance(copy, source) <= row["edits"] < 0.1 * (
            len(copy) + len(source)
        )

    alignments = [
        (doc_id, best_local_alignment(words, source))
        for doc_id, words in enumerate(texts)
        for source in texts[:doc_id]
    ]
    passages = [(doc_id, span) for doc_id, span in alignments if len(span) >= 50]
    assert len({doc_id for doc_id, _ in passages}) >= 10
    assert all(detected_positions[doc_id].issuperset(span) for doc_id, span in passages)


def test_fully_removes_near_duplicate_of_periodic_text(spark):
    rng, texts = random.Random(13), []
    for period in (1, 3, 7):
        source = [f"p{period}.{pos % period}" for pos in range(4_000)]
        edit_positions = set(range(10, 3_990, 20)).union(
            rng.sample(range(20, 3_980), 40)
        )
        texts += [
            source,
            [
                f"x{period}.{pos}" if pos in edit_positions else word
                for pos, word in enumerate(source)
            ],
        ]
    result = drop_repeated_passages(documents(spark, enumerate(map(" ".join, texts))))
    assert collect_sorted_tuples(result, "doc_id", "n_removed_words") == list(
        enumerate([0, 4_000] * 3)
    )


def test_dense_boundary_edits_do_not_trim_passage_below_min_length(spark):
    texts = []
    cases = [
        ("a", 50, (3, 46)),
        ("b", 200, range(4, 195, 5)),
        ("c", 49, (3, 45)),
        ("d", 50, (1, 3, 47, 48)),
    ]
    # In the last case, a single matching word after four edits is treated as coincidental.
    for prefix, size, edit_positions in [*cases, ("e", 50, range(45, 49))]:
        source = [f"{prefix}{i}" for i in range(size)]
        texts += [
            source,
            [
                "changed" if pos in edit_positions else word
                for pos, word in enumerate(source)
            ],
        ]
    result = drop_repeated_passages(documents(spark, enumerate(map(" ".join, texts))))
    assert collect_sorted_tuples(result, "doc_id", "n_removed_words") == list(
        enumerate([0, 50, 0, 200, 0, 0, 0, 50, 0, 0])
    )


def test_higher_max_edit_rate_uses_shorter_seeds(spark):
    source = [f"w{i}" for i in range(23)]
    copy = ["changed" if pos % 4 == 3 else word for pos, word in enumerate(source)]
    docs = documents(spark, enumerate(map(" ".join, [source, copy])))
    assert collect_sorted_tuples(
        find_repeated_passages(docs, min_words=20, max_edit_rate=0.3)
    ) == [(1, 0, 23, 0, 0, 23, 5)]


def test_preserves_other_columns_of_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_documents())
    result = drop_repeated_passages(docs)
    expected = [
        (doc_id, "" if doc_id in (6, 7, 10) else text)
        for doc_id, text, _ in make_edge_case_documents()
    ]
    assert collect_sorted_tuples(result, "doc_id", "text") == sort_rows(expected)
    assert collect_sorted_tuples(
        result.drop("text", "n_passages", "n_removed_words", "passages")
    ) == collect_sorted_tuples(docs.drop("text"))
    assert collect_sorted_tuples(find_repeated_passages(documents(spark, []))) == []


def test_passage_dedup_query_removes_all_repeated_windows_without_false_positives(
    spark, small_dir
):
    texts = {
        doc_id: words_of(text)
        for doc_id, text in sorted(
            read_sample_table(small_dir, "documents", "doc_id", "text")
        )
    }
    first_doc_by_window = {}
    repeated_positions = defaultdict(set)
    for doc_id, words in texts.items():
        for pos in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(
                    hash(tuple(words[pos : pos + 50])), doc_id
                )
                < doc_id
            ):
                repeated_positions[doc_id].update(range(pos, pos + 50))

    assert repeated_positions
    for row in collect_records(queries.passage_dedup(spark, small_dir)):
        removed_positions = {
            pos
            for passage in row["passages"]
            for pos in range(passage["start"], passage["end"])
        }
        assert (
            removed_positions >= repeated_positions[row["doc_id"]]
            and len(removed_positions) == row["n_removed_words"]
        )
        assert words_of(row["text"]) == [
            word
            for pos, word in enumerate(texts[row["doc_id"]])
            if pos not in removed_positions
        ]
        for start, end, source_id, source_start, source_end, edits in map(
            dict.values, row["passages"]
        ):
            copy = texts[row["doc_id"]][start:end]
            source = texts[source_id][source_start:source_end]
            assert source_id < row["doc_id"] and len(copy) >= 50
            assert (
                edit_distance(copy, source) <= edits < 0.2 * max(len(copy), len(source))
            )
