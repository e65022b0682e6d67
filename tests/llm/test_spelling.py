from __future__ import annotations

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from pyspark.sql.functions import lit

from slipway.llm.cleaning.spelling import (
    count_words,
    extract_words,
    find_spelling_variants,
)
from slipway.llm.cleaning.trie_frontier import find_one_edit_pairs, build_trie_edges
from tests.llm.corpora import documents, lowercase_ascii, make_edge_case_documents
from tests.support import make_df, sort_rows, collect_records, collect_sorted_tuples


def is_one_edit_apart(left, right):
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def brute_force_corrections(counts, min_count_ratio=10):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    candidates = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbors.items()
        if others
    }
    corrections = {
        word: target
        for word, target in candidates.items()
        if counts[target] >= min_count_ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sort_rows(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def generate_similar_words(seed, count):
    """Generate synthetic words over a small alphabet, many at edit distance 1 from each other."""
    rng = random.Random(seed)
    words = ["a", "ab", "abéab", "a🙂béabbaéabéaabab"]
    while len(set(words)) < count:
        word = rng.choice(words)
        pos = rng.randint(0, len(word))
        words.append(
            word[:pos] + rng.choice(["", *"abé🙂"]) + word[pos + rng.randint(0, 1) :]
            or "b"
        )
    return sorted(set(words))


def make_vocabulary_df(spark, rows):
    return make_df(spark, "word string, n long", rows)


@pytest.mark.parametrize("depth", [1, 3, 6])
def test_trie_frontier_finds_each_one_edit_pair_exactly_once(spark, depth):
    words = generate_similar_words(depth, 400)
    pairs = find_one_edit_pairs(
        make_df(spark, "word_id long, word string", enumerate(words)), depth
    )
    expected = [
        (a, b)
        for b in range(len(words))
        for a in range(b)
        if is_one_edit_apart(words[a], words[b])
    ]
    assert sorted(
        tuple(sorted(pair)) for pair in collect_sorted_tuples(pairs)
    ) == sorted(expected)


def test_segments_with_common_prefix_share_trie_edges(spark):
    segments = make_df(
        spark,
        "word_id long, root long, letters string",
        [(1, 0, "tide"), (2, 0, "tidy"), (3, 0, "toad")],
    )
    assert Counter(
        level for (level,) in collect_sorted_tuples(build_trie_edges(segments), "level")
    ) == {4: 1, 3: 2, 2: 2, 1: 3}


def test_spelling_variants_match_brute_force(spark, either_way):
    rng = random.Random(4)
    counts = {
        word: rng.choice([1, 2, 10, 20, 200, 2_000, 20_000])
        for word in generate_similar_words(4, 250)
    }
    assert collect_sorted_tuples(
        find_spelling_variants(make_vocabulary_df(spark, counts.items()), depth=3)
    ) == brute_force_corrections(counts)


def test_corrections_use_frequency_break_ties_and_resolve_chains(spark):
    # The misspellings are synthetic test data.
    rows = [
        ("harbour", 150),
        ("harbour", 50),
        ("harbor", 20),
        ("harbr", 2),
        ("mooring", 30),
        ("moorinä", 30),
    ]
    rows += [
        ("moorin", 3),
        ("mooringg", 4),
        ("anchor", 1),
        (None, 9),
        ("", 9),
        ("anchors", None),
        ("anchora", 0),
    ]
    result = find_spelling_variants(
        make_vocabulary_df(spark, rows).withColumns({"root": lit(1), "word_id": lit(1)})
    )
    assert collect_sorted_tuples(result) == sort_rows(
        [
            ("harbour", None, "harbour", 200, 1, None),
            ("harbor", "harbour", "harbour", 20, 2, 200),
            ("harbr", "harbor", "harbour", 2, 1, 20),
            ("mooring", None, "mooring", 30, 3, None),
            ("moorinä", None, "moorinä", 30, 2, None),
            ("moorin", "mooring", "mooring", 3, 2, 30),
            ("mooringg", None, "mooringg", 4, 1, None),
            ("anchor", None, "anchor", 1, 0, None),
        ]
    )


def test_handles_edge_case_documents_and_very_long_words(spark):
    rows = [row for row in make_edge_case_documents() if row[0] not in (9, 10)]
    long_words = ["x" * 20_000] * 20 + [
        "x" * 19_999,
        "x" * 7_000 + "y" + "x" * 12_999,
    ] * 2
    base_word = "".join(random.Random(5).choices("abé", k=100))
    long_words += [
        base_word[:pos] + edit + base_word[pos + 1 :]
        for pos in (0, 49, 50, 99)
        for edit in ("", "z", "zz")
    ] * 2
    rows += [
        (20, " ".join(long_words), "a"),
        (21, "ÉCLUSIER,Éclusier7éclusier_éclusier", "a"),
    ]
    raw_counts = Counter(
        word
        for _, text, _ in rows
        for word in re.findall("[A-Za-zÀ-ÿ]+", lowercase_ascii(text))
    )
    counts = {word: n for word, n in raw_counts.items() if len(word) >= 7 and n >= 2}
    assert collect_sorted_tuples(
        find_spelling_variants(count_words(extract_words(documents(spark, rows))))
    ) == brute_force_corrections(counts)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(
            find_spelling_variants(
                count_words(extract_words(documents(spark, []))), depth=2
            )
        )
        == []
    )


def test_rejects_dominance_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError):
        find_spelling_variants(make_vocabulary_df(spark, []), dominance=1)
