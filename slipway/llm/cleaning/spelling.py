"""Map rare spelling variants to a much more frequent word at edit distance 1.

find_spelling_variants(count_words(extract_words(docs)))
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    length,
    levenshtein,
    lit,
    log2,
    monotonically_increasing_id,
    reduce,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    substr,
    transform,
    translate,
    when,
)

from slipway.llm.cleaning.trie_frontier import SEGMENT_LETTERS, find_one_edit_pairs
from slipway.llm.support import rows
from slipway.operators.skew import salted_join
from slipway.sinks.scratch import materialize, materialize_with_metric, release

# Regex character class body covering A-Z, a-z and the accented Latin-1 range.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"
# Shorter words are one edit away from too many correctly spelt words.
MIN_LETTERS = 7
_LONG_WORD_LENGTH = 64


def extract_words(
    docs: DataFrame, min_letters: int = MIN_LETTERS, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal run of at least `min_letters` letters, with A-Z lowercased.

    Null or empty texts produce no rows, and duplicate rows are not deduplicated. Other columns are ignored.
    """
    tokens = regexp_extract_all(
        rows.text(), lit(f"[{letters}]{{{max(min_letters, 1)},}}+"), 0
    )
    lowercased = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(rows.doc_id(), explode(tokens).alias("run")).select(
        "doc_id", lowercased.alias("word")
    )


def count_words(
    words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = 2
) -> DataFrame:
    """Return the count `n` of each `word` with at least `min_letters` code points and `min_count` occurrences."""
    counts = (
        words.filter(length("word") >= min_letters)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return counts.filter(col("n") >= min_count)


def find_spelling_variants(
    vocabulary: DataFrame, dominance: int = 10, depth: int = SEGMENT_LETTERS
) -> DataFrame:
    """Return `form`, `root`, `n`, `n_near` and `form_n` for each `word` in a vocabulary with counts `n`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's `form`
    is the most frequent of its `n_near` neighbours, with ties broken by code-point order. It is null unless that
    neighbour is at least `dominance` times as frequent as the word. `root` is the end of the chain of forms.

    Rows without a word or a positive count are dropped, and the counts of duplicate words are summed. Words
    may have any length. Empty input returns no rows, and other columns are ignored.

    Args:
        depth: The depth of the tries used for the neighbour search. Does not affect the result.
    """
    if dominance <= 1 or depth < 1:
        raise ValueError(
            "A form must be more frequent than its variant, and a trie needs a level."
        )
    counts = (
        vocabulary.filter((col("word") != "") & (col("n") > 0))
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    # Materialize the generated ids so that a task retry can't change them.
    words = materialize(counts.withColumn("word_id", monotonically_increasing_id()))
    pairs = find_one_edit_pairs(words, depth)
    is_dominant = -col("best.rarity") >= dominance * col("n")
    forms = materialize(
        words.join(_find_best_neighbours(pairs, words), "word_id", "left").select(
            "word",
            when(is_dominant, col("best.word")).alias("form"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(is_dominant, -col("best.rarity")).alias("form_n"),
        )
    )
    release(words, pairs)
    return forms.join(
        _resolve_roots(forms.select("word", "form").dropna()), "word", "left"
    ).select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _find_best_neighbours(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Verify candidate pairs by edit distance and return each word's `n_near` and `best` neighbour.

    There are no hot keys: a word has at most about 2 * length * alphabet size neighbours.
    """
    neighbours = words.select(
        col("word_id").alias("near_id"),
        col("word").alias("near"),
        col("n").alias("near_n"),
    )
    verified = (
        pairs.join(words, "word_id")
        .join(neighbours, "near_id")
        .filter(_are_edit_neighbours(col("word"), col("near")))
    )
    directed_pairs = (
        struct(
            col(id_col).alias("word_id"),
            (-col(count_col)).alias("rarity"),
            col(word_col).alias("word"),
        )
        for id_col, word_col, count_col in (
            ("word_id", "near", "near_n"),
            ("near_id", "word", "n"),
        )
    )
    return (
        verified.select(inline(array(*directed_pairs)))
        .groupBy("word_id")
        .agg(count("*").alias("n_near"), F.min(struct("rarity", "word")).alias("best"))
    )


def _are_edit_neighbours(left: Column, right: Column) -> Column:
    """Test for edit distance 1. Spark's Levenshtein is quadratic, so strip matching halves from long words first."""

    def strip_common_half(pair: Column, _step: Column) -> Column:
        half = shiftright(least(length(pair[0]), length(pair[1])), 1)
        suffixes = transform(pair, lambda word: substr(word, half + 1))
        prefixes = transform(pair, lambda word: F.left(word, length(word) - half))
        same_prefix, same_suffix = (
            slice_fn(pair[0], half) == slice_fn(pair[1], half)
            for slice_fn in (F.left, F.right)
        )
        return when(same_prefix, suffixes).when(same_suffix, prefixes).otherwise(pair)

    trimmed = reduce(
        sequence(lit(1), log2(length(left)).cast("int")),
        array(left, right),
        strip_common_half,
    )
    distance = when(length(left) < _LONG_WORD_LENGTH, levenshtein(left, right, 1))
    return distance.otherwise(levenshtein(trimmed[0], trimmed[1], 1)) == 1


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` with a `form`. Chains are short because counts grow geometrically."""
    parents = forms.toDF("root", "next")
    roots = forms.toDF("word", "root")
    row_count = None
    while True:
        joined, (row_count, updated_count) = materialize_with_metric(
            salted_join(roots, parents, ["root"], row_count=row_count),
            struct(count("*"), count("next")),
        )
        roots = joined.select("word", coalesce("next", "root").alias("root"))
        if not updated_count:
            return roots
