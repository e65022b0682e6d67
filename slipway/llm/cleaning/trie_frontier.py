"""Find all word pairs at edit distance 1 by traversing a trie stored as an edge table.

All traversals advance in lockstep: their states are joined with one level of edges at a time.

A single trie would fan out below the root for every word and need one join per letter of the longest word.
However, a single edit affects only one segment of a word. The rest of the word therefore determines a root, and
the trie under that root stores only the segment. This keeps fan-out low and the number of joins independent of
word length. Each pair is searched in one direction: from the longer word, or the one with the smaller letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_xor,
    ceil,
    col,
    concat,
    count,
    explode,
    format_string,
    least,
    left,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    sequence,
    substring,
    when,
    xxhash64,
)

from slipway.operators.skew import salted_join
from slipway.sinks.scratch import materialize, materialize_with_metric, release

SEGMENT_LETTERS = 6


def find_one_edit_pairs(words: DataFrame, depth: int = SEGMENT_LETTERS) -> DataFrame:
    """Return `word_id` and `near_id` once per pair at edit distance 1, given rows of `word_id` and `word`.

    Nodes are identified by 64-bit hashes. Collisions can cause false positives, but never false negatives.

    Args:
        depth: The maximum segment length, which is also the number of joins.
    """
    traversals, traversal_count = _prune_traversals(_build_traversals(words, depth))
    edges = materialize(
        build_trie_edges(traversals.filter(col("spare") == 0)).sortWithinPartitions(
            "level"
        )
    )
    initial_states = traversals.select(
        "word_id",
        "letters",
        "spare",
        lit(0).alias("position"),
        _node_id(lit(0)).alias("node"),
        lit(0).alias("edits"),
    )
    # A level is the number of remaining letters, so shorter segments start later and all traversals end together.
    frontier, state_count = initial_states.limit(0), 0
    for level in range(depth, 0, -1):
        states = frontier.select(*initial_states.columns).union(
            initial_states.filter(_segment_length() == level)
        )
        level_edges = edges.filter(col("level") == level).drop("level")
        next_states = _advance_states(
            salted_join(
                states,
                level_edges,
                ["node"],
                "inner",
                row_count=state_count + traversal_count,
            )
        )
        previous_frontier = frontier
        frontier, state_count = materialize_with_metric(
            next_states if level > 1 else _select_one_edit_matches(next_states)
        )
        release(previous_frontier)
    release(traversals, edges)
    return frontier


def build_trie_edges(segments: DataFrame) -> DataFrame:
    """Build a trie of `letters` per `root`, as edges with `level`, `node`, `letter`, `child` and a leaf's `near_id`."""
    offset = col("read")
    length = F.length("letters")
    return (
        segments.withColumn("read", explode(sequence(lit(0), length - 1)))
        .select(
            (length - offset).alias("level"),
            _node_id(offset).alias("node"),
            _letter_at(offset).alias("letter"),
            _node_id(offset + 1).alias("child"),
            when(offset + 1 == length, col("word_id")).alias("near_id"),
        )
        .distinct()
    )


def _advance_states(states_with_edges: DataFrame) -> DataFrame:
    """Advance each state along its edge on a matching letter, allowing at most one substitution or deletion."""
    position = col("position")
    letter = col("letter")
    length_diff = col("spare")
    is_match = letter == _letter_at(position)
    is_one_edit = when(length_diff == 0, letter > _letter_at(position)).otherwise(
        letter == _letter_at(position + 1)
    )
    return states_with_edges.filter(
        is_match | ((col("edits") == 0) & is_one_edit)
    ).select(
        "word_id",
        "letters",
        "spare",
        (position + when(is_match, 1).otherwise(1 + length_diff)).alias("position"),
        col("child").alias("node"),
        when(is_match, col("edits")).otherwise(1).alias("edits"),
        "near_id",
    )


def _select_one_edit_matches(leaf_states: DataFrame) -> DataFrame:
    """Return the pairs whose terminal state has exactly one edit. An unconsumed letter counts as a deletion."""
    edits = col("edits") + F.length("letters") - col("position")
    return leaf_states.filter(edits == 1).select("word_id", "near_id").distinct()


def _build_traversals(words: DataFrame, depth: int) -> DataFrame:
    """Build each word's traversals: a trie `root` and the `letters` to match from it.

    A word is matched against words of the same length (`spare` = 0) and words one letter shorter (`spare` = 1).
    Segments before the edit are left-aligned (`early`), and those after it are shifted by `spare` (`late`).
    """
    length_diff = col("spare")
    target_length = F.length("word") - length_diff
    segment_pattern = format_string(
        "(?s).{1,%d}", least(lit(depth), ceil(target_length / 2))
    )
    splits = (
        regexp_extract_all(slice_fn("word", target_length), segment_pattern, 0).alias(
            name
        )
        for name, slice_fn in (("early", left), ("late", right))
    )
    segments = (
        words.repartition("word_id")
        .withColumn("spare", explode(lit([0, 1])))
        .filter(target_length > 0)
        .select(
            "word_id",
            "spare",
            target_length.alias("size"),
            posexplode(arrays_zip(*splits)).alias("number", "cut"),
        )
    )
    # Cumulative XORs of the segment hashes compute all of a word's roots in time linear in its length.
    word_window = Window.partitionBy("word_id", "spare")
    running_window = word_window.orderBy("number").rowsBetween(
        Window.unboundedPreceding, 0
    )
    left_hash = xxhash64("number", "cut.early")
    right_hash = xxhash64("number", "cut.late")
    prefix_hash = bit_xor(left_hash).over(running_window).bitwiseXOR(left_hash)
    suffix_hash = (
        bit_xor(right_hash)
        .over(running_window)
        .bitwiseXOR(bit_xor(right_hash).over(word_window))
    )
    return segments.select(
        "word_id",
        "spare",
        concat("cut.early", right("cut.late", length_diff)).alias("letters"),
        xxhash64("size", "number", prefix_hash, suffix_hash).alias("root"),
    )


def _prune_traversals(traversals: DataFrame) -> tuple[DataFrame, int]:
    """Return the traversals whose trie is non-empty and shared with another traversal, and their row count."""
    traversals, row_count = materialize_with_metric(traversals)
    roots = traversals.groupBy("root").agg(
        ((count("*") > 1) & (F.min("spare") == 0)).alias("is_shared")
    )
    pruned_with_count = materialize_with_metric(
        salted_join(
            traversals,
            roots.filter("is_shared").select("root"),
            ["root"],
            "left_semi",
            row_count=row_count,
        )
    )
    release(traversals)
    return pruned_with_count


def _segment_length() -> Column:
    return F.length("letters") - col("spare")


def _node_id(prefix_length: Column) -> Column:
    return xxhash64("root", left("letters", prefix_length))


def _letter_at(position: Column) -> Column:
    return substring("letters", position + 1, 1)
