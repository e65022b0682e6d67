"""Edit-distance similarity join that finds every match without comparing all pairs.

Two strings within k edits become equal after deleting at most k characters from each, so short strings
are indexed by all their deletion variants. The variants span the whole string, so they stay selective
even when thousands of names share a surname.

Long strings have too many variants and are split into k + 2 segments instead. At least two segments appear
unchanged in any similar string, shifted by preceding insertions and deletions. One side is indexed by
every pair of segments, and the other probes every position at which those segments could appear.

Only strings that share a signature are compared, and skewed signatures are spread across tasks.

With two edits a typical name has over a hundred signatures, so they only pay off for large groups. Keys
small enough for one task, by default up to a thousand strings per side, are compared pairwise.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    flatten,
    floor,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    transform,
    xxhash64,
)

from slipway.operators.skew import (
    find_skewed_join_keys,
    salted_join,
    shuffled_join,
    tiled_join,
)
from slipway.sinks.scratch import materialize

SHORT_TEXT = 40
_SIGNATURE_COL = "_signature"


def find_similar_pairs(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_col: str,
    right_col: str,
    max_edits: int,
) -> DataFrame:
    """Return distinct row pairs with equal `key` and text within `max_edits`, with their edit `distance`.

    An edit inserts, deletes or replaces one code point. Only the key columns may occur on both sides.
    Each side is read several times, so materialize it first if it is expensive to compute.
    """

    def join_on_signatures(*sides: DataFrame) -> DataFrame:
        return generate_candidate_pairs(
            *sides, key, left_col, right_col, max_edits
        ).drop(_SIGNATURE_COL)

    skewed_keys, skewed_key_count = find_skewed_join_keys(left, right, key)
    if not key:
        pairs = join_on_signatures(left, right)
    elif skewed_key_count:
        non_skewed_sides = (
            salted_join(df, skewed_keys, key, "left_anti") for df in (left, right)
        )
        skewed_sides = (
            materialize(salted_join(df, skewed_keys, key, "left_semi"))
            for df in (left, right)
        )
        pairs = shuffled_join(*non_skewed_sides, key).unionByName(
            join_on_signatures(*skewed_sides)
        )
    else:
        pairs = shuffled_join(left, right, key)
    return (
        pairs.withColumn("distance", levenshtein(left_col, right_col, max_edits))
        .filter(col("distance") >= 0)
        .distinct()
    )


def generate_candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_col: str,
    right_col: str,
    max_edits: int,
) -> DataFrame:
    """Return the pairs that `find_similar_pairs` compares in large groups, once per matching `_signature`."""
    segment_count = max_edits + 2
    layouts = list(_iter_segment_layouts(segment_count))

    def with_signatures(
        df: DataFrame, text_col: str, margin: int, side_layouts: list[list[int]]
    ) -> DataFrame:
        short_df = _explode_deletion_signatures(
            df.filter(length(text_col) <= SHORT_TEXT + margin), text_col, max_edits
        )
        return short_df.union(
            _explode_segment_signatures(
                df.filter(length(text_col) > SHORT_TEXT - margin),
                text_col,
                segment_count,
                side_layouts,
            )
        )

    probes = with_signatures(left, left_col, 0, layouts)
    indexed = with_signatures(
        right,
        right_col,
        max_edits,
        [layout for layout in layouts if not any(layout[2:])],
    )
    return tiled_join(probes, indexed, [*key, _SIGNATURE_COL])


def _explode_deletion_signatures(
    df: DataFrame, text_col: str, max_edits: int
) -> DataFrame:
    """Explode each row into one hash per variant of its text with up to `max_edits` characters deleted."""

    def delete_at_most_one_char(variant: Column) -> Column:
        positions = sequence(lit(1), length(variant) + 1)
        return transform(
            positions, lambda position: overlay(variant, lit(""), position, 1)
        )

    variants = array(text_col)
    for _ in range(max_edits):
        variants = array_distinct(flatten(transform(variants, delete_at_most_one_char)))
    return df.withColumn(_SIGNATURE_COL, explode(variants)).withColumn(
        _SIGNATURE_COL, xxhash64(_SIGNATURE_COL)
    )


def _iter_segment_layouts(segment_count: int) -> Iterator[list[int]]:
    """Yield the indices of two unchanged segments, the shift of each, and the total length change.

    The two can always be chosen so that no gap before, between or after them has more edits than segments.
    """
    for first, second in combinations(range(segment_count), 2):
        gap_sizes = (first, second - first - 1, segment_count - second - 1)
        for length_deltas in product(*(range(-size, size + 1) for size in gap_sizes)):
            yield [first, second, *accumulate(length_deltas)]


def _explode_segment_signatures(
    df: DataFrame, text_col: str, segment_count: int, layouts: list[list[int]]
) -> DataFrame:
    """Explode each row into one hash per layout, covering the two segments and their positions."""
    first, second, first_shift, second_shift, length_delta = (
        col("_layout")[i] for i in range(5)
    )
    indexed_length = length(text_col) - length_delta

    def get_segment(index: Column, shift: Column) -> Column:
        start, end = (
            floor(indexed_length * i / segment_count).cast("int")
            for i in (index, index + 1)
        )
        return substring(text_col, start + shift + 1, end - start)

    signature = xxhash64(
        indexed_length,
        first,
        second,
        get_segment(first, first_shift),
        get_segment(second, second_shift),
    )
    with_layouts = df.withColumn("_layout", explode(lit(layouts)))
    return with_layouts.withColumn(_SIGNATURE_COL, signature).drop("_layout")
