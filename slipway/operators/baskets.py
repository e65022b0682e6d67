"""Frequent item pair mining for market basket analysis.

This is an overlap join with a prefix filter. If two items share at least two baskets, one of those is
not the largest basket of either item. Candidate generation can therefore skip each item's largest
basket, as well as all infrequent items. This avoids expanding a very large basket into pairs: it is
only probed afterwards for candidate pairs generated from other baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from slipway.operators.skew import salted_join
from slipway.sinks.scratch import materialize, materialize_with_metric

ITEMS_PER_TILE = 128


def find_frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur in at least `min_baskets` baskets.

    `basket_items` has the non-null columns `basket` and `item`. The result has the exact
    co-occurrence count (`together`), each item's basket count, and the pair's `lift`.
    """
    if min_baskets < 2:
        raise ValueError(
            "A pair must share at least two baskets to be worth reporting."
        )
    basket_items, row_count = materialize_with_metric(
        basket_items.select("basket", "item").distinct()
    )
    sizes, basket_count = materialize_with_metric(
        basket_items.groupBy("basket").agg(count("*").alias("size"))
    )
    candidate_items = materialize(
        _get_candidate_items(basket_items, sizes, min_baskets, row_count)
    )
    pairs = _count_pair_support(
        _generate_candidate_pairs(candidate_items), basket_items
    )
    support_product = col("a.baskets").cast("double") * col("b.baskets")
    return pairs.filter(col("together") >= min_baskets).select(
        col("a.item").alias("item_a"),
        col("b.item").alias("item_b"),
        "together",
        col("a.baskets").alias("baskets_a"),
        col("b.baskets").alias("baskets_b"),
        (col("together").cast("double") * basket_count / support_product).alias("lift"),
    )


def _get_candidate_items(
    basket_items: DataFrame, sizes: DataFrame, min_baskets: int, row_count: int
) -> DataFrame:
    """Return each frequent item with its `baskets` count, once per basket except its `largest`."""
    with_sizes = salted_join(basket_items, sizes, ["basket"], row_count=row_count)
    frequent_items = (
        with_sizes.groupBy("item")
        .agg(
            count("*").alias("baskets"),
            F.max(struct("size", "basket")).alias("largest"),
        )
        .filter(col("baskets") >= min_baskets)
    )
    return (
        salted_join(
            with_sizes,
            frequent_items,
            ["item"],
            "inner",
            row_count=row_count,
            measured_on=basket_items,
        )
        .filter(col("basket") != col("largest.basket"))
        .select("basket", "size", struct(*frequent_items.columns).alias("proposer"))
    )


def _generate_candidate_pairs(candidate_items: DataFrame) -> DataFrame:
    """Return candidate pairs `a` and `b` with their `count`, tiling large baskets across tasks."""
    tile_count = ceil(col("size") / ITEMS_PER_TILE)
    tile_id = pmod(xxhash64("proposer.item"), tile_count)
    all_tile_ids = explode(sequence(lit(0), tile_count - 1))
    left = candidate_items.select(
        "basket", tile_id.alias("tile"), col("proposer").alias("a")
    )
    right = candidate_items.select(
        "basket", all_tile_ids.alias("tile"), col("proposer").alias("b")
    )
    return (
        left.join(right.hint("merge"), ["basket", "tile"])
        .filter(col("a.item") < col("b.item"))
        .groupBy("a", "b")
        .count()
    )


def _count_pair_support(
    candidate_pairs: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Add the support count `together`. Of the two items' largest baskets, only the smaller can contain both."""
    candidate_pairs, pair_count = materialize_with_metric(candidate_pairs)
    a_has_smaller = col("a.largest") < col("b.largest")
    probes = candidate_pairs.withColumns(
        {
            "basket": least("a.largest", "b.largest")["basket"],
            "item": when(a_has_smaller, col("b.item")).otherwise(col("a.item")),
        }
    )
    lookup = basket_items.withColumn("held", lit(1))
    joined = salted_join(probes, lookup, ["basket", "item"], row_count=pair_count)
    return joined.withColumn("together", col("count") + coalesce("held", lit(0)))
