"""Assignment of source blocks to shards that emulates a global shuffle without performing one.

The root of a binary tree holds every source's block quota. Each node samples its left child's counts
from the multivariate hypergeometric distribution and passes the remainder to its right child, so quotas stay
exact all the way down to the shards. See Sanders, Lamm, Hübschle-Schneider, Schrade and Dachsbacher,
"Efficient parallel random sampling", 2018. All randomness is hash-based, so task retries are deterministic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from slipway.operators.skew import get_shuffle_partitions

# A node stores all its sources in one row, so above this limit they are split across multiple trees.
SOURCES_PER_TREE = 256
_LEVELS_PER_STAGE = 4
# A prime larger than any quota, so multiplying by it is a permutation modulo the quota.
_PRIME = 2**61 - 1


def assign_blocks_to_shards(
    quotas: DataFrame, source_count: int, shards: int, seed: int
) -> DataFrame:
    """Assign each `block` in [0, `quota`) of every source to exactly one `shard`.

    `quotas` has one row per `source_no`, which is in [0, `source_count`). Block counts across shards
    differ by at most one per tree.

    Spark treats the few rows near the root as a small table and would expand the whole tree in one task. Nodes are
    therefore repartitioned every few levels with an explicit partition count, and the result must not be broadcast.
    """
    num_trees = max(math.ceil(source_count / SOURCES_PER_TREE), 1)
    root_share = struct(
        "source_no",
        "quota",
        _long_literal(0).alias("first"),
        col("quota").alias("count"),
    )
    nodes = (
        quotas.groupBy(pmod("source_no", num_trees).alias("tree"))
        .agg(array_sort(collect_list(root_share)).alias("shares"))
        .withColumns({"first_shard": _long_literal(0), "shards": _long_literal(shards)})
    )
    left_counts = _sample_left_counts(seed)
    children = _split_node()
    depth = (shards - 1).bit_length()
    for level in range(1, depth + 1):
        nodes = nodes.withColumn("left_counts", left_counts).select(
            "tree", inline(children)
        )
        nodes = nodes.filter(size("shares") > 0)
        if level % _LEVELS_PER_STAGE == 0 or level == depth:
            nodes = nodes.repartition(
                min(num_trees << level, get_shuffle_partitions(quotas.sparkSession)),
                "tree",
                "first_shard",
            )

    # Offset the shard by the tree index so that remainder blocks don't all go to the same shards.
    shard = pmod(col("first_shard") + col("tree"), shards).alias("shard")
    leaves = nodes.select(shard, inline("shares")).filter(col("count") > 0)
    draws = leaves.withColumn(
        "draw", explode(sequence("first", col("first") + col("count") - 1))
    )
    permuted = col("draw").cast("decimal(18,0)") * _PRIME + xxhash64(
        lit(seed), "source_no"
    )
    return draws.select(
        "source_no", pmod(permuted, "quota").cast("long").alias("block"), "shard"
    ).hint("merge")


def sample_hypergeometric(
    good: Column, bad: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of good items in `draws` draws without replacement. The population must be non-empty.

    Uses the Gumbel-max trick: each outcome's log-probability is derived from the previous one, and the
    argmax after adding Gumbel noise follows the target distribution exactly. Tail outcomes with a
    combined probability below 1e-21 (Hoeffding bound) are skipped.
    """
    mean = draws * (good / (good + bad))
    radius = 5 * sqrt(least(good, draws))
    outcomes = sequence(
        greatest(lit(0), draws - bad, floor(mean - radius)),
        least(good, draws, ceil(mean + radius)),
    )

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(acc: Column, outcome: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(seed, outcome), 12) + 0.5) / 2**52
        candidate = make_candidate(acc["log_weight"] - log(-log(uniform)), outcome)
        ratio = (
            (good - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (bad - draws + outcome + 1)
        )
        return make_state(
            acc["log_weight"] + log(ratio), greatest(acc["best"], candidate)
        )

    initial_state = make_state(
        lit(0.0), make_candidate(lit(-math.inf), _long_literal(0))
    )
    return aggregate(outcomes, initial_state, update_state)["best"]["outcome"]


def _sample_left_counts(seed: int) -> Column:
    """Sample each source's block count for a node's left child, using sequential conditional draws."""
    total = aggregate("shares.count", _long_literal(0), lambda acc, count: acc + count)

    def make_state(
        population: Column, remaining_draws: Column, counts: Column
    ) -> Column:
        return struct(
            population.alias("held"),
            remaining_draws.alias("wanted"),
            counts.alias("counts"),
        )

    def sample_source(acc: Column, share: Column) -> Column:
        other_blocks = acc["held"] - share["count"]
        draw_seed = xxhash64(lit(seed), "first_shard", "shards", share["source_no"])
        # Wrap the sample in a single-element array so it is evaluated once despite being used twice.
        return transform(
            array(
                sample_hypergeometric(
                    share["count"], other_blocks, acc["wanted"], draw_seed
                )
            ),
            lambda count: make_state(
                other_blocks, acc["wanted"] - count, array_append(acc["counts"], count)
            ),
        )[0]

    left_total = call_function("div", total * shiftright("shards", 1), col("shards"))
    return aggregate(
        "shares",
        make_state(total, left_total, array().cast("array<long>")),
        sample_source,
    )["counts"]


def _split_node() -> Column:
    """Return a node's two children. The left gets a prefix of each source's draws and the right gets the rest."""

    def with_range(share: Column, first: Column, count: Column) -> Column:
        return share.withField("first", first).withField("count", count)

    def make_child(first_shard: Column, shards: Column, shares: Column) -> Column:
        non_empty = F.filter(shares, lambda share: share["count"] > 0)
        return struct(
            first_shard.alias("first_shard"),
            shards.alias("shards"),
            non_empty.alias("shares"),
        )

    left = zip_with(
        "shares",
        "left_counts",
        lambda share, count: with_range(share, share["first"], count),
    )
    right = zip_with(
        "shares",
        "left_counts",
        lambda share, count: with_range(
            share, share["first"] + count, share["count"] - count
        ),
    )
    first = col("first_shard")
    half = shiftright("shards", 1)
    return array(
        make_child(first, half, left),
        make_child(first + half, col("shards") - half, right),
    )


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
