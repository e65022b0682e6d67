"""Test source mixing against a reference implementation, and the splitting tree against the hypergeometric PMF."""

from __future__ import annotations

import math
import random
import re
import statistics
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from slipway.llm import queries
from slipway.llm.assembly import splitting_tree
from slipway.llm.assembly.mixing import mix_sources, named_weights, repeating_weights
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_sample_table,
    words_of,
)
from tests.support import (
    make_df,
    sort_rows,
    plan_of,
    collect_records,
    collect_sorted_tuples,
)


def compute_redistributed_targets(
    sizes: dict[str | None, int],
) -> dict[str | None, float]:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = dict(zip(names, cycle([5, 2, 1])))
    targets = {}
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[name]
        ]
        if not over_cap:
            return targets | {
                name: weight * words_per_weight for name, weight in weights.items()
            }
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            del weights[name]


def assert_meets_targets(usage_df, rows: list[tuple]) -> dict[str | None, float]:
    """Validate a mix with repeating weights 5, 2, 1 and return each source's error relative to its target."""
    assert collect_sorted_tuples(usage_df, "doc_id", "size", "source") == sort_rows(
        (doc_id, len(words_of(text)), source) for doc_id, text, source in rows
    )
    rows_by_source = defaultdict(list)
    for row in collect_records(usage_df):
        rows_by_source[row["source"]].append(row)
    sizes = {
        name: sum(row["size"] for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    relative_errors = {}
    for name, target in compute_redistributed_targets(sizes).items():
        source_rows = rows_by_source[name]
        assert all(
            (row["source_size"], row["target"]) == (sizes[name], pytest.approx(target))
            for row in source_rows
        )
        repeat_counts = {
            row["taken"] / row["size"] for row in source_rows if row["size"]
        } or {0}
        assert (
            repeat_counts <= {0, 1, 2, 3}
            and max(repeat_counts) - min(repeat_counts) <= 1
        )
        error = abs(sum(row["taken"] for row in source_rows) - target)
        assert error <= max(row["size"] for row in source_rows) / 2 + 1e-6
        relative_errors[name] = error / max(target, 1)
    return relative_errors


def test_skewed_sources_meet_targets_in_shuffled_shards(spark, either_way):
    rng = random.Random(2)
    sources = rng.choices(
        ["hot", "b", "Z", "é", "tiny", None], [50, 20, 2, 15, 1, 12], k=900
    )
    rows = [
        (doc_id, generate_text(rng, rng.randint(0, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows.append((-1, "", "wordless"))
    mix = mix_sources(
        documents(spark, rows),
        repeating_weights(5, 2, 1),
        block_words=50,
        shard_words=3_000,
    )
    assert_meets_targets(mix.usage, rows)

    word_counts, shards = Counter(), defaultdict(list)
    for row in collect_records(mix.documents):
        word_counts[row["doc_id"]] += len(words_of(row["text"]))
        shards[row["shard"]].append(row)
    assert word_counts == Counter(
        dict(collect_sorted_tuples(mix.usage, "doc_id", "taken"))
    )
    for shard in shards.values():
        assert [row["position"] for row in shard] == list(range(len(shard)))
        assert len({row["source"] for row in shard[:40]}) >= 3
        assert sum(len(words_of(row["text"])) for row in shard) == pytest.approx(
            word_counts.total() / len(shards), 0.15
        )


def test_edge_case_mix_is_independent_of_partitioning(spark):
    docs = documents(spark, make_edge_case_documents())
    mixes = [
        mix_sources(df, repeating_weights(5, 2, 1), shard_words=9_000)
        for df in (docs, docs.coalesce(1))
    ]
    assert_meets_targets(mixes[0].usage, make_edge_case_documents())
    assert mixes[0].documents.columns == [*docs.columns, "epoch", "shard", "position"]
    assert collect_sorted_tuples(mixes[0].documents) == collect_sorted_tuples(
        mixes[1].documents
    )


def test_zero_weight_sources_and_empty_input_contribute_nothing(spark):
    weights = named_weights({"a": 1, "b": 0})
    docs = documents(
        spark, [(1, "one two", "a"), (2, "three " * 50, "b"), (3, "four", None)]
    )
    assert collect_sorted_tuples(
        mix_sources(docs, weights).usage, "doc_id", "taken"
    ) == [(1, 6), (2, 0), (3, 0)]
    assert (
        collect_sorted_tuples(mix_sources(documents(spark, []), weights).documents)
        == []
    )


def test_source_mix_query_meets_targets_without_python_udfs(spark, small_dir, capsys):
    usage_df = queries.source_mix(spark, small_dir)
    relative_errors = assert_meets_targets(
        usage_df, read_sample_table(small_dir, "documents", "doc_id", "text", "source")
    )
    assert statistics.median(relative_errors.values()) < 0.005
    usage_df.explain()
    assert not {"Python", "Arrow", "Pandas"} & set(
        capsys.readouterr().out.replace("Eval", " ").split()
    )


def test_samples_follow_hypergeometric_distribution(spark):
    n_good, n_bad, n_draws, n_trials = 7, 5, 8, 20_000
    sample_col = splitting_tree.sample_hypergeometric(
        *(lit(n).cast("long") for n in (n_good, n_bad, n_draws)), col("id")
    )
    frequencies = {
        outcome: n / n_trials
        for outcome, n in collect_sorted_tuples(
            spark.range(n_trials).groupBy(sample_col).count()
        )
    }
    expected_pmf = {
        k: math.comb(n_good, k) * math.comb(n_bad, n_draws - k) / math.comb(12, n_draws)
        for k in range(3, 8)
    }
    assert frequencies == pytest.approx(expected_pmf, abs=0.01)


@pytest.mark.parametrize("sources_per_tree", [256, 2])
def test_each_block_is_assigned_once_and_shards_are_balanced(
    spark, monkeypatch, sources_per_tree
):
    monkeypatch.setattr(splitting_tree, "SOURCES_PER_TREE", sources_per_tree)
    quotas, n_shards = [9_000, 1, 6_000, 7], 300
    quotas_df = make_df(spark, "source_no long, quota long", enumerate(quotas))
    assignments = collect_sorted_tuples(
        splitting_tree.assign_blocks_to_shards(quotas_df, len(quotas), n_shards, seed=1)
    )
    assert sorted(row[:2] for row in assignments) == [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    shard_sizes = Counter(shard for _, _, shard in assignments)
    assert (
        set(shard_sizes) == set(range(n_shards))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 2
    )
    first_source_counts = Counter(
        shard for source, _, shard in assignments if source == 0
    )
    assert statistics.variance(first_source_counts.values()) == pytest.approx(
        50 * 0.6 * 0.4, rel=0.25
    )


def test_block_generation_is_balanced_across_partitions(spark):
    quotas_df = make_df(
        spark, "source_no long, quota long", enumerate([30_000, 10_000])
    )
    blocks_df = splitting_tree.assign_blocks_to_shards(
        quotas_df, 2, shards=4_000, seed=1
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_tuples(
            blocks_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert len(partition_sizes) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 1.2 * min(
        partition_sizes
    )


def test_blocks_are_not_broadcast(spark):
    rng = random.Random(5)
    docs = documents(spark, [(doc_id, generate_text(rng, 100)) for doc_id in range(40)])
    mixed_df = mix_sources(
        docs, repeating_weights(1), block_words=1, shard_words=1
    ).documents
    assert len(mixed_df.collect()) == 40
    assert set(
        re.findall(r"(\w+Join) \[source_no#\d+L, block#", plan_of(mixed_df))
    ) == {"SortMergeJoin"}
