"""Tests comparing the generic operators with brute-force results, with and without hot key splitting."""

from __future__ import annotations

import random
import statistics
import string
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import combinations, pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from slipway.operators import ordered
from slipway.operators.asof import asof_join
from slipway.operators.baskets import find_frequent_pairs
from slipway.operators.chains import traverse_chains
from slipway.operators.claims import allocate_in_order
from slipway.operators.components import connected_components
from slipway.operators.prefilter import MOST_BROADCAST_ROWS, prefilter
from slipway.operators.quantiles import exact_median
from slipway.operators.queues import PEEK, POP, PUSH, heads_of_queues
from slipway.operators.sessions import merge_sessions, build_partial_sessions
from slipway.operators.similarity import generate_candidate_pairs, find_similar_pairs
from slipway.operators.skew import (
    HOT_KEY_ROWS_CONF,
    find_hot_keys,
    salted_join,
    tiled_join,
)
from slipway.operators.unnest import explode_combinations
from tests.support import make_df, sort_rows, minutes_after_noon, collect_sorted_tuples

SKEWED_KEYS = ["hot"] * 20 + [None] * 6 + list("abcdefghijklmnopqrstuvwxyz")


@pytest.fixture
def dice() -> random.Random:
    return random.Random(3)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            *[st.none() | st.lists(st.none() | st.integers(0, 2), max_size=3)] * 3
        )
    )
)
def test_explode_combinations_matches_cartesian_product(spark, rows):
    arrays_df = make_df(spark, "a array<int>, b array<int>, c array<int>", rows)
    exploded_df = explode_combinations(arrays_df, {name: col(name) for name in "abc"})
    expected = [
        combination
        for row in rows
        for combination in product(*(values or [None] for values in row))
    ]
    assert collect_sorted_tuples(exploded_df) == sort_rows(expected)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_plain_join(spark, either_way, dice, how, nulls_match):
    df = make_df(
        spark,
        "n int, key string",
        [(n % 7, dice.choice(SKEWED_KEYS)) for n in range(100)],
    )
    lookup_df = make_df(
        spark, "key string, found int", [("hot", 1), ("hot", 2), (None, 3), ("a", 4)]
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if nulls_match else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    assert collect_sorted_tuples(
        salted_join(df, lookup_df, ["key"], how, nulls_match=nulls_match)
    ) == collect_sorted_tuples(expected_df)


def test_salted_join_rejects_mismatched_key_types_and_full_joins(spark):
    df = make_df(spark, "key int", [(1,)])
    with pytest.raises(TypeError):
        salted_join(df, make_df(spark, "key long", [(1,)]), ["key"])
    with pytest.raises(ValueError):
        salted_join(df, df, ["key"], "full")


def test_tiled_join_matches_plain_join(spark, either_way, dice):
    left_df, right_df = (
        make_df(
            spark,
            f"key string, {name} int",
            [(dice.choice(SKEWED_KEYS), n % 70) for n in range(100)],
        )
        for name in "ab"
    )
    assert collect_sorted_tuples(
        tiled_join(left_df, right_df, ["key"])
    ) == collect_sorted_tuples(left_df.join(right_df, "key"))


def test_find_hot_keys_returns_only_skewed_keys_when_many_exceed_threshold(spark):
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_CONF, "3")
    df = session.range(30_000).select(
        when(col("id") < 20_000, col("id") % 2_000).alias("key")
    )
    assert list(find_hot_keys(df, ["key"]).sizes.values()) == [10_000]


def test_prefilter_applies_only_within_broadcast_threshold(spark):
    df, keys_df = spark.range(100), spark.range(3)
    for row_count in (3, MOST_BROADCAST_ROWS):
        assert collect_sorted_tuples(prefilter(df, keys_df, ["id"], row_count)) == [
            (0,),
            (1,),
            (2,),
        ]
    assert prefilter(df, keys_df, ["id"], MOST_BROADCAST_ROWS + 1) is df


@pytest.mark.parametrize("key", [["key"], []])
def test_running_aggregates_match_sequential_loop(spark, either_way, dice, key):
    rows = [
        (dice.choice(SKEWED_KEYS), seq, dice.choice([None, None, -2, 1, 5]))
        for seq in range(120)
    ]
    expected, history_by_key = [], defaultdict(list)
    for row_key, seq, value in rows:
        history = history_by_key[row_key if key else None]
        previous = history[-1] if history else None
        history += [] if value is None else [value]
        expected.append((seq, sum(history), min(history, default=None), previous))

    value = col("value")
    result_df = ordered.with_running_aggregates(
        make_df(spark, "key string, turn int, value int", dice.sample(rows, len(rows))),
        key,
        ["turn"],
        {"total": ordered.running_sum(value), "low": ordered.running_min(value)},
        {"before": ordered.running_last(value, includes_row=False)},
    )
    assert collect_sorted_tuples(
        result_df, "turn", "total", "low", "before"
    ) == sort_rows(expected)


def test_running_count_numbers_duplicate_rows_without_gaps(spark, either_way):
    duplicates_df = spark.range(60).select(
        lit("same").alias("key"), lit(0).alias("turn")
    )
    numbered_df = ordered.with_running_aggregates(
        duplicates_df, ["key"], ["turn"], {"n": ordered.running_count()}
    )
    assert collect_sorted_tuples(numbered_df, "n") == sort_rows(
        (n,) for n in range(1, 61)
    )


def test_stock_never_goes_below_zero(spark, either_way, dice):
    rows = [
        (dice.choice(SKEWED_KEYS), seq, dice.choice([-1, -1, 0, 1, 1]))
        for seq in range(200)
    ]
    expected, stock = [], Counter()
    for key, seq, change in rows:
        expected.append((seq, stock[key]))
        stock[key] = max(stock[key] + change, 0)
    movements_df = make_df(spark, "key string, turn int, change int", rows)
    result_df = ordered.with_opening_stock(movements_df, ["key"], ["turn"], "change")
    assert collect_sorted_tuples(result_df, "turn", "stock") == sort_rows(expected)


def test_queue_heads_match_sequential_simulation(spark, either_way, dice):
    operations = []
    expected = []
    queues = defaultdict(list)
    for seq in range(900):
        key = dice.choice(SKEWED_KEYS) or "none"
        op = dice.choice([PUSH, PUSH, PEEK, POP, POP])
        operations.append((key, seq, op, dice.randrange(150) if op == PUSH else None))
        if op == PUSH:
            queues[key] = sorted([*queues[key], operations[-1][3]])
        elif queues[key]:
            expected.append((seq, queues[key].pop() if op == POP else queues[key][-1]))
    heads_df = heads_of_queues(
        make_df(spark, "key string, turn int, change int, priority int", operations),
        ["key"],
    )
    assert collect_sorted_tuples(heads_df, "turn", "priority") == sort_rows(expected)


def test_asof_join_returns_latest_version_including_null_values(
    spark, either_way, dice
):
    lookups = [(n, dice.choice(SKEWED_KEYS), dice.randint(0, 30)) for n in range(150)]
    versions = {
        (dice.choice(SKEWED_KEYS), dice.randint(0, 30)): dice.choice([None, "x", "y"])
        for _ in range(70)
    }
    expected = []
    for n, key, time in lookups:
        version_times = [
            since
            for version_key, since in versions
            if key is not None and version_key == key and since <= time
        ]
        since = max(version_times, default=None)
        expected.append((n, since, versions.get((key, since))))
    result_df = asof_join(
        make_df(spark, "n int, key string, time int", lookups),
        make_df(
            spark,
            "key string, since int, text string",
            2 * [(*k, v) for k, v in versions.items()],
        ),
        ["key"],
        "time",
        "since",
    )
    assert collect_sorted_tuples(result_df, "n", "since", "text") == sort_rows(expected)


def test_traversal_handles_long_merging_and_cyclic_chains(spark, either_way, dice):
    successors = {node: node + 1 for node in range(40)} | {40: None, 41: 41, 42: None}
    successors |= {
        node: dice.choice([7, dice.randint(50, 79)]) for node in range(50, 80)
    }
    successors |= {80: 81, 81: 82, 82: 83, 83: 81}
    start_nodes = {0, 41, 42, 80, *range(50, 60)}
    expected = []
    for start in start_nodes:
        visited, node = [], start
        while node is not None and node not in visited:
            expected.append(
                (
                    start,
                    node,
                    len(visited),
                    sum(visited_node % 3 for visited_node in visited),
                )
            )
            visited.append(node)
            node = successors[node]
    edges = [
        (node, next_node, node % 3, node in start_nodes)
        for node, next_node in successors.items()
    ]
    paths_df = traverse_chains(
        make_df(spark, "node long, next_node long, weight int, is_start boolean", edges)
    )
    assert collect_sorted_tuples(paths_df) == sort_rows(expected)


@pytest.mark.parametrize("shape", ["random", "chain"])
def test_allocate_in_order_matches_sequential_allocation(
    spark, either_way, dice, shape
):
    if shape == "chain":
        requested_items = [[seq, seq + 1] for seq in range(300)]
    else:
        requested_items = [
            dice.sample(range(120), dice.randint(1, 3)) for _ in range(200)
        ] + [[500, 501]] * 50
    allocated_items, expected = {5, 17}, []
    for seq, items in enumerate(requested_items):
        if allocated_items.isdisjoint(items):
            allocated_items.update(items)
            expected.append((seq,))
    requests_df = make_df(
        spark, "turn int, items array<int>", enumerate(requested_items)
    )
    granted_df = allocate_in_order(
        requests_df, make_df(spark, "item int", [(5,), (17,)])
    )
    assert collect_sorted_tuples(granted_df, "turn") == sort_rows(expected)


def test_allocate_in_order_resolves_chained_conflicts_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(HOT_KEY_ROWS_CONF, "3")
    requests_df = make_df(
        session, "turn int, items array<int>", [(n, [n, n + 1]) for n in range(201)]
    )
    granted_df = allocate_in_order(requests_df, make_df(session, "item int", []))
    assert collect_sorted_tuples(granted_df, "turn") == sort_rows(
        (n,) for n in range(0, 201, 2)
    )


def test_connected_components_on_chain_star_and_random_edges(spark, either_way, dice):
    edges = [
        *pairwise(range(100)),
        *((200, leaf) for leaf in range(201, 260)),
        (300, 300),
        (1, 0),
    ]
    edges += [(dice.randint(400, 500), dice.randint(400, 500)) for _ in range(60)]
    expected: list[set[int]] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        merged = edge.union(*(component for component in expected if component & edge))
        expected = [component for component in expected if not component & edge] + [
            merged
        ]

    actual = defaultdict(set)
    for node, label in collect_sorted_tuples(
        connected_components(make_df(spark, "a int, b int", edges))
    ):
        actual[label].add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(label in nodes for label, nodes in actual.items())


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_similar_pairs_include_all_matches_for_short_and_long_texts(
    spark, either_way, dice, monkeypatch, max_edits
):
    monkeypatch.setattr("slipway.operators.similarity.SHORT_TEXT", 6)
    texts = sorted(
        {"".join(dice.choices("a🙂", k=dice.randint(0, 11))) for _ in range(200)}
    )
    df = make_df(
        spark, "key int, a string", [(1, text) for text in texts] + [(2, "aa")]
    )
    expected = [
        (1, a, b, edits(a, b)) for a in texts for b in texts if edits(a, b) <= max_edits
    ]
    pairs_df = find_similar_pairs(df, df.toDF("key", "b"), ["key"], "a", "b", max_edits)
    assert collect_sorted_tuples(pairs_df) == sort_rows([*expected, (2, "aa", "aa", 0)])


@pytest.mark.parametrize("key", [["key"], []])
def test_similar_pairs_match_brute_force_for_hot_and_regular_keys(
    spark, either_way, dice, key
):
    def make_text_rows(*extra_keys: str) -> list[tuple[str | None, str]]:
        return [
            (row_key, "".join(dice.choices("aé", k=dice.randint(0, 6))))
            for row_key in [*SKEWED_KEYS, *SKEWED_KEYS, *extra_keys]
        ]

    left = make_text_rows(*["left only"] * 20)
    right = make_text_rows(*["a"] * 20)
    matches = [
        (k, a, j, b) for (k, a), (j, b) in product(left, right) if edits(a, b) <= 2
    ]
    if key:
        expected = {
            (k, a, b, edits(a, b)) for k, a, j, b in matches if k is not None and k == j
        }
    else:
        expected = {(a, b, edits(a, b)) for _, a, _, b in matches}
    input_dfs = (
        make_df(
            spark, f"key string, {name} string", [*rows, ("hot", None), ("b", None)]
        ).select(*key, name)
        for name, rows in (("a", left), ("b", right))
    )
    assert collect_sorted_tuples(
        find_similar_pairs(*input_dfs, key, "a", "b", 2)
    ) == sort_rows(expected)


def test_candidate_pairs_stay_bounded_when_many_names_share_a_surname(spark, dice):
    def make_names_df(column: str):
        first_names = {
            "".join(dice.choices(string.ascii_lowercase, k=6)) for _ in range(4_000)
        }
        return make_df(
            spark,
            f"code string, {column} string",
            [("1", f"{first_name} marshfield") for first_name in first_names],
        )

    counts_df = (
        generate_candidate_pairs(
            make_names_df("a"), make_names_df("b"), ["code"], "a", "b", 2
        )
        .groupBy("_signature")
        .count()
    )
    pair_count, max_pairs_per_key, key_count = counts_df.agg(
        F.sum("count"), F.max("count"), F.count("*")
    ).first()
    assert pair_count < 20_000 and max_pairs_per_key < 50 and key_count > 1_000


def test_sessionization_is_independent_of_batch_boundaries(spark, dice):
    gap = timedelta(minutes=10)
    events = [(dice.choice("ab"), 5 * dice.randint(0, 150)) for _ in range(120)]
    expected = []
    for key, minute in sorted(events):
        if (
            expected
            and expected[-1][0] == key
            and minutes_after_noon(minute) - expected[-1][2] <= gap
        ):
            expected[-1] = (
                key,
                expected[-1][1],
                minutes_after_noon(minute),
                expected[-1][3] + 1,
            )
        else:
            expected.append(
                (key, minutes_after_noon(minute), minutes_after_noon(minute), 1)
            )

    def sessionize_batch(batch):
        events_df = make_df(
            spark,
            "key string, at timestamp_ntz",
            [(key, minutes_after_noon(offset)) for key, offset in batch],
        )
        return build_partial_sessions(events_df, ["key"], struct("at"), gap)

    existing_df = merge_sessions(sessionize_batch(events[:70]), ["key"], gap)
    merged_df = merge_sessions(
        existing_df.union(sessionize_batch(events[70:])), ["key"], gap
    )
    assert collect_sorted_tuples(
        merged_df.selectExpr("key", "first.at a", "last.at b", "events")
    ) == sort_rows(expected)


@pytest.mark.parametrize("min_baskets", [2, 3])
def test_basket_pairs_are_counted_exactly(
    spark, either_way, dice, monkeypatch, min_baskets
):
    monkeypatch.setattr("slipway.operators.baskets.ITEMS_PER_TILE", 4)
    baskets = [dice.sample(range(25), dice.randint(1, 6)) for _ in range(60)]
    baskets += [list(range(12)), list(range(8, 90))]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    basket_items = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    pairs_df = find_frequent_pairs(
        make_df(spark, "basket int, item int", basket_items), min_baskets
    )
    assert collect_sorted_tuples(pairs_df) == sort_rows(expected)


def test_exact_median(spark, either_way, dice):
    rows = [(dice.choice(SKEWED_KEYS), dice.randint(-20, 20)) for _ in range(150)]
    keys = {key for key, _ in rows}
    expected = [
        (key, float(statistics.median(v for k, v in rows if k == key))) for key in keys
    ]
    medians_df = exact_median(
        make_df(spark, "key string, value int", [*rows, ("hot", None)]),
        ["key"],
        "value",
    )
    assert collect_sorted_tuples(medians_df) == sort_rows(expected)
