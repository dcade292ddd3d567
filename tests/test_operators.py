"""Tests comparing the distributed operators with brute-force results on skewed data."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, spark_partition_id, when

from shelfgate.operators import frames, graphs, itemsets, sequences
from shelfgate.operators.joins import join_dimension
from shelfgate.session import create_small_df
from tests.comparison import to_multiset


def max_partition_share(df, partition_col):
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark, hot_key):
    key = when(col("id") % 3 > 0, hot_key).otherwise(col("id") % 1_000)
    return spark.range(60_000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark_at_scale, how):
    facts = make_skewed_df(spark_at_scale, 7).union(
        make_skewed_df(spark_at_scale, None)
    )
    dimension = create_small_df(
        spark_at_scale, [(7, 0), (7, 1), (9, 2), (None, 3)], "key int, v int"
    )
    assert to_multiset(join_dimension(facts, dimension, "key", how)) == to_multiset(
        facts.join(dimension, "key", how)
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_dimension_join_spreads_hot_key_across_partitions(spark_at_scale, hot_key):
    dimension = (
        spark_at_scale.range(1_000).groupBy(col("id").alias("key")).agg(F.max("id"))
    )
    joined = join_dimension(
        make_skewed_df(spark_at_scale, hot_key), dimension, "key", "left"
    )
    partition_sizes = Counter(
        row[-1] for row in to_multiset(joined.withColumn("task", spark_partition_id()))
    )
    assert max(partition_sizes.values()) / partition_sizes.total() < 0.5


def test_scans_match_sequential_computation_per_key(either_spark):
    rng = random.Random(0)
    rows = [
        (rng.choice([5, 5, rng.randrange(12)]), t, rng.randrange(9)) for t in range(600)
    ]
    rows = [
        (key, t, value if t % 200 == 0 or key != 5 else None) for key, t, value in rows
    ]
    df = create_small_df(either_spark, rows, "key int, t int, value int")
    scanned = sequences.partition_and_order(df, ["key"], ["t"]).scan(
        before=sequences.sum_preceding(col("value")),
        whole=sequences.sum_over_key(col("t")),
        previous=sequences.previous_value(col("value")),
        following=sequences.next_value(col("t")),
    )

    def compute_expected_row(key, t, value):
        times = [u for k, u, _ in rows if k == key]
        preceding = [v for k, u, v in rows if k == key and u < t and v is not None]
        following = min((u for u in times if u > t), default=None)
        return (
            key,
            t,
            value,
            sum(preceding),
            sum(times),
            [None, *preceding][-1],
            following,
        )

    assert to_multiset(scanned.rows) == Counter(
        itertools.starmap(compute_expected_row, rows)
    )


def test_hot_key_is_split_into_balanced_partitions(spark_at_scale):
    partitioned = sequences.partition_and_order(
        make_skewed_df(spark_at_scale, 7), ["key"], ["id"]
    )
    assert max_partition_share(partitioned.frame, "_slice") < 0.35


def test_large_row_replication_is_spread_across_partitions(spark):
    counts = create_small_df(
        spark, [("many", 850_001), ("one", 1), ("none", 0)], "name string, n long"
    )
    replicated = frames.replicate_rows(counts, "n", "number")
    summary = replicated.groupBy("name").agg(
        F.count("*"), count_distinct("number"), F.max("number")
    )
    assert set(to_multiset(summary)) == {
        ("many", 850_001, 850_001, 850_001),
        ("one", 1, 1, 1),
    }
    assert (
        max_partition_share(replicated.withColumn("task", spark_partition_id()), "task")
        < 0.7
    )


def make_edge_case_hierarchy():
    """Build a parent map with a deep chain, a wide star, a long path into a cycle and a self-loop."""
    chain = {n: n - 1 for n in range(1, 70)} | {0: None}
    star = dict.fromkeys(range(100, 200), 3)
    cycle = {n: n + 1 for n in range(200, 260)} | {260: 240}
    return chain | star | cycle | {-1: -1, -2: -1, -3: None}


def get_ancestors(parents, node):
    visited = []
    while node is not None and node not in visited:
        visited.append(node)
        node = parents[node]
    return visited


def test_find_roots_matches_iterative_traversal(either_spark):
    parents = make_edge_case_hierarchy()
    paths = {node: get_ancestors(parents, node) for node in parents}
    expected = [
        (
            (node, path[-1], len(path) - 1)
            if parents[path[-1]] is None
            else (node, None, None)
        )
        for node, path in paths.items()
    ]
    df = create_small_df(either_spark, parents.items(), "node long, parent long")
    assert to_multiset(graphs.find_roots(df)) == Counter(expected)


@pytest.mark.parametrize(
    "parents",
    [
        make_edge_case_hierarchy(),
        {n: (n + 1) % 5 for n in range(5)},
        {1: None, 2: 1, 3: 2},
    ],
    ids=["tangled", "one_loop", "no_loop"],
)
def test_subtree_totals_count_each_descendant_once(spark, parents):
    expected = defaultdict(int)
    for node in parents:
        for ancestor in get_ancestors(parents, node):
            expected[ancestor] += node * node + 1
    rows = [(node, parent, node * node + 1) for node, parent in parents.items()]
    df = create_small_df(spark, rows, "node long, parent long, worth long")
    assert to_multiset(graphs.compute_subtree_totals(df, ["worth"])) == Counter(
        expected.items()
    )


def test_connected_components_follow_paths_of_any_length(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(-100, 200), 300)
    edges = list(itertools.pairwise(shuffled)) + list(
        itertools.pairwise(range(500, 800))
    )
    edges += [(2_000, n) for n in range(1_000, 1_100)] + [(5, 5), (501, 500)]
    edges += [
        (rng.randrange(3_000, 3_100), rng.randrange(3_100, 3_200)) for _ in range(90)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        components |= dict.fromkeys(merged := components[src] | components[dst], merged)
    actual = graphs.find_connected_components(
        create_small_df(spark, edges, "node long, other long")
    )
    assert to_multiset(actual) == Counter(
        (node, min(component)) for node, component in components.items()
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_itemsets_match_brute_force_counts(
    either_spark, monkeypatch, min_baskets
):
    monkeypatch.setattr(itemsets, "_LARGEST_SMALL_BASKET", 2)
    monkeypatch.setattr(itemsets, "_ITEMS_PER_SALT", 3)
    rng = random.Random(0)
    baskets = [sorted(rng.sample(range(-2, 14), rng.randint(1, 6))) for _ in range(150)]
    # These items co-occur only in the largest baskets.
    baskets += [list(range(20, 30))] * 3 + [list(range(28, 40))] * 2
    subsets = (
        itertools.combinations(basket, size) for basket in baskets for size in (2, 3, 4)
    )
    counts = Counter(itertools.chain.from_iterable(subsets))
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items = create_small_df(either_spark, rows, "basket long, item long")
    actual = itemsets.find_frequent_itemsets(basket_items, min_baskets, max_size=4)
    assert to_multiset(
        actual.select("baskets", "set_size", *(f"item_{n}" for n in range(1, 5)))
    ) == Counter(
        (count, len(items), *items, *[None] * (4 - len(items)))
        for items, count in counts.items()
        if count >= min_baskets
    )


def test_large_basket_is_counted_without_enumerating_pairs(spark):
    large_basket = spark.range(500_000).select(
        lit(0).cast("long").alias("basket"), "id"
    )
    small_baskets = create_small_df(
        spark, [(1, 8), (1, 9), (2, 8), (2, 9), (2, 4)], "basket long, item long"
    )
    actual = itemsets.find_frequent_itemsets(
        small_baskets.union(large_basket), min_baskets=3, max_size=2
    )
    assert list(to_multiset(actual.select("item_1", "item_2", "baskets"))) == [
        (8, 9, 3)
    ]
