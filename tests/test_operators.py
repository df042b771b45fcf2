"""Test the generic operators against brute-force results, using many partitions and skewed keys."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, pairwise, permutations
from random import Random

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tallyhouse.operators import baskets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import explode_range, create_local_dataframe
from tallyhouse.operators.joins import (
    Salting,
    lookup_join,
    lookup_join_broadcast_if_small,
)
from tallyhouse.operators.ordering import exact_quantiles, with_global_row_number
from tallyhouse.operators.sizes import rebalance_if_skewed
from tallyhouse.operators.snapshots import compare_contents
from tests.comparison import collect_sorted_tuples, collect_tuples


def create_skewed_df(spark):
    """Return a DataFrame in which a third of the rows have key 7 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(6000, numPartitions=4).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(sharded_spark, how):
    df = create_skewed_df(sharded_spark)
    lookup_df = sharded_spark.range(3000).selectExpr("id AS key", "id * 2 AS value")
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, "key", how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(("key_bytes", "is_broadcast"), [(10, True), (2 << 20, False)])
def test_lookup_table_is_broadcast_only_if_small_in_bytes(
    sharded_spark, capsys, key_bytes, is_broadcast
):
    lookup_df = sharded_spark.range(10).select(
        F.repeat(F.col("id").cast("string"), key_bytes).alias("key")
    )
    df = sharded_spark.range(100).select(F.col("id").cast("string").alias("key"))
    lookup_join_broadcast_if_small(df, lookup_df, "key").explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == is_broadcast


def test_lookup_join_spreads_hot_and_null_keys_across_partitions(sharded_spark):
    df = create_skewed_df(sharded_spark)
    joined = lookup_join(df, sharded_spark.range(3000).selectExpr("id AS key"), "key")
    assert len(Salting.detect(df, ["key"]).pieces_by_hash) == 2
    assert (
        max(
            size
            for _, size in collect_tuples(
                joined.groupBy(F.spark_partition_id()).count()
            )
        )
        < 2000
    )


def test_uniform_keys_are_not_salted(sharded_spark):
    assert not Salting.detect(sharded_spark.range(50_000), ["id"]).pieces_by_hash


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_and_running_totals_are_global_for_any_partitioning(
    sharded_spark, partitions
):
    rng = Random(1)
    rows = [(i, rng.randint(-5, 5), rng.randint(0, 9)) for i in range(500)]
    df = create_local_dataframe(
        sharded_spark, rows, "id int, a int, b int"
    ).repartition(partitions)
    numbered = with_global_row_number(
        df, [F.desc("a"), "id"], "place", running={"sum_a": "a", "sum_b": "b"}
    )

    ids, a, b = zip(*sorted(rows, key=lambda row: (-row[1], row[0])), strict=True)
    assert collect_sorted_tuples(numbered) == sorted(
        zip(ids, a, b, range(1, 501), accumulate(a), accumulate(b), strict=True)
    )


def test_quantiles_are_exact_for_groups_of_any_size(sharded_spark):
    rng = Random(2)
    groups = {
        size: [rng.randint(-40, 40) for _ in range(size)]
        for size in (1, 2, 10, 11, 900)
    }
    df = create_local_dataframe(
        sharded_spark,
        [(size, v) for size, values in groups.items() for v in values],
        "g int, v int",
    )
    quantiles = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
    assert collect_sorted_tuples(exact_quantiles(df, "g", "v", quantiles)) == [
        (size, *[sorted(values)[math.ceil(q * size) - 1] for q in quantiles.values()])
        for size, values in groups.items()
    ]


def test_rebalance_shuffles_only_when_partitions_are_skewed(sharded_spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    balanced_df = sharded_spark.range(600_000, numPartitions=8)
    assert rebalance_if_skewed(balanced_df) is balanced_df
    skewed_df = balanced_df.union(
        sharded_spark.range(300_000, numPartitions=1).select(F.lit(7))
    )
    sizes = [
        size
        for _, size in collect_tuples(
            rebalance_if_skewed(skewed_df).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(sizes) == 900_000
    assert max(sizes) < 120_000


def test_explode_range_emits_all_values_across_multiple_partitions(sharded_spark):
    ranges = create_local_dataframe(
        sharded_spark,
        [(7, 7), (0, 9_999), (1, 10_001), (5, 400_000)],
        "a bigint, b bigint",
    )
    exploded = explode_range(ranges, F.col("a"), F.col("b"), "n")
    stats = exploded.groupBy("a", "b").agg(
        F.min("n"), F.max("n"), F.count("*"), F.count_distinct("n")
    )
    assert collect_sorted_tuples(stats) == [
        (a, b, a, b, b - a + 1, b - a + 1) for a, b in collect_sorted_tuples(ranges)
    ]
    assert (
        max(
            size
            for _, size in collect_tuples(
                exploded.groupBy(F.spark_partition_id()).count()
            )
        )
        < 200_000
    )


def test_compare_contents_accounts_for_duplicates_and_nulls(spark):
    left_df = create_local_dataframe(spark, [(1,), (1,), (1,), (None,), (2,)], "v int")
    right_df = create_local_dataframe(spark, [(1,), (None,), (3,)], "v int")
    assert collect_tuples(compare_contents(left_df, right_df)) == [(5, 3, 4)]


def test_connected_components_handle_long_chains_and_high_degree_nodes(sharded_spark):
    shuffled = Random(3).sample(range(1000, 1100), 100)
    edges = [
        *pairwise(range(60)),
        *pairwise(shuffled),
        *[(2999, leaf) for leaf in range(2000, 2600)],
    ]
    edges += [(5000, 5000), (1, 0), (1, 0)]
    components = connected_components(
        create_local_dataframe(sharded_spark, edges, "a int, b int")
    )
    nodes = {node for edge in edges for node in edge}
    assert collect_sorted_tuples(components) == sorted(
        (node, node // 1000 * 1000) for node in nodes if node % 1000
    )


@pytest.fixture(scope="module")
def shopping(sharded_spark):
    """Return a basket index and its brute-force co-occurrence counts.

    The data has large overlapping baskets, many small ones, and a hot item in a third of the small ones.
    """
    rng = Random(4)
    itemsets = [
        set(range(300)),
        set(range(220, 330)),
        set(range(280, 360)),
        {900},
        {901, 902},
    ]
    itemsets += [
        {*rng.sample(range(400), rng.randint(1, 4)), *hot_items}
        for hot_items in ([7], [], []) * 300
    ]
    rows = [
        (f"b{i}", f"i{item:03}") for i, items in enumerate(itemsets) for item in items
    ]
    pair_counts = Counter(
        (f"i{a:03}", f"i{b:03}")
        for items in itemsets
        for a, b in permutations(items, 2)
    )
    df = create_local_dataframe(
        sharded_spark, [*rows, *rows[:50], ("b0", None)], "b string, i string"
    )
    return baskets.BasketIndex.of(df, "b", "i"), pair_counts


def test_repeated_pairs_match_brute_force(shopping, monkeypatch):
    monkeypatch.setattr(baskets, "_PAIRS_PER_TASK", 1000)
    index, pair_counts = shopping
    expected = sorted(
        (a, b, count) for (a, b), count in pair_counts.items() if a < b and count > 1
    )
    assert (
        collect_sorted_tuples(
            index.repeated_pairs().select("item_a", "item_b", "baskets_both")
        )
        == expected
    )


def test_neighbour_counts_match_brute_force(shopping):
    index, pair_counts = shopping
    assert dict(
        collect_tuples(index.neighbour_counts().filter("neighbours_cnt > 0"))
    ) == Counter(a for a, _ in pair_counts)


def test_basket_page_rank_matches_edge_list_page_rank(shopping):
    index, pair_counts = shopping
    out_weights = Counter()
    for (item, _), weight in pair_counts.items():
        out_weights[item] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(5):
        next_scores = defaultdict(lambda: 0.15 / len(out_weights))
        for (a, b), weight in pair_counts.items():
            next_scores[b] += 0.85 * scores[a] * weight / out_weights[a]
        scores = dict(next_scores)
    assert dict(collect_tuples(index.page_rank(5, 0.85))) == pytest.approx(
        scores, rel=1e-9
    )


def test_huge_basket_is_not_expanded_into_pairs(spark):
    """Enumerating the basket's ten billion pairs would not finish within this test's normal runtime."""
    huge_basket = spark.range(100_000).selectExpr(
        "'giant' AS b", "cast(id AS string) AS i"
    )
    small_baskets = spark.range(100_000).selectExpr(
        "cast(id div 2 AS string) AS b", "cast(id AS string) AS i"
    )
    index = baskets.BasketIndex.of(huge_basket.union(small_baskets), "b", "i")
    assert index.repeated_pairs().count() == 50_000
    assert collect_tuples(
        index.neighbour_counts().groupBy("neighbours_cnt").count()
    ) == [(99_999, 100_000)]


def test_huge_basket_is_not_replicated_for_overlapping_large_baskets(sharded_spark):
    huge_basket = sharded_spark.range(200_000).selectExpr("'giant' AS b", "id AS i")
    large_basket = sharded_spark.range(199_950, 200_050).selectExpr(
        "'wide' AS b", "id AS i"
    )
    index = baskets.BasketIndex.of(huge_basket.union(large_basket), "b", "i")
    assert index.repeated_pairs().count() == math.comb(50, 2)
    degree_counts = index.neighbour_counts().groupBy("neighbours_cnt").count()
    assert collect_sorted_tuples(degree_counts) == [
        (99, 50),
        (199_999, 199_950),
        (200_049, 50),
    ]


def test_intersecting_large_baskets_are_not_expanded_even_with_hot_item(
    spark, stored_sizes
):
    side, row_counts = 150, stored_sizes(baskets)
    grid = spark.range(side * side).selectExpr(
        f"explode(array(id div {side}, {side} + id % {side})) AS b", "id AS i"
    )
    index = baskets.BasketIndex.of(
        grid.union(spark.range(2 * side).selectExpr("id", "-1")), "b", "i"
    )
    assert collect_tuples(
        index.repeated_pairs().groupBy("item_a", "baskets_both").count()
    ) == [(-1, 2, side * side)]
    degree_counts = index.neighbour_counts().groupBy("neighbours_cnt").count()
    assert collect_sorted_tuples(degree_counts) == [
        (2 * side - 1, side * side),
        (side * side, 1),
    ]
    assert max(row_counts) <= 2 * side * (side + 1)
