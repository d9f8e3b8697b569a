"""Compare operators with brute-force results, using configs that partition small tables like large ones."""

import random
import statistics
from collections import Counter, defaultdict
from functools import reduce
from itertools import combinations, permutations
from operator import or_

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, last, lead, row_number

from cartstrata.operators.components import connected_components, find_tree_roots
from cartstrata.operators.cooccurrence import (
    basket_centrality,
    count_neighbours,
    frequent_pairs,
)
from cartstrata.operators.dedup import keep_first
from cartstrata.operators.joins import left_join_many, join_lookup, skew_join
from cartstrata.operators.ordered import OrderedRows
from cartstrata.operators.quantiles import middle_values
from cartstrata.sources.scratch import create_small_dataframe
from tests.support import assert_same_rows, executed_plan, settings, to_sorted_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LOW_SKEW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 30_000, numPartitions=8).selectExpr(
        "id AS file_pos",
        "if(id % 3 = 0, 0, id) AS key",
        "sha2(string(id), 512) AS payload",
    )


@pytest.fixture
def baskets():
    rng = random.Random(3)
    sizes = [40, 38, 35, 30, 12, 9, 7] + [rng.randint(1, 4) for _ in range(60)]
    return {f"b{i}": rng.sample(range(1, 51), size) for i, size in enumerate(sizes)}


def create_basket_items_df(spark, baskets):
    rows = [(basket, item) for basket, items in baskets.items() for item in items]
    return create_small_dataframe(spark, rows, "basket string, item bigint")


def test_keep_first_treats_null_as_a_key(spark):
    rows = [(9, "a", "late"), (2, "a", None), (5, None, "first"), (7, None, "second")]
    df = create_small_dataframe(
        spark, rows, "file_pos bigint, key string, value string"
    ).repartition(3)
    assert to_sorted_tuples(keep_first(df, ["key"])) == [
        (2, "a", None),
        (5, None, "first"),
    ]


def test_keep_first_deduplicates_before_shuffle(skewed):
    plan = executed_plan(keep_first(skewed, ["key"]))
    assert plan.index("Exchange") < plan.index("row_number(), 1, Partial")


def test_join_lookup_splits_skewed_partition_unlike_plain_join(spark, skewed):
    lookup_df = keep_first(skewed.select("key", "file_pos"), ["key"]).toDF(
        "key", "first"
    )
    with settings(spark, LOW_SKEW_THRESHOLDS):
        baseline_df = skewed.join(lookup_df, "key", "left")
        joined_df = join_lookup(skewed, lookup_df, "key")
        assert_same_rows(joined_df, baseline_df)
    assert "skew=true" in executed_plan(joined_df)
    assert "skew=true" not in executed_plan(baseline_df)


def test_left_join_many_splits_skewed_right_partition(spark, skewed):
    parents_df = create_small_dataframe(
        spark, [(0,), (0,), (1,), (3,), (None,)], "key bigint"
    )
    with settings(spark, LOW_SKEW_THRESHOLDS):
        joined_df = left_join_many(parents_df, skewed, "key")
        assert_same_rows(joined_df, parents_df.join(skewed, "key", "left"))
    assert "skew=true" in executed_plan(joined_df)


def test_skew_join_is_null_safe_only_when_requested(spark):
    left = create_small_dataframe(spark, [(None, 1), ("a", 2)], "key string, x int")
    right = left.toDF("key", "y")
    assert to_sorted_tuples(skew_join(left, right, "key")) == [("a", 2, 2)]
    assert to_sorted_tuples(skew_join(left, right, "key", nulls_match=True)) == [
        (None, 1, 1),
        ("a", 2, 2),
    ]


@pytest.mark.parametrize("group_by", [[], ["team"]])
def test_ordered_rows_match_window_functions(spark, group_by):
    df = spark.range(600).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 = 0 THEN string(id % 11) END AS team",
        "id % 7 - 3 AS amount",
        "if(id % 250 = 100, id, NULL) AS rare",
    )
    with settings(spark, NO_COALESCE_CONF):
        ordered = OrderedRows.of(df, [desc("id")], group_by)
    assert ordered.rows.groupBy("_slice").count().agg(F.max("count")).first()[0] < 150

    window = Window.partitionBy(*group_by).orderBy(desc("id"))
    cases = [
        (ordered.with_row_number("x"), row_number().over(window).cast("bigint")),
        (ordered.with_running_sums({"x": "amount"}), F.sum("amount").over(window)),
        (
            ordered.with_latest("x", col("rare")),
            last("rare", ignorenulls=True).over(window),
        ),
        (ordered.with_previous("x", col("amount")), lag("amount").over(window)),
        (ordered.with_next("x", col("amount")), lead("amount").over(window)),
    ]
    for actual, window_expr in cases:
        assert_same_rows(actual.result(), df.withColumn("x", window_expr))

    is_positive = col("amount") > 0
    renumbered_df = ordered.where(is_positive).with_row_number("x").result()
    assert_same_rows(renumbered_df, df.where(is_positive).withColumn("x", cases[0][1]))


def test_middle_values_match_low_and_high_medians(spark):
    rng = random.Random(1)
    groups = {
        f"g{size}": [rng.randrange(40) for _ in range(size)]
        for size in (1, 2, 5, 6, 300)
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    with settings(spark, NO_COALESCE_CONF):
        medians_df = middle_values(
            create_small_dataframe(spark, rows, "name string, x int"), "name", "x"
        )
    assert to_sorted_tuples(medians_df) == sorted(
        (
            name,
            len(values),
            statistics.median_low(values),
            statistics.median_high(values),
        )
        for name, values in groups.items()
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    chain = random.Random(2).sample(range(300), 300)
    cycle = [*range(400, 464), 400]
    star = [(599, leaf) for leaf in range(500, 599)]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:]),
        *star,
        (700, 700),
        (701, None),
    ]
    result = connected_components(
        create_small_dataframe(spark, edges, "a int, b int"), "a", "b"
    )
    components = [range(300), range(400, 464), range(500, 600)]
    assert to_sorted_tuples(result) == [
        (node, nodes[0], len(nodes)) for nodes in components for node in nodes
    ]


def test_find_tree_roots(spark):
    parents = [(node, node - 1) for node in range(1, 10)] + [(21, 20), (22, 20)]
    result = find_tree_roots(
        create_small_dataframe(spark, parents, "node int, parent int")
    )
    assert to_sorted_tuples(result) == [(node, 0) for node in range(1, 10)] + [
        (21, 20),
        (22, 20),
    ]


@pytest.mark.parametrize("min_shared", [1, 3, 5])
def test_frequent_pairs(spark, baskets, min_shared):
    pair_counts = Counter(
        pair for items in baskets.values() for pair in combinations(sorted(items), 2)
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )
    result = frequent_pairs(
        create_basket_items_df(spark, baskets), min_shared, small_basket=5
    )
    assert expected and to_sorted_tuples(result) == expected


def test_basket_centrality_matches_weighted_pagerank(spark, baskets):
    baskets["lonely"] = [99]
    adjacency = defaultdict(Counter)
    for items in baskets.values():
        for src, dst in permutations(items, 2):
            adjacency[src][dst] += 1
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(5):
        scores = {
            item: 0.2 / len(adjacency)
            + 0.8
            * sum(
                scores[node] * weights[node] / adjacency[node].total()
                for node in weights
            )
            for item, weights in adjacency.items()
        }

    basket_items_df = create_basket_items_df(spark, baskets)
    assert to_sorted_tuples(
        basket_centrality(basket_items_df, passes=5, damping=0.8)
    ) == [
        (item, len(adjacency[item]), pytest.approx(scores[item], rel=1e-12))
        for item in sorted(adjacency)
    ]


def test_neighbour_counts_for_large_and_small_baskets(spark):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(600), size) for size in [300, 200, 65, 64, 1, *[3] * 80]
    ]
    rows = [
        (basket_id, node, len(nodes))
        for basket_id, nodes in enumerate(baskets)
        for node in nodes
    ]
    neighbourhoods = defaultdict(set)
    for basket_id, node, _ in rows:
        neighbourhoods[node].update(baskets[basket_id])
    result = count_neighbours(
        create_small_dataframe(spark, rows, "basket int, node long, size int"), 1
    )
    assert to_sorted_tuples(result) == [
        (node, len(neighbourhoods[node]) - 1) for node in sorted(neighbourhoods)
    ]


def test_neighbour_counts_for_many_large_overlapping_baskets(spark):
    rng = random.Random(6)
    baskets = [
        rng.sample(range(1000 * i, 1000 * i + 30_000), 20_000) for i in range(40)
    ]
    bitmaps = defaultdict(list)
    for items in baskets:
        bitmap = sum(1 << item for item in items)
        for item in items:
            bitmaps[item].append(bitmap)
    basket_items_df = create_basket_items_df(
        spark, {str(i): items for i, items in enumerate(baskets)}
    )
    result = basket_centrality(basket_items_df, passes=1, damping=0.85).select(
        "item", "neighbours"
    )
    assert to_sorted_tuples(result) == [
        (i, reduce(or_, bitmaps[i]).bit_count() - 1) for i in sorted(bitmaps)
    ]


def test_large_baskets_are_not_exploded_into_pairs(spark):
    # This test would not finish if the ten billion pairs in these two baskets were materialized.
    size = 100_000
    large_baskets_df = spark.range(2 * size).selectExpr(
        "string(id % 2) AS basket", "id div 2 AS item"
    )
    basket_items_df = large_baskets_df.unionByName(
        create_basket_items_df(spark, {"small": [5, 77]})
    )
    assert to_sorted_tuples(frequent_pairs(basket_items_df, 3)) == [(5, 77, 3)]
    centrality_df = basket_centrality(basket_items_df, passes=1, damping=0.85)
    assert to_sorted_tuples(centrality_df.groupBy("neighbours").count()) == [
        (size - 1, size)
    ]
