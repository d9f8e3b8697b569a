"""Item co-occurrence analysis that avoids enumerating all pairs of a large basket.

Every function takes ``basket_items``: distinct, non-null rows of ``basket`` and ``item``. All
results are exact, and no basket is excluded because of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_union,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from cartstrata.operators.dedup import top_per_key
from cartstrata.operators.joins import join_lookup, skew_join
from cartstrata.operators.ordered import OrderedRows
from cartstrata.session import run_concurrently
from cartstrata.sources.scratch import materialize

# Baskets up to this size yield a bounded number of pairs per row and need no skew handling.
SMALL_BASKET_SIZE = 64
# Number of an item's largest baskets used as its sort key when assigning node IDs.
_SIGNATURE_LENGTH = 4
# Sets of node IDs are stored as bitmaps, split into blocks of this many 64-bit words.
_BLOCK_WORDS = 16
# Iterations between two checkpoints reuse the shuffles of the graph, which never changes.
_CHECKPOINT_INTERVAL = 4


def frequent_pairs(
    basket_items: DataFrame, min_support: int, small_basket: int = SMALL_BASKET_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose basket count, ``shared``, is at least ``min_support``.

    Uses prefix filtering (Chaudhuri et al., 2006). Each item's ``min_support - 1`` largest baskets
    form its suffix and the rest its prefix. A frequent pair must share a basket in both prefixes,
    so the largest baskets generate no candidates and are only probed to complete the counts.
    """
    frequent_items = (
        basket_items.groupBy("item").count().where(col("count") >= min_support)
    )
    sized_df = materialize(
        _with_basket_sizes(skew_join(basket_items, frequent_items, "item", "left_semi"))
    )
    is_large = col("size") > small_basket
    large_df = sized_df.where(is_large)
    suffix_df = materialize(
        _largest_baskets(large_df, min_support - 1).select("basket", "item")
    )

    large_prefix_df = _with_basket_sizes(
        large_df.drop("size").join(suffix_df, ["basket", "item"], "left_anti")
    )
    prefix_df = sized_df.where(~is_large).unionByName(large_prefix_df).where("size > 1")
    candidates = (
        _generate_candidate_pairs(prefix_df, small_basket)
        .groupBy("item_a", "item_b")
        .count()
    )
    return _complete_pair_counts(candidates, suffix_df, large_df, min_support)


def basket_centrality(
    basket_items: DataFrame, passes: int, damping: float
) -> DataFrame:
    """Return each connected ``item`` with its degree, ``neighbours``, and PageRank, ``centrality``.

    The weight of the edge between two items is the number of baskets that contain both.
    """
    baskets = (
        basket_items.groupBy("basket").agg(count("*").alias("size")).where("size > 1")
    )
    baskets = materialize(baskets.withColumn("group", monotonically_increasing_id()))
    connected_items = skew_join(basket_items, baskets, "basket").selectExpr(
        "`group` AS basket", "item", "size"
    )
    connected_items = materialize(connected_items)
    nodes = materialize(_index_items(connected_items))
    graph = materialize(skew_join(connected_items, nodes, "item").drop("item"))

    degrees, scores = run_concurrently(
        basket_items.sparkSession,
        lambda: materialize(count_neighbours(graph)),
        lambda: materialize(page_rank(graph, passes, damping)),
    )
    centrality = col("score") / nodes.agg(count("*")).scalar()
    scored_nodes = nodes.join(degrees, "node").join(scores, "node")
    return scored_nodes.select("item", "neighbours", centrality.alias("centrality"))


def page_rank(graph: DataFrame, passes: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from (basket, node, size) rows.

    Node IDs must be positive, and scores average 1. Edges are never enumerated: a node contributes
    to each of its baskets and receives each basket's total, so an iteration is linear in the row
    count. To cancel the resulting self-loop, each node also has a synthetic basket to which it
    contributes the negative of what it would receive from itself.
    """
    nodes = graph.groupBy("node").agg(
        count("*").alias("baskets"), F.sum(col("size") - 1).alias("weight")
    )
    basket_rates = skew_join(graph, nodes, "node").selectExpr(
        "basket", "node", "1 / weight AS rate"
    )
    self_loop_offsets = nodes.selectExpr(
        "-node AS basket", "node", "-baskets / weight AS rate"
    )
    rates = materialize(basket_rates.unionByName(self_loop_offsets))

    scores = nodes.select("node", lit(1.0).alias("score"))
    for iteration in range(passes):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        by_basket = skew_join(rates, scores, "node").groupBy("basket")
        contribs = skew_join(
            rates, by_basket.agg(expr("sum(score * rate) AS pool")), "basket"
        )
        scores = contribs.groupBy("node").agg(
            (1 - damping + damping * F.sum("pool")).alias("score")
        )
    return scores


def count_neighbours(graph: DataFrame, block_words: int = _BLOCK_WORDS) -> DataFrame:
    """Count the other nodes that share a basket with each ``node`` of (basket, node, size) rows.

    A node's neighbours are the union of its baskets' bitmaps. Nodes in the same large baskets form
    an equivalence class (the ``club`` column), whose union is computed once. Each node then adds
    only the extra neighbours from its small baskets.
    """
    word_cols = [f"word_{i}" for i in range(block_words)]
    mask_sql = "shiftleft(1L, int(node % 64))"
    bitmap_aggs = [
        expr(f"bit_or(if(node div 64 % {block_words} = {i}, {mask_sql}, 0L)) AS {word}")
        for i, word in enumerate(word_cols)
    ]
    block = expr(f"node div {64 * block_words} AS block")
    basket_bitmaps = materialize(graph.groupBy("basket", block).agg(*bitmap_aggs))

    def union_bitmaps(df: DataFrame, *group_cols: str) -> DataFrame:
        joined_df = skew_join(
            df.select("basket", *group_cols), basket_bitmaps, "basket"
        )
        return joined_df.groupBy(*group_cols, "block").agg(
            *(bit_or(word).alias(word) for word in word_cols)
        )

    is_large = col("size") > 64 * block_words
    classified_df = materialize(
        join_lookup(graph, _group_equivalent_nodes(graph.where(is_large)), "node")
    )
    # The join fans out, so repartition first, by range to keep the rows of each class adjacent.
    representatives = classified_df.where(is_large & (col("node") == col("club")))
    num_partitions = int(graph.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = representatives.repartitionByRange(
        num_partitions, "club", "basket"
    )
    class_bitmaps = materialize(
        union_bitmaps(partitioned_df, "club")
        .withColumn("had", array(*word_cols))
        .drop(*word_cols)
    )

    class_count_sql = " + ".join(f"bit_count(had[{i}])" for i in range(block_words))
    extra_count_sql = " + ".join(
        f"bit_count({word} & ~coalesce(had[{i}], 0L))"
        for i, word in enumerate(word_cols)
    )
    class_counts = class_bitmaps.groupBy("club").agg(
        expr(f"sum({class_count_sql}) AS reached")
    )
    base_counts = skew_join(
        classified_df.select("node", "club").distinct(), class_counts, "club"
    )
    node_bitmaps = join_lookup(
        union_bitmaps(classified_df.where(~is_large), "node", "club"),
        class_bitmaps,
        ["club", "block"],
    )
    counts = base_counts.select("node", "reached").union(
        node_bitmaps.selectExpr("node", extra_count_sql)
    )
    return counts.groupBy("node").agg((F.sum("reached") - 1).alias("neighbours"))


def _group_equivalent_nodes(graph: DataFrame) -> DataFrame:
    """Map each node to the lowest node ID with the same basket set, compared by 128-bit digest."""
    digest_parts = (bit_xor(xxhash64(lit(seed), "basket")) for seed in (1, 2))
    digests = graph.groupBy("node").agg(struct(*digest_parts).alias("digest"))
    representatives = digests.groupBy("digest").agg(F.min("node").alias("club"))
    return skew_join(digests, representatives, "digest").drop("digest")


def _with_basket_sizes(df: DataFrame) -> DataFrame:
    return skew_join(df, df.groupBy("basket").agg(count("*").alias("size")), "basket")


def _largest_baskets(sized_df: DataFrame, limit: int) -> DataFrame:
    return top_per_key(sized_df, ["item"], [desc("size"), "basket"], limit)


def _index_items(sized_df: DataFrame) -> DataFrame:
    """Assign 1-based node IDs so that the items of a large basket are consecutive."""
    signature = sort_array(collect_list(struct("rank", "basket")))["basket"]
    top_baskets = _largest_baskets(sized_df, _SIGNATURE_LENGTH)
    signatures = top_baskets.groupBy("item").agg(signature.alias("signature"))
    indexed = OrderedRows.of(signatures, ["signature", "item"]).with_row_number("node")
    return indexed.result().select("item", "node")


def _generate_candidate_pairs(sized_df: DataFrame, tile_size: int) -> DataFrame:
    """Generate candidate pairs, tiling each basket's self-join to distribute it across tasks."""
    tiles_per_side = ceil(col("size") / tile_size)
    replicated_df = sized_df.select(
        "basket",
        "item",
        pmod(xxhash64("item"), tiles_per_side).alias("own"),
        explode(sequence(lit(0), tiles_per_side - 1)).alias("other"),
    )
    left = replicated_df.toDF("basket", "item_a", "tile_a", "tile_b")
    right = replicated_df.toDF("basket", "item_b", "tile_b", "tile_a")
    return left.join(right, ["basket", "tile_a", "tile_b"]).where("item_a < item_b")


def _complete_pair_counts(
    candidates: DataFrame, suffix_df: DataFrame, large_df: DataFrame, min_support: int
) -> DataFrame:
    """Add shared suffix baskets to the counts of viable candidates, then filter by support."""
    suffix_lists = suffix_df.groupBy("item").agg(collect_list("basket"))
    memberships = large_df.select("basket", "item", lit(True))
    for side in "ab":
        candidates = join_lookup(
            candidates,
            suffix_lists.toDF(f"item_{side}", f"aside_{side}"),
            f"item_{side}",
        )

    max_extra_support = least(
        *(coalesce(array_size(f"aside_{side}"), lit(0)) for side in "ab")
    )
    probes = candidates.where(
        col("count") + max_extra_support >= min_support
    ).withColumn("basket", explode_outer(array_union("aside_a", "aside_b")))
    for side in "ab":
        join_keys = ["basket", f"item_{side}"]
        probes = join_lookup(
            probes, memberships.toDF(*join_keys, f"holds_{side}"), join_keys
        )

    support = F.max("count") + count_if(col("holds_a") & col("holds_b"))
    pairs = probes.groupBy("item_a", "item_b").agg(support.alias("shared"))
    return pairs.where(col("shared") >= min_support)
