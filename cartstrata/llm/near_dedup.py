"""Group near-duplicate documents with a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each document is represented by its set of word shingles. Two documents are linked if the Jaccard
similarity of their full sets meets a threshold, and groups are the connected components. Documents
with identical sets are treated as a single node throughout.

1. Each tree of the forest is a sorted order of MinHash signatures. A *region* is a bucket of nodes
   that share the first ``ROOT_DEPTH`` values. There are enough trees that a linked pair shares at
   least one region with high probability.
2. In a dense region, a node's prefix is extended until few other nodes share it. Those nodes and
   the preceding node are its neighbours. Its top neighbours across all trees are verified.
3. If a region still contains several components, an exact prefix filter finds the links between
   them, so verifying only the top neighbours saves work without reducing recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
)

from cartstrata.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    distinct,
    from_lists,
    mix64,
    list_parent_indices,
    rows_to_lists,
    generate_seeds,
    segment_sums,
    to_lists,
)
from cartstrata.llm.batches import Columns, split_batches, map_batches, map_texts
from cartstrata.llm.corpus import (
    DOC_KEY,
    DOCUMENT,
    with_doc_key,
    read_texts,
    settle,
    materialize_compacted,
    shielding_columns,
    text_or_empty,
)
from cartstrata.llm.linking import (
    find_cross_component_links,
    find_connected_components,
    verify_candidate_pairs,
    with_roots,
)
from cartstrata.llm.sieve import BloomFilter
from cartstrata.llm.words import Words, hash_ngrams, hash_sequences
from cartstrata.operators.dedup import keep_first, top_per_key
from cartstrata.operators.joins import join_lookup, skew_join

SHINGLE_SIZE = 5
SIMILARITY_THRESHOLD = 0.8

# Probability that a pair exactly at the threshold shares no region. Determines the number of trees.
FALSE_NEGATIVE_RATE = 1e-6
ROOT_DEPTH = 4
LEAF_SIZE = 6
VERIFIED_NEIGHBOURS = 3

# Each tree level below the root keeps only a few bits of its MinHash value.
_LEVELS, _LEVEL_BITS = 6, 5

# Each block of the exact comparison holds about this many shingles, and at most 512 nodes.
_BLOCK_SHINGLES = 1 << 19
_MIN_WEIGHT = _BLOCK_SHINGLES // 512
_MATRIX_COLUMNS = 4096


def group_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD, width: int = SHINGLE_SIZE
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's group, and is null only if all its ids are.
    Words are split on ASCII whitespace, with A-Z lowercased. A text of fewer than ``width`` words
    is a single shingle. A null or blank text has no shingles and matches nothing. Duplicate rows
    get the same result. Other columns are ignored, and empty input returns no rows.
    """
    members = _assign_components(docs, threshold, width)
    component_ids = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return join_lookup(members, component_ids, "root").selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


@shielding_columns
def remove_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD, width: int = SHINGLE_SIZE
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing the smallest id."""
    order_by = [asc_nulls_last("doc_id"), DOC_KEY]
    members = _assign_components(docs, threshold, width)
    representatives = settle(keep_first(members, ["root"], order_by).select(*DOCUMENT))
    # Deduplicate and join on the same key so that the texts are shuffled only once.
    join_key = struct(*DOCUMENT)
    deduped = keep_first(
        with_doc_key(docs).withColumn(DOC_KEY, join_key), [DOC_KEY], [DOC_KEY]
    )
    return deduped.join(
        representatives.select(join_key.alias(DOC_KEY)), DOC_KEY, "semi"
    ).drop(DOC_KEY)


def near_duplicates(
    spark: SparkSession, location: str, threshold: float = 0.85
) -> DataFrame:
    """Run :func:`group_near_duplicates` on all documents at ``location``."""
    return group_near_duplicates(read_texts(spark, location), threshold)


def _assign_components(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return each row's key columns, its ``n_shingles`` and the ``root`` of its component."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    share = Fraction(threshold).limit_denominator(10_000)
    num_trees = math.ceil(
        math.log(FALSE_NEGATIVE_RATE)
        / math.log(max(1 - threshold**ROOT_DEPTH, FALSE_NEGATIVE_RATE))
    )
    docs = with_doc_key(docs.select("doc_id", "text"))
    signatures = materialize_compacted(
        map_texts(
            docs,
            partial(_compute_signatures, width=width, trees=num_trees),
            "n_shingles long, node long, regions array<long>, branches array<int>",
            DOCUMENT,
        )
    )
    forest = materialize_compacted(_find_shared_regions(signatures))
    shingle_sets = settle(
        _load_shingle_sets(docs, BloomFilter.of(forest, DOC_KEY), width)
    )

    candidates = _find_nearest_neighbours(forest, share)
    components = find_connected_components(
        verify_candidate_pairs(
            candidates, shingle_sets, partial(_are_similar, share=share)
        )
    )
    buckets = _find_unresolved_buckets(forest, components, shingle_sets, share)
    cross_links = find_cross_component_links(
        buckets,
        shingle_sets,
        partial(_find_similar_pairs, share=share),
        _BLOCK_SHINGLES,
    )
    components = find_connected_components(components.union(cross_links))

    node_expr = f"if(n_shingles > 0, node, {DOC_KEY}) AS node"
    return with_roots(
        signatures.selectExpr(*DOCUMENT, "n_shingles", node_expr), components
    )


def _find_shared_regions(signatures: DataFrame) -> DataFrame:
    """Return one row per node and tree, excluding any ``region`` with only one node."""
    nodes = keep_first(signatures.where("n_shingles > 0"), ["node"], [DOC_KEY])
    paths = settle(nodes).selectExpr(
        "node",
        DOC_KEY,
        "n_shingles",
        "inline(arrays_zip(regions, branches)) AS (region, branch)",
    )
    sizes = (
        paths.groupBy("region")
        .agg(F.count("*").alias("region_size"))
        .where("region_size > 1")
    )
    return skew_join(paths, sizes, "region")


def _find_nearest_neighbours(
    forest: DataFrame, share: Fraction, slice_size: int = 500
) -> DataFrame:
    """Pair each node with its top neighbours by common prefix length, summed across trees.

    Large regions are hash-partitioned into slices so that no task sorts a whole one. A prefix is
    not selective enough for a node if ``LEAF_SIZE`` + 1 consecutive nodes around it share it.
    """
    num_slices = ceil(col("region_size") / slice_size)
    window = Window.partitionBy("region", "slice").orderBy("branch", "node")
    dense_depth = _common_prefix_length(lead("branch", LEAF_SIZE).over(window))
    max_dense_depth = F.max("crowding").over(window.rowsBetween(-LEAF_SIZE, 0))
    node_struct = struct("node", "branch", "n_shingles")
    preceding = array(
        *(lag(node_struct, offset).over(window) for offset in range(1, LEAF_SIZE))
    )
    neighbours = (
        forest.withColumn("slice", pmod(xxhash64("region", "node"), num_slices))
        .withColumn("crowding", dense_depth)
        .withColumns(
            {"depth": coalesce(max_dense_depth + 1, lit(0)), "before": preceding}
        )
        .select("*", posexplode("before").alias("step", "other"))
        .withColumn("common", _common_prefix_length(col("other.branch")))
        .where("other IS NOT NULL AND (step = 0 OR common >= depth)")
    )
    size_cols = ("n_shingles", "other.n_shingles")
    scored = (
        neighbours.where(
            _meets_threshold(least(*size_cols), greatest(*size_cols), share)
        )
        .groupBy("node", col("other.node").alias("other"))
        .agg(F.sum(col("common") + ROOT_DEPTH).alias("levels"))
    )
    nearest = top_per_key(
        scored, ["node"], [desc("levels"), "other"], VERIFIED_NEIGHBOURS
    )
    pairs = nearest.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return pairs.distinct()


def _common_prefix_length(other_branch: Column) -> Column:
    """Return the common prefix length of ``branch`` and ``other_branch``; null if either is null."""
    diff_bits = col("branch").bitwiseXOR(other_branch)
    return sum(
        (diff_bits < 1 << _LEVEL_BITS * level).cast("int") for level in range(_LEVELS)
    )


def _find_unresolved_buckets(
    forest: DataFrame, components: DataFrame, shingle_sets: DataFrame, share: Fraction
) -> DataFrame:
    """Bucket nodes so that any link between two components of a region falls within one bucket.

    Uses prefix filtering: under a global shingle order, linked sets must share one of their first
    ``n - min_overlap + 1`` shingles (Chaudhuri, Ganti and Kaushik, 2006). Shingles unique to one
    component sort first and produce no links, followed by the rest in ascending frequency. Most
    nodes have no cross-component shingle in their prefix.
    """
    region_nodes = with_roots(forest.select("region", "node"), components)
    unresolved_regions = _find_multi_root_keys(region_nodes, "region").select("region")
    nodes = (
        skew_join(region_nodes, unresolved_regions, "region", "semi")
        .select("node", "root")
        .distinct()
    )
    shingles = settle(skew_join(shingle_sets, nodes, "node")).selectExpr(
        "node", "root", "size(payload) AS size", "explode(payload) AS shingle"
    )
    min_overlap = (
        f"(size * {share.numerator}L + {share.denominator - 1}) div {share.denominator}"
    )
    prefixes = materialize_compacted(
        skew_join(
            shingles.drop("root"), _find_multi_root_keys(shingles, "shingle"), "shingle"
        )
        .groupBy("node", "size")
        .agg(collect_list(struct("holders", "shingle")).alias("contested"))
        .withColumn("spare", size("contested") - expr(min_overlap))
        .where("spare >= 0")
        .selectExpr(
            "node", "slice(sort_array(contested).shingle, 1, spare + 1) AS prefix"
        )
        .select("node", explode("prefix").alias("shingle"))
    )
    min_nodes = prefixes.groupBy("shingle").agg(F.min("node").alias("other"))
    edges = skew_join(prefixes, min_nodes, "shingle").select("node", "other")
    buckets = find_connected_components(edges.where("node != other").distinct())
    return with_roots(buckets.toDF("node", "crowd"), components)


def _find_multi_root_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur under more than one ``root``, with row counts in ``holders``."""
    has_multiple_roots = (F.min("root") != F.max("root")).alias("is_contested")
    key_counts = rows.groupBy(key).agg(
        F.count("*").alias("holders"), has_multiple_roots
    )
    return key_counts.where("is_contested").drop("is_contested")


def _load_shingle_sets(
    docs: DataFrame, doc_filter: BloomFilter, width: int
) -> DataFrame:
    """Build the full shingle sets of the documents that pass ``doc_filter``.

    The input is read again to avoid shuffling the other documents' text.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filtered = (
            batch.filter(doc_filter.passes(batch[DOC_KEY].to_numpy()))
            for batch in batches
        )
        for chunk in split_batches(filtered, "text"):
            shingles, offsets = _build_shingle_sets(chunk["text"], width)
            yield _compute_node_ids(shingles, offsets), to_lists(
                shingles.view(np.int64), offsets
            )

    texts = docs.select(DOC_KEY, text_or_empty().alias("text"))
    shingle_sets = map_batches(
        texts, shingle_batches, "node long, payload array<long>"
    ).dropDuplicates(["node"])
    return shingle_sets.withColumn(
        "weight", greatest(size("payload"), lit(_MIN_WEIGHT))
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, in a flat array with offsets."""
    words = Words.between_spaces(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngrams = hash_ngrams(hashes, width)

    def get_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= width:
            return distinct(ngrams[start : end - width + 1])
        return hash_sequences(hashes[start:end], np.array([0, end - start]))[
            : end - start
        ]

    shingle_sets = [
        get_shingles(start, end) for start, end in pairwise(words.bounds.tolist())
    ]
    return np.concatenate(shingle_sets), sizes_to_offsets(
        [len(values) for values in shingle_sets]
    )


def _compute_node_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(shingles, offsets).view(np.int64)


def _compute_signatures(texts: pa.Array, width: int, trees: int) -> Columns:
    """Compute each text's shingle count, node id, and path (region and branch) in every tree."""
    shingles, offsets = _build_shingle_sets(texts, width)
    sizes = np.diff(offsets)
    non_empty = np.flatnonzero(sizes)
    multipliers = generate_seeds(trees * (ROOT_DEPTH + _LEVELS)).astype(np.uint32) | 1
    values = shingles.astype(np.uint32)
    starts = offsets[non_empty]
    minhashes = np.zeros((len(multipliers), len(texts)), np.uint64)
    for row, multiplier in zip(minhashes, multipliers):
        row[non_empty] = np.minimum.reduceat(values * multiplier, starts)

    levels = minhashes.reshape(-1, trees, len(texts))
    regions = generate_seeds(trees)[:, None]
    branches = np.zeros(levels[0].shape, np.int32)
    for level in levels[:ROOT_DEPTH]:
        regions = mix64(regions * GOLDEN_GAMMA + level)
    for level in levels[ROOT_DEPTH:]:
        branches = branches << _LEVEL_BITS | (level % (1 << _LEVEL_BITS)).astype(
            np.int32
        )
    paths = rows_to_lists(regions.view(np.int64).T), rows_to_lists(branches.T)
    return sizes, _compute_node_ids(shingles, offsets), *paths


def _meets_threshold(count, total, share: Fraction):
    """Check ``count / total >= share`` with integer arithmetic, on columns, arrays or scalars."""
    return count * share.denominator >= total * share.numerator


def _are_similar(
    shingle_sets: pa.Array, others: pa.Array, share: Fraction
) -> list[bool]:
    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        union_size = len(distinct(np.concatenate([left, right])))
        return _meets_threshold(len(left) + len(right) - union_size, union_size, share)

    sides = (
        np.split(values, offsets[1:-1])
        for values, offsets in map(from_lists, (shingle_sets, others))
    )
    return list(map(is_similar, *sides))


def _find_similar_pairs(
    shingle_sets: pa.Array,
    roots: np.ndarray,
    candidate_mask: np.ndarray,
    share: Fraction,
) -> Iterable[tuple[int, int]]:
    """Return the candidate pairs in a tile that meet the similarity threshold.

    All intersection sizes are computed at once by multiplying the incidence matrix of shared
    shingles by its transpose.
    """
    shingles, offsets = from_lists(shingle_sets)
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = list_parent_indices(offsets)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    stripes, columns = np.divmod(columns, _MATRIX_COLUMNS)
    overlap = np.zeros(candidate_mask.shape, np.int64)
    for stripe in distinct(stripes):
        in_stripe = stripes == stripe
        matrix = np.zeros((len(roots), _MATRIX_COLUMNS), np.float32)
        matrix[rows[in_stripe], columns[in_stripe]] = 1
        overlap += (matrix @ matrix.T).astype(np.int64)
    sizes = np.diff(offsets)
    return zip(
        *np.nonzero(
            candidate_mask
            & _meets_threshold(overlap, sizes[:, None] + sizes - overlap, share)
        )
    )
