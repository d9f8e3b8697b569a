"""Verify candidate pairs and find connected components for items that are costly to compare.

A ``node`` is an item's 64-bit id, and its ``payload`` is the data used to compare it. ``groups``
tables map each linked node to a ``root`` that identifies its group (connected component).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, collect_list, greatest, least, struct

from cartstrata.llm.arrays import mix64, generate_seeds
from cartstrata.llm.batches import Columns, map_batches
from cartstrata.llm.corpus import settle, materialize_compacted
from cartstrata.operators.dedup import keep_first
from cartstrata.operators.joins import join_lookup, skew_join

LINKS_PER_TASK = 1_000_000

PairPredicate = Callable[[pa.Array, pa.Array], list[bool]]
TileSearch = Callable[[pa.Array, np.ndarray, np.ndarray], Iterable[tuple[int, int]]]

_LINK_SCHEMA = "node long, other long"


def verify_candidate_pairs(
    pairs: DataFrame, payloads: DataFrame, predicate: PairPredicate
) -> DataFrame:
    """Return the (``node``, ``other``) pairs whose payloads satisfy ``predicate``."""
    with_payload = skew_join(pairs, payloads.select("node", "payload"), "node")
    other_payloads = payloads.selectExpr("node AS other", "payload AS other_payload")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            is_match = pa.array(
                predicate(batch["payload"], batch["other_payload"]), pa.bool_()
            )
            yield batch["node"].filter(is_match), batch["other"].filter(is_match)

    return map_batches(
        skew_join(with_payload, other_payloads, "other"), verify, _LINK_SCHEMA
    )


def find_connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK, depth: int = 1
) -> DataFrame:
    """Return the connected components of a two-column edge list as (``node``, ``root``) rows.

    Each task merges one partition of the links in memory. Every node is then assigned to its local
    root with the lowest hash rank. The remaining links between roots shrink geometrically and are
    merged recursively (randomised contraction). No task holds more than ``links_per_task`` links,
    regardless of component size.
    """
    links = materialize_compacted(links.toDF("node", "other"))
    n_tasks = max(1, -(-links.count() // links_per_task))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if edges := [
            np.stack([col.to_numpy() for col in batch.columns]) for batch in batches
        ]:
            yield _merge_in_memory(
                np.concatenate(edges, axis=1), generate_seeds(depth)[-1]
            )

    local_groups = settle(
        map_batches(
            links.repartition(n_tasks), merge, "node long, root long, rank long"
        )
    )
    if n_tasks == 1:
        return local_groups.drop("rank")
    groups = settle(keep_first(local_groups, ["node"], ["rank"]).drop("rank"))
    root_links = with_roots(local_groups.selectExpr("node", "root AS other"), groups)
    root_links = with_roots(
        root_links.selectExpr("other AS node", "root AS other"), groups
    )
    remaining = root_links.select("root", "other").where("root != other").distinct()
    root_groups = find_connected_components(remaining, links_per_task, depth + 1)
    resolved = with_roots(
        groups.selectExpr("root AS node", "node AS member"), root_groups
    )
    return settle(resolved.selectExpr("member AS node", "root"))


def with_roots(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root``. An unlinked node is its own root."""
    return join_lookup(df, groups, "node").withColumn("root", coalesce("root", "node"))


def find_cross_component_links(
    members: DataFrame, payloads: DataFrame, search: TileSearch, block_weight: int
) -> DataFrame:
    """Return enough links to connect all matching groups that share a bucket.

    ``members`` lists the ``node`` and ``root`` of each member of a bucket (``crowd``). Each bucket
    is split into blocks whose total payload ``weight`` is about ``block_weight``, and each pair of
    blocks forms a tile processed by one task. Blocks of the largest group are never compared with
    each other, so the cost of a bucket of duplicates depends on the members outside that group.
    ``search`` takes a tile's payloads, their roots and a boolean matrix of candidate pairs, and
    returns the index pairs that match.
    """
    members = materialize_compacted(
        skew_join(members, payloads.select("node", "weight"), "node")
    )
    buckets = (
        members.groupBy("crowd", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("crowd")
        .agg(
            F.max(struct("weight", "root"))["root"].alias("main"),
            ceil(F.max("weight") / block_weight).alias("inner"),
            ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer"),
        )
        .where("outer > 0")
    )
    tile_assignments = skew_join(members, buckets, "crowd").selectExpr(
        "crowd",
        "node",
        "root",
        "if(root = main, outer + pmod(node, inner), pmod(node, outer)) AS block",
        "explode(sequence(0, outer + if(root = main, 0, inner) - 1)) AS partner",
    )
    tiles = (
        skew_join(tile_assignments, payloads.select("node", "payload"), "node")
        .groupBy("crowd", least("block", "partner"), greatest("block", "partner"))
        .agg(
            collect_list(struct("node", "root", "block", "partner", "payload")).alias(
                "tile"
            )
        )
    )

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            links = [
                link
                for tile in batch["tile"]
                for link in _find_tile_links(tile.values, search)
            ]
            yield list(np.array(links, np.int64).reshape(-1, 2).T)

    return map_batches(
        tiles.select("tile").where("size(tile) > 1"), search_tiles, _LINK_SCHEMA
    )


def _find_tile_links(
    tile: pa.StructArray, search: TileSearch
) -> Iterable[tuple[int, int]]:
    root, block, partner = (
        tile.field(name).to_numpy() for name in ("root", "block", "partner")
    )
    is_candidate = (root[:, None] < root) & (block[:, None] == partner)
    matches = (
        list(search(tile.field("payload"), root, is_candidate))
        if is_candidate.any()
        else []
    )
    return (
        zip(*_merge_in_memory(root[np.array(matches).T], np.uint64(0))[:2])
        if matches
        else ()
    )


def _merge_in_memory(edges: np.ndarray, seed: np.uint64) -> Columns:
    """Run union-find on a 2 x N edge array and return each node, its root and the root's rank.

    The root of a component is its node with the lowest hash rank.
    """
    ranks = mix64(edges.ravel().view(np.uint64) ^ seed).view(np.int64)
    ranks, first_seen, inverse = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    parent = np.arange(len(ranks))
    pending_edges = inverse.reshape(2, -1)
    while pending_edges.size:
        np.minimum.at(parent, pending_edges.max(axis=0), pending_edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        pending_edges = parent[pending_edges]
        pending_edges = pending_edges[:, pending_edges[0] != pending_edges[1]]
    nodes = edges.ravel()[first_seen]
    return nodes, nodes[parent], ranks[parent]
