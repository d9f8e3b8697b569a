"""Connected components and tree root lookup for graphs stored as edge lists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from cartstrata.operators.dedup import keep_first
from cartstrata.operators.joins import join_lookup
from cartstrata.sources.scratch import materialize, materialize_with_metrics


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated ``node`` with its component's ``root`` (smallest node) and ``size``.

    Uses randomized contraction (Bögeholz et al., "In-database connected component analysis", 2020).
    Each iteration merges nodes with a neighbour, roughly halving even a path graph, and drops fully
    contracted components. The number of iterations is logarithmic and the total work is linear.
    """
    active_edges, edge_count = _deduplicate_edges(edges, src_col, dst_col)
    label_mappings: list[DataFrame] = []
    while edge_count or not label_mappings:
        labels = _label_by_min_neighbour(active_edges, seed=len(label_mappings))
        label_mappings.append(labels)
        for endpoint in ("low", "high"):
            active_edges = join_lookup(
                active_edges, labels.toDF(endpoint, f"new_{endpoint}"), endpoint
            )
        active_edges, edge_count = _deduplicate_edges(
            active_edges, "new_low", "new_high"
        )

    final_labels = materialize(reduce(_compose_labels, reversed(label_mappings)))
    components = final_labels.groupBy("label").agg(
        F.min("node").alias("root"), count("*").alias("size")
    )
    return join_lookup(final_labels, components, "label").drop("label")


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node`` in a forest given as (node, parent) rows.

    Uses pointer jumping: each iteration doubles the distance to the ancestor a node points to.
    """
    ancestors = materialize(parents.toDF("node", "root"))
    changed = True
    while changed:
        next_ancestors = join_lookup(
            ancestors, ancestors.toDF("root", "above"), "root"
        ).selectExpr(
            "node", "coalesce(above, root) AS root", "above IS NOT NULL AS moved"
        )
        next_ancestors, metrics = materialize_with_metrics(
            next_ancestors, moved=count_if("moved")
        )
        ancestors = next_ancestors.drop("moved")
        changed = metrics["moved"]
    return ancestors


def _deduplicate_edges(edges: DataFrame, *endpoints: str) -> tuple[DataFrame, int]:
    canonical_edges = edges.select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )
    distinct_edges, metrics = materialize_with_metrics(
        canonical_edges.where("low < high").distinct(), n=count("*")
    )
    return distinct_edges, metrics["n"]


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours in deterministic hash order."""
    low_is_first = xxhash64(lit(seed), "low") <= xxhash64(lit(seed), "high")
    candidate_labels = edges.select(
        explode(array("low", "high")).alias("node"),
        when(low_is_first, col("low")).otherwise(col("high")).alias("label"),
    )
    return keep_first(
        candidate_labels, ["node"], [xxhash64(lit(seed), "label"), "label"]
    )


def _compose_labels(later_labels: DataFrame, earlier_labels: DataFrame) -> DataFrame:
    """Map an earlier iteration's labels to the labels assigned in later iterations."""
    joined = join_lookup(earlier_labels, later_labels.toDF("label", "final"), "label")
    return joined.select("node", coalesce("final", "label").alias("label"))
