"""Graph algorithms that converge in a number of passes logarithmic in the path length.

Each pass is checkpointed to a shared folder, which truncates lineage and survives executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatehub.operators.joins import lookup
from estatehub.storage.folders import Folder

# Pointer jumps within a pass reuse one shuffle of the edges, so they cost less than extra passes.
JUMPS_PER_PASS = 3


def clusters(
    df: DataFrame, node_col: str, link_cols: Sequence[str], scratch: Folder
) -> DataFrame:
    """Find connected components and add ``cluster_id``, the minimum `node_col` in each component.

    Rows are connected if they share a value in any of `link_cols`. Each is linked to that value's
    minimum node rather than pairwise, so there are never more edges than values. The edges are
    then contracted by alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014).
    """
    link_values = df.selectExpr(
        f"{node_col} AS high",
        f"posexplode(array({', '.join(link_cols)})) AS (link, value)",
    ).filter("value IS NOT NULL")
    min_nodes = link_values.groupBy("link", "value").agg(F.min("high").alias("low"))
    edges = lookup(link_values, min_nodes, ["link", "value"], "inner").filter(
        "high != low"
    )
    edges = scratch.keep(edges.select("high", "low"))
    while True:
        edges = scratch.keep(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            break
    labels = edges.selectExpr(f"high AS {node_col}", "low AS cluster_id")
    return df.join(labels, node_col, "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", node_col)
    )


def _find_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its minimum neighbour, repeating by pointer jumping."""
    min_neighbours = _find_min_neighbour(edges).withColumnRenamed("high", "low")
    for _ in range(JUMPS_PER_PASS):
        edges = lookup(edges, min_neighbours, "low").selectExpr(
            "high", "coalesce(lowest, low) AS low"
        )
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    return (
        lookup(edges, _find_min_neighbour(edges), "high", "inner")
        .selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    has_extra_edges = F.expr("bool_or(points_down) AND count(*) > 1 AS tangled")
    return endpoints.groupBy("node").agg(has_extra_edges).filter("tangled").isEmpty()


def roots(df: DataFrame, node_col: str, parent_col: str, scratch: Folder) -> DataFrame:
    """Return each node's ``root_id`` and ``depth``, both null if its ancestry contains a cycle.

    A node whose parent is not in `df` is a root. Uses pointer jumping: an unresolved node advances
    to its current ancestor's furthest known ancestor, so each pass multiplies the distance covered.
    Iteration stops if a pass resolves no nodes, since all remaining nodes then lead to cycles.
    """
    known_nodes = df.selectExpr(f"{node_col} AS ancestor", "true AS has_parent")
    parent_links = lookup(
        df.selectExpr(node_col, f"{parent_col} AS ancestor"), known_nodes, "ancestor"
    )
    pointers = scratch.keep(
        parent_links.selectExpr(
            node_col,
            f"IF(has_parent, ancestor, {node_col}) AS ancestor",
            "IF(has_parent, 1L, 0L) AS depth",
            "has_parent IS NULL AS at_root",
        )
    )
    resolved = pointers.filter("at_root")
    unresolved = pointers.filter("NOT at_root")
    unresolved_count = unresolved.count()
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        next_hops = resolved.union(unresolved).selectExpr(
            f"{node_col} AS ancestor", "struct(ancestor, depth, at_root) AS next"
        )
        for _ in range(JUMPS_PER_PASS):
            unresolved = lookup(unresolved, next_hops, "ancestor", "inner").selectExpr(
                node_col, "next.ancestor", "depth + next.depth AS depth", "next.at_root"
            )
        pointers = scratch.keep(unresolved)
        resolved = resolved.union(pointers.filter("at_root"))
        unresolved = pointers.filter("NOT at_root")
        unresolved_count, previous_count = unresolved.count(), unresolved_count
    node_roots = resolved.selectExpr(
        node_col, "ancestor AS root_id", "int(depth) AS depth"
    )
    return node_roots.unionByName(unresolved.select(node_col), allowMissingColumns=True)
