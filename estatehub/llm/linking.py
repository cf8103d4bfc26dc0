"""Near-duplicate clustering: verify candidate pairs from buckets, then find connected components.

Uses only DataFrame functions. Every pass is materialized to the shared folder.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatehub.llm.staging import StepWriter
from estatehub.operators.joins import lookup, bloom_filter_join

# Large buckets are salted into groups of roughly this many members for comparison.
SHARE_SIZE = 256
# Buckets with more than this many members outside the leader's component use prefix filtering.
# Neither method misses a match, but ranking a line's shingles costs about as much as a thousand
# sketch comparisons.
FEW_STRAYS = 1024
# Bucket keys are sorted in this many batches per task, so batch size does not grow with the input.
BATCHES_PER_TASK = 16


class Similarity(Protocol):
    """A text similarity test: a cheap prefilter that allows false positives, and an exact check."""

    def sketched(self, texts: DataFrame) -> DataFrame:
        """Add a fixed-size ``sketch`` to rows of ``node`` and ``text``."""

    def unpacked(self, stored: DataFrame) -> DataFrame:
        """Convert ``sketch`` from its stored format to the format used for comparison."""

    def could_be_alike(self) -> Column:
        """Return a predicate on ``sketch_a`` and ``sketch_b`` that has no false negatives."""

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Add an ``alike`` flag to rows with ``text_a``, ``text_b`` and any available sketches."""

    def prefixes(self, texts: DataFrame) -> DataFrame:
        """Return the prefix tokens as rows of ``node``, ``token`` and ``is_early``.

        Matching texts share a token that is flagged ``is_early`` in at least one of them.
        """


def union_find(pairs: DataFrame, steps: StepWriter) -> DataFrame:
    """Map each ``node`` to its ``root``, the lowest node in its connected component.

    `pairs` holds the edges as columns ``a`` and ``b``. Roots get no row of their own. In each
    iteration, a node's parent is its lowest neighbour. The edge to the parent is redirected to the
    grandparent, and every other edge is moved to the parents of its endpoints, which merges their
    components. The edge count never grows, and path lengths halve with each iteration.
    """
    edges = pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS low").filter(
        "node != low"
    )
    while True:
        parents = edges.groupBy("node").agg(F.min("low").alias("parent"))
        low_parents = parents.selectExpr("node AS low", "parent AS onward")
        updated = steps.keep(
            lookup(
                lookup(edges, parents, "node", "inner"), low_parents, "low"
            ).selectExpr(
                "IF(low = parent, node, parent) AS a",
                "coalesce(onward, low) AS b",
                "low != parent OR onward IS NOT NULL AS changed",
            )
        )
        if not updated.filter("changed").count():
            return steps.keep(updated.selectExpr("a AS node", "b AS root").distinct())
        edges = updated.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS low"
        )


def with_root(rows: DataFrame, roots: DataFrame, node: str, name: str) -> DataFrame:
    """Add the root of column `node` as column `name`. A node without edges is its own root."""
    labelled = lookup(
        rows, roots.selectExpr(f"node AS {node}", f"root AS {name}"), node
    )
    return labelled.withColumn(name, F.coalesce(name, node))


def _summarize_buckets(members: DataFrame) -> DataFrame:
    return members.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )


def filter_shared_buckets(members: DataFrame, steps: StepWriter) -> DataFrame:
    """Keep `members` of multi-member buckets, adding the ``size`` and ``leader`` (lowest node)."""
    return bloom_filter_join(
        members, steps.keep(_summarize_buckets(members).filter("size > 1")), "bucket"
    )


def find_duplicate_buckets(members: DataFrame, num_batches: int) -> DataFrame:
    """Return each ``bucket`` (a uniformly distributed long) that occurs repeatedly in `members`.

    When most keys are unique, a grouped count shuffles one row per key. Instead, each partition
    packs its keys into one array for each of the `num_batches` batches, and each batch is sorted
    to find adjacent duplicates. An array holds at most twice as many entries as distinct keys, so
    a hot bucket does not skew its batch.
    """
    packet_id = F.expr(
        f"spark_partition_id() * {num_batches}L + pmod(bucket, {num_batches}) AS packet"
    )
    keep_two_per_key = "keys -> filter(keys, (key, n) -> NOT key <=> get(keys, n - 2))"
    capped_keys = f"transform(array(sort_array(keys)), {keep_two_per_key})[0]"
    return (
        members.select(packet_id, "bucket")
        .groupBy("packet")
        .agg(F.collect_list("bucket").alias("keys"))
        .selectExpr(
            f"packet % {num_batches} AS lot",
            f"IF(size(keys) > 2 * size(array_distinct(keys)), {capped_keys}, keys) AS keys",
        )
        .groupBy("lot")
        .agg(F.expr("sort_array(flatten(collect_list(keys))) AS keys"))
        .selectExpr(
            "inline(arrays_zip(keys, slice(keys, 2, size(keys)))) AS (bucket, next)"
        )
        .filter("bucket = next")
        .select("bucket")
        .distinct()
    )


def cluster_bucket_members(
    members: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    steps: StepWriter,
) -> DataFrame:
    """Run `union_find` over all matching ``node`` pairs that share a ``bucket``.

    `fetch_texts` returns ``node`` and ``text`` for the given nodes.

    This is equivalent to verifying every pair, but much cheaper. Members are first compared only
    with their bucket's leader, which merges a group of duplicates in linear time. After that, a
    pair matters only if its nodes are still in different components, so only outliers (members
    outside their leader's component) are compared with the other members. In buckets with many
    outliers, such as templated texts, members are compared only if their prefixes share a token.

    Sketching two texts costs more than verifying them once, so only the members of buckets with
    more than two members are sketched.
    """
    shared_buckets = steps.keep(
        find_duplicate_buckets(members, steps.tasks * BATCHES_PER_TASK)
    )
    candidates = steps.keep(bloom_filter_join(members, shared_buckets, "bucket"))
    candidates = steps.keep(
        lookup(candidates, _summarize_buckets(candidates), "bucket", "inner")
    )
    candidate_nodes = steps.keep(
        candidates.groupBy("node").agg(F.expr("max(size) > 2 AS is_crowded"))
    )
    fetched = steps.keep(
        fetch_texts(candidate_nodes.select("node")).join(candidate_nodes, "node")
    )
    sketched = similarity.sketched(fetched.filter("is_crowded"))
    unsketched = fetched.filter("!is_crowded")
    stored = steps.keep(sketched.unionByName(unsketched, allowMissingColumns=True))
    texts = similarity.unpacked(stored)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = pairs.distinct()
        for side in "ab":
            side_cols = (
                f"{name} AS {name}_{side}" for name in ("text", "sketch", "is_crowded")
            )
            pairs = lookup(
                pairs, texts.selectExpr(f"node AS {side}", *side_cols), side, "inner"
            )
        lacks_sketch = F.expr("NOT (is_crowded_a AND is_crowded_b)")
        checked = similarity.verify(
            pairs.filter(lacks_sketch | similarity.could_be_alike())
        )
        return (
            steps.keep(checked.select("a", "b", "alike")).filter("alike").drop("alike")
        )

    non_leaders = candidates.filter("node != leader")
    roots = union_find(
        verify_pairs(non_leaders.selectExpr("node AS a", "leader AS b")), steps
    )
    labelled = with_root(non_leaders.filter("size > 2"), roots, "node", "root")
    labelled = with_root(labelled, roots, "leader", "leader_root")
    labelled = labelled.join(
        stored.filter("is_crowded").select("node", "sketch"), "node"
    )
    labelled = similarity.unpacked(steps.keep(labelled))
    outlier_counts = labelled.filter("root != leader_root").groupBy("bucket").count()
    prefix_buckets = steps.keep(
        outlier_counts.filter(F.col("count") > FEW_STRAYS).select("bucket")
    )
    pairs = _find_cross_component_pairs(
        lookup(labelled, prefix_buckets, "bucket", "left_anti"), similarity
    )
    if not prefix_buckets.isEmpty():
        nodes = (
            lookup(labelled, prefix_buckets, "bucket", "left_semi")
            .select("node", "root")
            .distinct()
        )
        tokens = similarity.prefixes(
            texts.join(nodes, "node").repartition(steps.tasks, "node")
        )
        tokens = steps.keep(tokens.join(nodes, "node"))
        pairs = pairs.union(
            _find_prefix_filter_pairs(
                tokens, texts.select("node", "sketch"), similarity
            )
        )
    new_edges = verify_pairs(steps.keep(pairs))
    return (
        union_find(roots.toDF("a", "b").union(new_edges), steps)
        if new_edges.count()
        else roots
    )


def _find_cross_component_pairs(
    labelled: DataFrame, similarity: Similarity
) -> DataFrame:
    """Pair members outside their leader's component with bucket members of other components.

    The sketch prefilter rejects most pairs within the join.
    """
    labelled = labelled.withColumn("shares", F.expr(f"size DIV {SHARE_SIZE} + 1"))
    outliers = labelled.filter("root != leader_root").selectExpr(
        "bucket",
        "explode(sequence(0, shares - 1)) AS share",
        "node AS a",
        "root AS root_a",
        "sketch AS sketch_a",
    )
    salted_members = labelled.selectExpr(
        "bucket",
        "pmod(xxhash64(node), shares) AS share",
        "node AS b",
        "IF(root = leader_root, NULL, root) AS root_b",
        "sketch AS sketch_b",
    )
    return (
        outliers.join(salted_members, ["bucket", "share"])
        .filter(
            F.expr("root_b IS NULL OR root_a < root_b") & similarity.could_be_alike()
        )
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    )


def _find_prefix_filter_pairs(
    tokens: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find cross-component pairs that share a token flagged ``is_early`` in at least one node.

    Each token's largest component is on only one side of the join, so its members are never
    compared with each other.
    """
    components = tokens.groupBy("token", "root").agg(
        F.expr("count(*) n"), F.expr("any(is_early) early")
    )
    token_stats = components.groupBy("token").agg(
        F.expr("max_by(root, struct(n, root)) AS largest"),
        F.expr(f"sum(n) DIV {SHARE_SIZE} + 1 AS shares"),
        F.expr("count(*) > 1 AND any(early) AS matters"),
    )
    shared_tokens = lookup(
        tokens, token_stats.filter("matters"), "token", "inner"
    ).join(sketches, "node")
    # In role 0 the early token is on the left side, and in role 1 on the right.
    left = shared_tokens.filter("root != largest").selectExpr(
        "*", "explode(sequence(0, shares - 1)) share"
    )
    left = left.selectExpr("*", "explode(sequence(int(NOT is_early), 1)) AS role")
    right = shared_tokens.selectExpr("*", "pmod(xxhash64(node), shares) AS share")
    right = right.selectExpr("*", "explode(sequence(0, int(is_early))) AS role")
    join_keys = ["token", "share", "role"]
    left, right = (
        df.selectExpr(
            *join_keys,
            f"node AS {side}",
            f"root AS root_{side}",
            f"sketch AS sketch_{side}",
        )
        for side, df in {"a": left, "b": right}.items()
    )
    pairs = left.join(right, join_keys).filter(
        F.expr("root_a != root_b") & similarity.could_be_alike()
    )
    return pairs.selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
