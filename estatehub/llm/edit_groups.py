"""Cluster texts that share an LSH band and have an edit distance of at most 10% of their length.

The result is the same as verifying every pair in every bucket, but most comparisons are pruned:

1. Each text is compared with one leader, the most central text in most of its buckets. If they
   match, the leader becomes its centre and their distance its radius. This merges duplicates in
   one pass.
2. Centres represent their texts. Two centres that share a bucket are compared unless they are
   already in the same component.
3. By the triangle inequality, two texts can match only if the distance between their centres is at
   most the limit plus their radii. Only those texts are compared directly: each centre's texts are
   compared once with the texts of all nearby smaller groups.

All three stages run on tiles of bounded size, so pairs of texts are never materialized as rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatehub.llm.edit_distance import edits
from estatehub.llm.linking import union_find, with_root
from estatehub.llm.staging import StepWriter, staged_steps
from estatehub.llm.texts import whole
from estatehub.llm.walk_bands import MAX_EDIT_RATIO, compute_band_keys, find_shared_keys
from estatehub.operators.joins import lookup, bloom_filter_join

# A tile is a pair of blocks, each limited to roughly this many texts or characters.
BLOCK_TEXTS, BLOCK_CHARS = 128, 2**22
_NEAR_PAIR_SCHEMA = "a bigint, b bigint, distance bigint, alike boolean"
_LENGTH_FILTER = (
    f"abs(length - its_length) <= {MAX_EDIT_RATIO}D * greatest(length, its_length)"
)


def digest(text: Column | str) -> Column:
    """Return the binary SHA-256 hash that identifies a text."""
    return F.unhex(F.sha2(whole(text), 256))


def max_allowed_edits(*lengths: int) -> int:
    return int(MAX_EDIT_RATIO * max(lengths))


def _banded(rows: DataFrame, steps: StepWriter) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts with their ``node`` IDs, and the candidates that share a ``bucket``.

    Near-duplicates share many buckets, so buckets with identical members are deduplicated. A bucket
    with only two texts is dropped if their lengths differ too much.
    """
    derived_cols = {
        "node": F.monotonically_increasing_id(),
        "length": F.length("text"),
        "keys": compute_band_keys("text"),
    }
    with staged_steps(rows) as temp_steps:
        signatures_df = temp_steps.keep(
            rows.withColumns(derived_cols).drop("text"), runs_python=True
        )
        distinct_df = signatures_df.groupBy("digest", "length").agg(
            F.expr("min(node) AS node"),
            F.expr("min(doc_id) AS lowest"),
            F.expr("count(*) AS size"),
        )
        distinct_df = steps.keep(distinct_df)
        duplicates_df = temp_steps.keep(
            signatures_df.select("node").join(distinct_df, "node", "left_anti")
        )
        signatures_df = signatures_df.join(duplicates_df, "node", "left_anti")
        sizes_df = find_shared_keys(signatures_df, "keys").selectExpr(
            "xxhash64(key) AS bucket", "size"
        )
        members = signatures_df.selectExpr(
            "*", "explode(sequence(1, length(keys), 8)) AS at"
        ).selectExpr("node", "length", "xxhash64(substring(keys, at, 8)) AS bucket")
        candidates_df = temp_steps.keep(
            bloom_filter_join(
                members, temp_steps.keep(sizes_df, runs_python=True), "bucket"
            )
        )
        buckets_df = candidates_df.groupBy("bucket", "size").agg(
            F.expr("bit_xor(xxhash64(node)) AS nodes"),
            F.expr("min(length) AS length"),
            F.expr("max(length) AS its_length"),
        )
        unique_buckets = buckets_df.filter(f"size > 2 OR {_LENGTH_FILTER}").groupBy(
            "nodes"
        )
        unique_buckets = temp_steps.keep(
            unique_buckets.agg(F.min("bucket").alias("bucket")).drop("nodes")
        )
        return distinct_df, steps.keep(
            bloom_filter_join(candidates_df, unique_buckets, "bucket")
        )


def _select_leaders(candidates_df: DataFrame) -> DataFrame:
    """Return each ``node``'s ``top``-ranked bucket leader and the ``leader`` to compare with, if any."""
    # The fractional hash term breaks ties consistently across buckets.
    rank = F.expr("sum(size - 1) + pmod(xxhash64(node), 65536) / 65536 AS rank")
    by_bucket = candidates_df.join(
        candidates_df.groupBy("node").agg(rank), "node"
    ).groupBy("bucket")
    leaders_df = by_bucket.agg(
        F.max_by("node", "rank"), F.max_by("length", "rank"), F.max("rank")
    )
    joined_df = lookup(
        candidates_df,
        leaders_df.toDF("bucket", "leader", "its_length", "rank"),
        "bucket",
        "inner",
    )
    votes_df = joined_df.groupBy("node", "leader", "rank").agg(
        F.expr(f"nullif(count_if(node != leader AND {_LENGTH_FILTER}), 0) AS votes")
    )
    return votes_df.groupBy("node").agg(
        F.max_by("leader", "rank").alias("top"),
        F.max_by("leader", "votes").alias("leader"),
    )


def _compare_tile(rows: Sequence[dict]) -> Iterator[tuple[int, int, int, bool]]:
    """Yield the near pairs in one tile, skipping pairs already connected by its earlier matches."""
    sides = (
        [row for row in rows if row["block"] == row[side]] for side in ("low", "high")
    )
    is_single_block = rows[0]["low"] == rows[0]["high"]
    for a, b in (
        itertools.combinations(rows, 2)
        if is_single_block
        else itertools.product(*sides)
    ):
        if a["root"] == b["root"] or a["buckets"].isdisjoint(b["faced"]):
            continue
        match_threshold = max_allowed_edits(len(a["text"]), len(b["text"]))
        max_lengths = (len(record["text"]) + record["radius"] for record in (a, b))
        limit = max_allowed_edits(*max_lengths) + a["radius"] + b["radius"]
        if (distance := edits(a["text"], b["text"], match_threshold, limit)) <= limit:
            yield a["node"], b["node"], distance, distance <= match_threshold
        if distance <= match_threshold:
            for row in [record for record in rows if record["root"] == b["root"]]:
                row["root"] = a["root"]


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        b.slice(i, BLOCK_TEXTS) for b in batches for i in range(0, len(b), BLOCK_TEXTS)
    )
    rows = (
        row | {"buckets": set(row["buckets"])}
        for chunk in chunks
        for row in chunk.to_pylist()
    )
    tiles = itertools.groupby(rows, lambda row: (row["low"], row["high"]))
    near_pairs = (pair for _, tile in tiles for pair in _compare_tile(list(tile)))
    for pair_batch in itertools.batched(near_pairs, BLOCK_TEXTS**2):
        yield pa.record_batch(list(zip(*pair_batch)), ["a", "b", "distance", "alike"])


def _compare_in_tiles(
    assignments_df: DataFrame, texts_df: DataFrame, steps: StepWriter
) -> DataFrame:
    """Return near pairs by comparing each ``node`` in a ``block`` with those in the ``other`` block."""
    tile_keys = ("least(block, other) AS low", "greatest(block, other) AS high")
    assignments_df = assignments_df.selectExpr(
        *tile_keys, "block", "node", "root", "radius", "buckets", "faced"
    )
    tiles_df = bloom_filter_join(
        texts_df.select("node", "text"), steps.keep(assignments_df), "node"
    )
    tiles_df = tiles_df.repartition(steps.tasks, "low", "high")
    tiles_df = tiles_df.sortWithinPartitions("low", "high", "block")
    return steps.keep(
        tiles_df.mapInArrow(_compare_tiles, _NEAR_PAIR_SCHEMA), runs_python=True
    )


def _assign_blocks(nodes: DataFrame, by: str) -> DataFrame:
    """Hash-partition the nodes of each `by` value into blocks, based on count and total ``length``."""
    num_blocks = f"greatest(count(*) DIV {BLOCK_TEXTS}, sum(length) DIV {BLOCK_CHARS}) + 1 AS shares"
    block_id = (
        f"shiftrightunsigned(xxhash64({by}, pmod(xxhash64(node), shares)), 1) AS block"
    )
    return lookup(nodes, nodes.groupBy(by).agg(F.expr(num_blocks)), by).selectExpr(
        "*", block_id
    )


def _match_to_leaders(texts_df: DataFrame, steps: StepWriter) -> DataFrame:
    """Return ``centre``, ``node`` and ``radius`` for the texts that match their ``leader``."""
    blocks_df = _assign_blocks(
        texts_df.filter("leader IS NOT NULL").drop("text"), "leader"
    )
    # Pair each block with a block that contains only its leader and sorts first.
    leader_blocks_df = blocks_df.selectExpr(
        "leader AS node", "~block AS block", "block AS other"
    ).distinct()
    assignments_df = leader_blocks_df.union(
        blocks_df.selectExpr("node", "block", "~block")
    )
    assignments_df = assignments_df.selectExpr(
        "*", "node root", "0 radius", "array(0) buckets", "array(0) faced"
    )
    return _compare_in_tiles(assignments_df, texts_df, steps).selectExpr(
        "a AS centre", "b AS node", "distance radius"
    )


def _build_block_pairs(block_members_df: DataFrame) -> DataFrame:
    """Return (``block``, ``other``) pairs with ``shared`` buckets and the other's root and length stats."""
    stats_df = block_members_df.groupBy("bucket", "faces", "block").agg(
        F.expr(
            "struct(min(root) first, max(root) last, min(shortest) low, max(longest) high) has"
        )
    )
    other_stats_df = stats_df.selectExpr(
        "faces AS bucket", "block AS other", "has AS theirs"
    )
    pairs_df = lookup(stats_df, other_stats_df, "bucket", "inner").filter(
        "least(has.first, theirs.first) < greatest(has.last, theirs.last)"
        " AND has.low <= theirs.high AND has.high >= theirs.low"
    )
    return pairs_df.groupBy("block", "other").agg(
        F.expr("collect_list(bucket) AS shared"),
        F.expr(
            "IF(min(theirs.first) = max(theirs.last), min(theirs.first), NULL) AS only_root"
        ),
        F.expr("min(theirs.low) AS lower"),
        F.expr("max(theirs.high) AS upper"),
    )


def _find_near_pairs(
    members: DataFrame,
    blocking_keys_df: DataFrame,
    texts_df: DataFrame,
    steps: StepWriter,
) -> DataFrame:
    """Return pairs from paired buckets that have different roots and are within the limit plus radii.

    `members` has ``node``, ``root``, ``radius``, ``bucket`` and ``faces``, the bucket to compare
    against. This pairing is symmetric, and a bucket may be paired with itself. A block holds texts
    of similar length with the same blocking key (``kin``), which therefore share many buckets. Each
    text is sent once to every block that may contain a match.
    """
    length_binned_key = F.expr(
        f"xxhash64(kin, int(log({1 + 2 * MAX_EDIT_RATIO}D, length + 1)))"
    )
    nodes = blocking_keys_df.withColumn("kin", length_binned_key)
    block_members_df = steps.keep(
        members.join(_assign_blocks(nodes, "kin"), "node").selectExpr(
            "* EXCEPT (kin, length)",
            f"floor((length - radius) * {1 - MAX_EDIT_RATIO}D) AS shortest",
            "length + radius AS longest",
        )
    )
    bucket_aggs = F.collect_list("bucket").alias("buckets"), F.collect_list(
        "faces"
    ).alias("faced")
    per_node_df = block_members_df.groupBy(
        *block_members_df.drop("bucket", "faces").columns
    ).agg(*bucket_aggs)
    assignments_df = per_node_df.join(
        _build_block_pairs(block_members_df), "block"
    ).filter(
        "NOT root <=> only_root AND shortest <= upper AND longest >= lower"
        " AND arrays_overlap(buckets, shared)"
    )
    return _compare_in_tiles(assignments_df, texts_df, steps)


def _find_near_centre_pairs(
    centres_df: DataFrame, texts_df: DataFrame, steps: StepWriter
) -> DataFrame:
    """Run `_find_near_pairs` on the centres in each ``bucket``, with ``top`` as the blocking key."""
    buckets_df = centres_df.groupBy("bucket").agg(
        F.expr("min(root) != max(root) AS is_mixed")
    )
    members = steps.keep(
        lookup(centres_df, buckets_df.filter("is_mixed"), "bucket", "left_semi")
    )
    blocking_keys_df = texts_df.selectExpr("node", "top AS kin", "length").join(
        members, "node", "left_semi"
    )
    return _find_near_pairs(
        members.withColumn("faces", F.col("bucket")), blocking_keys_df, texts_df, steps
    )


def _doubtful(near: DataFrame, groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the texts that could link two nearby centres that neither match nor share a component.

    In each such pair, the centre with more texts gets a bucket for its own texts, paired with one
    bucket for the texts of all its smaller neighbours. A large group's texts are therefore listed
    once, regardless of how many neighbours it has.
    """
    pairs_df = near.filter("NOT alike")
    for side in "ab":
        group_struct = f"struct(size, centre, root, radius, length) AS of_{side}"
        pairs_df = lookup(
            pairs_df,
            groups.selectExpr(f"centre AS {side}", group_struct),
            side,
            "inner",
        )
    ordered_pairs_df = pairs_df.filter("of_a.root != of_b.root").selectExpr(
        "distance", "greatest(of_a, of_b) AS large", "least(of_a, of_b) AS small"
    )
    both_directions = (
        "stack(2, large.centre, large, small, ~large.centre, small, large)"
    )
    # The distance that a text's radius plus the allowed edits must cover to reach the nearest neighbour.
    gaps_df = (
        ordered_pairs_df.selectExpr(
            "distance", f"{both_directions} AS (bucket, own, other)"
        )
        .selectExpr(
            "bucket",
            "own.centre",
            "own.root",
            "other",
            "distance - other.radius AS gap",
        )
        .groupBy("bucket", "centre", "root")
        .agg(
            F.expr("min(gap) AS gap"),
            F.expr(
                f"min(gap - floor({MAX_EDIT_RATIO}D * other.length)) AS beyond_theirs"
            ),
        )
    )
    return (
        lookup(nodes.drop("root"), gaps_df, "centre", "inner")
        .filter(
            f"radius >= least(gap - floor({MAX_EDIT_RATIO}D * length), beyond_theirs)"
        )
        .selectExpr(
            "bucket", "~bucket AS faces", "node", "root", "0L AS radius", "length"
        )
    )


def _find_near_text_pairs(
    borderline_df: DataFrame, texts_df: DataFrame, steps: StepWriter
) -> DataFrame:
    """Run `_find_near_pairs` on the `_doubtful` texts, blocking on each one's largest paired bucket."""
    sizes_df = borderline_df.groupBy(F.col("bucket").alias("faces")).count()
    blocking_keys_df = lookup(borderline_df, sizes_df, "faces", "inner").groupBy(
        "node", "length"
    )
    blocking_keys_df = blocking_keys_df.agg(
        F.expr("max_by(faces, struct(count, faces)) AS kin")
    )
    return _find_near_pairs(
        borderline_df.drop("length"), blocking_keys_df, texts_df, steps
    )


def _cluster_candidates(
    candidates_df: DataFrame, texts_df: DataFrame, steps: StepWriter
) -> DataFrame:
    """Cluster the candidates into connected components and return their `union_find` roots."""

    def merge_matches(roots_df: DataFrame, near: DataFrame) -> DataFrame:
        edges_df = near.filter("alike").select("a", "b")
        return (
            roots_df
            if edges_df.isEmpty()
            else union_find(roots_df.toDF("a", "b").union(edges_df), steps)
        )

    leader_matches_df = _match_to_leaders(texts_df, steps)
    roots_df = union_find(
        leader_matches_df.selectExpr("node AS a", "centre AS b"), steps
    )
    nodes = texts_df.join(leader_matches_df, "node", "left").selectExpr(
        "node",
        "length",
        "coalesce(centre, node) AS centre",
        "coalesce(radius, 0) AS radius",
    )
    nodes = steps.keep(with_root(nodes, roots_df, "node", "root"))
    max_aggs = (F.max(name).alias(name) for name in ("root", "radius", "length"))
    groups = nodes.groupBy("centre").agg(*max_aggs, F.count("*").alias("size"))
    centres_df = candidates_df.join(nodes, "node").select("bucket", "centre").distinct()
    centres_df = lookup(centres_df, groups.drop("length", "size"), "centre", "inner")
    near = _find_near_centre_pairs(
        centres_df.withColumnRenamed("centre", "node"), texts_df, steps
    )
    roots_df = merge_matches(roots_df, near)
    if near.filter("NOT alike").isEmpty():
        return roots_df
    groups = with_root(groups.drop("root"), roots_df, "centre", "root")
    return merge_matches(
        roots_df,
        _find_near_text_pairs(
            steps.keep(_doubtful(near, groups, nodes)), texts_df, steps
        ),
    )


def find_components(documents: DataFrame) -> DataFrame:
    """Map each `digest` in a multi-row group to its ``component_id``, the group's lowest ``doc_id``."""
    rows = documents.select(
        "doc_id", digest("text").alias("digest"), whole("text").alias("text")
    )
    with staged_steps(documents) as steps:
        distinct_df, candidates_df = _banded(rows, steps)
        nodes = steps.keep(
            distinct_df.join(_select_leaders(candidates_df), "node").drop(
                "lowest", "size"
            )
        )
        texts_df = steps.keep(
            bloom_filter_join(rows.drop("doc_id"), nodes, "digest")
            .distinct()
            .drop("digest")
        )
        clustered_df = with_root(
            distinct_df,
            _cluster_candidates(candidates_df, texts_df, steps),
            "node",
            "root",
        )
        components_df = clustered_df.groupBy("root").agg(
            F.min("lowest"), F.sum("size") > 1
        )
        components_df = components_df.toDF(
            "root", "component_id", "has_several"
        ).filter("has_several")
        labelled_df = lookup(clustered_df, components_df, "root", "inner")
        return steps.result(labelled_df.select("digest", "component_id"))


def with_component_id(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace ``digest`` with the ``component_id`` from `find_components`, defaulting to ``doc_id``."""
    labelled_df = lookup(rows, groups, "digest").drop("digest")
    return labelled_df.withColumn("component_id", F.coalesce("component_id", "doc_id"))
