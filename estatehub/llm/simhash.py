"""Near-duplicate detection with SimHash, using pivot distances to prune candidate pairs.

Each distinct fingerprint gets a vector of Hamming distances to a fixed set of pivot fingerprints.
By the triangle inequality, the largest element-wise difference between two vectors is a lower bound
on the distance between their fingerprints, so only pairs with a small bound need to be verified.

Comparisons happen only within buckets. Bits are assigned to blocks round-robin, and fingerprints
within distance d differ in at most d blocks. Bucketing on every combination of all but d blocks
therefore guarantees no false negatives.
"""

from __future__ import annotations

import functools
import itertools
import math
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatehub.llm.corpus import version
from estatehub.llm.linking import filter_shared_buckets, union_find, with_root
from estatehub.llm.staging import StepWriter, staged_steps
from estatehub.llm.texts import map_text_batches
from estatehub.operators.joins import lookup

FINGERPRINT_BITS = 64
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42
NUM_PIVOTS = 32
# Approximate number of fingerprints per sub-bucket. A task holds two sub-buckets at a time.
SHARE_SIZE = 512
HASH_BATCH_SIZE = 2**15


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    digests = map(
        xxhash.xxh64_digest, map(b" ".join, shingles), itertools.repeat(HASH_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while hashes := b"".join(itertools.islice(digests, HASH_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bitwise strict majority of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_words` words forms a single shingle, and a text with no words hashes to 0.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return pa.array(np.frombuffer(b"".join(fingerprints), ">i8").astype(np.int64))

    return map_text_batches(hash_batch, text, "bigint")


def build_block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` match on at least one.

    More blocks mean more masks but smaller buckets. The block count minimizes the estimated cost.
    """

    def estimate_cost(num_blocks: int) -> float:
        key_bits = FINGERPRINT_BITS * (num_blocks - max_distance) / num_blocks
        return math.comb(num_blocks, max_distance) * (
            1 + 16 * num_fingerprints / 2**key_bits
        )

    block_count = min(range(max_distance + 1, FINGERPRINT_BITS + 1), key=estimate_cost)
    blocks = [
        sum(1 << bit for bit in range(first, FINGERPRINT_BITS, block_count))
        for first in range(block_count)
    ]
    return [
        sum(subset)
        for subset in itertools.combinations(blocks, block_count - max_distance)
    ]


def _to_bigint_literal(bits: int) -> str:
    return f"bigint('{bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)}')"


def _build_comparison_tiles(
    nodes: DataFrame, max_distance: int, writer: StepWriter
) -> DataFrame:
    """Build a ``members`` list for each sub-bucket and each pair of sub-buckets within a bucket."""
    rng = random.Random(HASH_SEED)
    distance_exprs = (
        f"tinyint(bit_count(fingerprint ^ {_to_bigint_literal(rng.getrandbits(FINGERPRINT_BITS))}))"
        for _ in range(NUM_PIVOTS)
    )
    masks = build_block_masks(nodes.count(), max_distance)
    bucket_keys = (
        f"xxhash64({n}, fingerprint & {_to_bigint_literal(mask)})"
        for n, mask in enumerate(masks)
    )
    members = nodes.selectExpr(
        "*", f"explode(array({', '.join(bucket_keys)})) AS bucket"
    )
    return (
        filter_shared_buckets(members, writer)
        .selectExpr(
            "*",
            f"array({', '.join(distance_exprs)}) AS pivots",
            f"size DIV {SHARE_SIZE} last",
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(node), last + 1) own",
            "explode(sequence(0, last)) other",
        )
        .groupBy("bucket", F.least("own", "other"), F.greatest("own", "other"))
        .agg(
            F.expr(
                "collect_list(struct(node, fingerprint, pivots, own - other side)) members"
            )
        )
        .select("members")
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find matching pairs within tiles and emit only enough edges to preserve connectivity."""
    for batch in batches:
        tiles = batch["members"]
        members = tiles.flatten()
        sizes = tiles.value_lengths().to_numpy()
        nodes, node_idx = np.unique(
            members.field("node").to_numpy(), return_inverse=True
        )
        fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
        pivots = members.field("pivots").flatten().to_numpy().reshape(-1, NUM_PIVOTS)
        side = members.field("side").to_numpy()
        tile_end = np.repeat(np.cumsum(sizes), sizes)
        root = np.arange(len(nodes))
        active = np.arange(len(node_idx))
        for offset in range(1, sizes.max(initial=0)):
            active = active[active + offset < tile_end[active]]
            left = active[side[active] == -side[active + offset]]
            left = left[root[node_idx[left]] != root[node_idx[left + offset]]]
            left = left[
                np.abs(pivots[left] - pivots[left + offset]).max(axis=1) <= max_distance
            ]
            left = left[
                np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
                <= max_distance
            ]
            root = _merge_components(root, node_idx[left], node_idx[left + offset])
        is_non_root = root != np.arange(len(nodes))
        yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[root[is_non_root]]})


def _merge_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union `left` with `right` pairwise and return the lowest index in each node's component."""
    while (root[left] != root[right]).any():
        endpoint_roots = root[left], root[right]
        np.minimum.at(root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (root != root[root]).any():
            root = root[root]
    return root


def assign_components(
    fingerprints: DataFrame, max_distance: int, writer: StepWriter
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each row's connected component.

    Expects ``doc_id`` and ``fingerprint`` columns. Identical fingerprints are collapsed into one
    node up front, so exact duplicates need no comparisons.
    """
    distinct_df = writer.keep(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    )
    nodes = distinct_df.selectExpr("fingerprint", "fingerprint AS node")
    find_edges = functools.partial(_find_spanning_edges, max_distance=max_distance)
    edges = _build_comparison_tiles(nodes, max_distance, writer).mapInArrow(
        find_edges, "a bigint, b bigint"
    )
    roots = union_find(writer.keep(edges.distinct()), writer)
    rooted_df = writer.keep(with_root(distinct_df, roots, "fingerprint", "root"))
    component_ids = rooted_df.groupBy("root").agg(F.min("lowest").alias("component_id"))
    labeled_df = lookup(rooted_df.drop("lowest"), component_ids, "root", "inner")
    return lookup(fingerprints, labeled_df, "fingerprint", "inner")


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, `simhash` ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. A component's id
    is its minimum ``doc_id``, or null if all of its ids are null. Null and blank texts are matched
    like any other text.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    with staged_steps(documents) as writer:
        fingerprints = writer.keep(
            documents.select("doc_id", fingerprint), runs_python=True
        )
        components = assign_components(fingerprints, max_distance, writer)
        components = components.select("doc_id", "fingerprint", "component_id")
        return writer.result(components)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate documents to one row per `near_duplicates` component, preserving all columns.

    Keeps the row with the lowest ``doc_id``, nulls last. Identical rows are also reduced to one.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    with staged_steps(documents) as writer:
        fingerprints = writer.keep(
            documents.select("doc_id", version(), fingerprint), runs_python=True
        )
        first_version = F.expr(
            "min_by(version, struct(doc_id IS NULL, version)) AS version"
        )
        representatives = (
            assign_components(fingerprints, max_distance, writer)
            .groupBy("root")
            .agg(first_version)
        )
        representatives = writer.result(representatives.select("version"))
    distinct_df = documents.select(
        version(), F.struct("*").alias("row")
    ).dropDuplicates(["version"])
    return distinct_df.join(representatives, "version", "left_semi").select("row.*")
