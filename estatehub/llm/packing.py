"""Pack documents into training sequences using a histogram of their lengths.

Best-fit decreasing only needs the number of pieces of each length, so the packing plan is built
from at most one count per length, regardless of corpus size. The plan assigns a slot to the n-th
piece of each length, and pieces are joined to their slots on that rank.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatehub.llm.texts import sizes_to_offsets, map_text_batches, concat_ranges
from estatehub.llm.tokens import Encoder, TokenizerDefinition
from estatehub.storage.folders import get_shared_scratch_dir

MAX_SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1
TOKEN_ID_DTYPE = np.dtype("<u4")


class PackingPattern(NamedTuple):
    """A layout shared by `count` sequences: ``copies`` pieces for each ``(length, copies)`` run."""

    room: int
    count: int
    runs: tuple[tuple[int, int], ...]

    def extended(self, count: int, length: int, copies: int) -> PackingPattern:
        return PackingPattern(
            self.room - length * copies, count, (*self.runs, (length, copies))
        )


class SlotRange(NamedTuple):
    """Maps a rank range of same-length pieces to consecutive sequences, `copies` per sequence."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    first_offset: int
    copies: int


def split_into_pieces(
    documents: DataFrame,
    tokenizer: TokenizerDefinition,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result only if it exceeds `capacity`.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian
    unsigned 32-bit integers. A null or empty text yields one piece of length 1.
    """
    encoder = Encoder(tokenizer)

    def tokenize_and_split(texts: pa.Array) -> pa.ListArray:
        encoded = encoder.encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        lengths = np.diff(offsets) + 1
        piece_counts = -(-lengths // capacity)
        relative_starts = (
            concat_ranges(np.zeros_like(piece_counts), piece_counts) * capacity
        )
        starts = (
            np.repeat(sizes_to_offsets(lengths)[:-1], piece_counts) + relative_starts
        )
        piece_bytes = [part.tobytes() for part in np.split(ids, starts)[1:]]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(piece_counts), pa.array(piece_bytes, pa.binary())
        )

    pieces = map_text_batches(tokenize_and_split, "text", "array<binary>")
    return (
        documents.select("doc_id", pieces.alias("pieces"))
        .selectExpr("doc_id", "posexplode(pieces) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS length",
            "ids",
        )
    )


def pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing on `histogram[length]` pieces of each length.

    A sequence that receives a piece remains the best fit as long as that length still fits, so
    whole groups of sequences are filled at once. Each length adds at most two patterns.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    sorted_patterns = [PackingPattern(capacity, sum(histogram.values()), ())]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            best_fit = sorted_patterns.pop(
                bisect.bisect_left(sorted_patterns, (length,))
            )
            copies = min(best_fit.room // length, remaining)
            count = min(best_fit.count, remaining // copies)
            bisect.insort(sorted_patterns, best_fit.extended(count, length, copies))
            if count < best_fit.count:
                bisect.insort(
                    sorted_patterns, best_fit._replace(count=best_fit.count - count)
                )
            remaining -= count * copies
    return [pattern for pattern in sorted_patterns if pattern.runs]


def _iter_slot_ranges(patterns: Sequence[PackingPattern]) -> Iterator[SlotRange]:
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += pattern.count * copies
            yield SlotRange(
                length, first_rank, next_rank[length] - 1, sequence_id, offset, copies
            )
            offset += length * copies
        sequence_id += pattern.count


def place(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH, shards: int = 1024
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Other columns are preserved, and duplicate rows each get their own slot. Pieces of the same
    length are ranked in `shards` shards to avoid skew on common lengths. Which piece gets which
    slot of its length depends on the partitioning; the sequence sizes do not.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    shard = F.pmod(
        F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), shards
    )
    stored = get_shared_scratch_dir(spark).keep(
        pieces.select("length", shard.alias("shard"), F.struct("*").alias("row"))
    )
    histogram = dict(stored.groupBy("length").count().collect())
    plan = np.array(
        list(_iter_slot_ranges(pack_best_fit_decreasing(histogram, capacity))), np.int64
    )
    slots = pa.table(
        list(plan.reshape(-1, len(SlotRange._fields)).T), names=SlotRange._fields
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_starts = (
        stored.groupBy("length", "shard").count().withColumn("before", rank_offset)
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = stored.join(shard_starts, ["length", "shard"]).withColumn(
        "rank", F.col("before") + F.row_number().over(shard_window) - 1
    )
    # The plan is safe to broadcast because its size is bounded by the capacity c alone: at most 2c
    # patterns, each with fewer than sqrt(2c) lengths.
    return (
        ranked.join(F.broadcast(spark.createDataFrame(slots)), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "first_offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
