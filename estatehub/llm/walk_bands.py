"""LSH band keys for edit distance, from shared random walks restarted at anchors in the text.

After a few dozen edits, walks over two whole texts rarely resynchronise. For banding, walks
therefore restart at content-defined anchors and are short enough that many contain no edit. Each
band combines bits sampled from the output of two walks. The two start far apart, so that a line
or passage common to many texts does not put them all in one bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from estatehub.llm.edit_distance import code_points
from estatehub.llm.texts import sizes_to_offsets, map_text_batches, iter_batches

# Texts are near-duplicates if their edit distance is at most this fraction of the longer length.
MAX_EDIT_RATIO = 0.1
NUM_BANDS = 128
ZONES, ZONES_APART = 8, (3, 4)
# Number of hash bits used to assign the shingles of a zone to bins.
BIN_BITS = 6
# A walk reads up to about MAX_SPAN characters, averaging two steps per character. Its anchor is
# the leading ANCHOR_SHARE of its span.
MAX_SPAN, ANCHOR_SHARE = 13, 0.75
BITS_PER_STEP = 2
# Ratio between the lower bounds of consecutive length classes.
LENGTH_CLASS_RATIO = 1.5
TEXTS_PER_BLOCK = 128
KEYS_PER_PART = 2**19
MAX_BATCH_BYTES = 2 * 2**20
SEED = 7
_EMPTY_SENTINEL = np.iinfo(np.int64).max
_ZONE_NUMBERS = np.arange(ZONES + 1)


def get_length_classes(length: int) -> range:
    """Return the length classes from a text's own to that of its longest possible near-duplicate.

    This guarantees that near-duplicates share a class.
    """
    max_length = math.ceil(length / (1 - MAX_EDIT_RATIO))
    first, last = (
        int(math.log(max(n, 1), LENGTH_CLASS_RATIO)) for n in (length, max_length)
    )
    return range(first, last + 1)


def _get_walk_spans(length: int) -> set[int]:
    """Return the walk spans for a text of this length. Short texts only fit short walks."""
    return {
        min(max(length_class - 3, 2), MAX_SPAN)
        for length_class in get_length_classes(length)
    }


class AnchoredWalks:
    """Random parameters shared by all texts: anchor bins, step coin flips and output bits."""

    def __init__(self):
        rng = np.random.RandomState(SEED)
        zone_pairs = [
            (zone, zone + distance)
            for distance in ZONES_APART
            for zone in range(ZONES - distance)
        ]
        self.zones = np.resize(zone_pairs, (NUM_BANDS, 2)).ravel()
        self.bins = self.zones << BIN_BITS
        for zone in range(ZONES):
            count = np.count_nonzero(self.zones == zone)
            self.bins[self.zones == zone] += (
                rng.permutation(count) << BIN_BITS
            ) // count
        self.coins = rng.randint(2, size=(2 * MAX_SPAN, 256)).astype(np.uint8)
        self.bits = rng.randint(2**BITS_PER_STEP, size=self.coins.shape).astype(
            np.uint8
        )
        self.salts = rng.randint(2**63, size=(MAX_SPAN + 1, NUM_BANDS), dtype=np.uint64)

    def anchors(self, codes: np.ndarray, span: int) -> np.ndarray:
        """Return each walk's start offset: the minimum hash in its bin or the next non-empty one."""
        shingle_size = math.ceil(ANCHOR_SHARE * span)
        hashes = np.zeros(max(len(codes), shingle_size + ZONES - 1), np.uint32)
        hashed_size = 1
        hashes[: len(codes)] = codes
        while hashed_size < shingle_size:
            step = min(hashed_size, shingle_size - hashed_size)
            hashes = (hashes[:-step] * 0x85EBCA6B + hashes[step:]) * 0x9E3779B1
            hashes ^= hashes >> 15
            hashed_size += step
        zone_edges = _ZONE_NUMBERS * -len(hashes) // ZONES
        bins = (_ZONE_NUMBERS[:-1] << BIN_BITS).repeat(zone_edges[:-1] - zone_edges[1:])
        bins |= hashes & (1 << BIN_BITS) - 1
        packed_shingles = np.arange(len(hashes), dtype="<i8")
        packed_shingles.view("<u4")[1::2] = hashes >> 1
        bin_minima = np.full(ZONES << BIN_BITS, _EMPTY_SENTINEL)
        np.minimum.at(bin_minima, bins, packed_shingles)
        nonempty_bins = np.flatnonzero(bin_minima != _EMPTY_SENTINEL)
        next_bins = nonempty_bins.take(
            nonempty_bins.searchsorted(self.bins), mode="wrap"
        )
        first_in_zone = nonempty_bins[
            nonempty_bins.searchsorted(self.zones << BIN_BITS)
        ]
        return bin_minima[
            np.where(next_bins >> BIN_BITS == self.zones, next_bins, first_in_zone)
        ].astype(np.uint32)

    def walked(self, texts: list[np.ndarray], span: int) -> np.ndarray:
        """Compute the band keys for a block of texts. Walks read zero padding past a text's end."""
        num_steps = 2 * span
        padding = np.zeros(ZONES + num_steps, np.uint32)
        concatenated = np.concatenate(
            [part for codes in texts for part in (codes, padding)]
        )
        symbols = (concatenated * 0x9E3779B1 >> 24).astype(np.uint8)
        text_offsets = sizes_to_offsets([len(codes) + len(padding) for codes in texts])[
            :-1, None
        ]
        positions = text_offsets + [self.anchors(codes, span) for codes in texts]
        signatures = np.zeros(positions.shape, np.uint64)
        for advances, bits in zip(self.coins[:num_steps], self.bits):
            current_symbols = symbols.take(positions)
            signatures <<= BITS_PER_STEP
            signatures |= bits.take(current_symbols)
            positions += advances.take(current_symbols)
        keys = (
            signatures[:, ::2] * 0x9E3779B97F4A7C15
            + signatures[:, 1::2]
            + self.salts[span]
        )
        return keys.view(np.int64)

    def bands(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of keys for each text, with `NUM_BANDS` keys per walk span."""
        text_codes = [code_points(text) for text in texts.to_pylist()]
        text_spans = [
            (i, span)
            for i, codes in enumerate(text_codes)
            for span in _get_walk_spans(len(codes))
        ]
        text_indices, spans = np.array(text_spans, int).reshape(-1, 2).T
        keys = np.empty((len(text_spans), NUM_BANDS), np.int64)
        for span in np.unique(spans).tolist():
            rows = np.flatnonzero(spans == span)
            for block in np.split(
                rows, range(TEXTS_PER_BLOCK, len(rows), TEXTS_PER_BLOCK)
            ):
                keys[block] = self.walked(
                    [text_codes[i] for i in text_indices[block]], span
                )
        offsets = sizes_to_offsets(
            np.bincount(text_indices, minlength=len(text_codes)) * NUM_BANDS
        )
        return pa.ListArray.from_arrays(offsets, keys.ravel())


def compute_band_keys(text: Column | str) -> Column:
    """Return a whole text's LSH bucket keys as concatenated 8-byte values. Null counts as empty.

    Spark stores and shuffles a binary value far more cheaply than an array.
    """
    walks = AnchoredWalks()

    def pack_keys(texts: pa.Array) -> pa.Array:
        keys = walks.bands(texts)
        keys_per_text = np.split(keys.values.to_numpy(), keys.offsets.to_numpy()[1:])[
            :-1
        ]
        return pa.array(
            [text_keys.tobytes() for text_keys in keys_per_text], pa.binary()
        )

    return map_text_batches(pack_keys, text, "binary", MAX_BATCH_BYTES)


def find_shared_keys(df: DataFrame, keys_col: str) -> DataFrame:
    """Return each band ``key`` shared by multiple rows, with its bucket ``size``.

    `keys_col` holds the stored output of `compute_band_keys`. Nearly all keys occur once, so
    instead of shuffling one row per key, keys are pre-aggregated per batch, split by value into
    partitions of bounded size, and shuffled as packed binary payloads.
    """
    num_partitions = df.count() * NUM_BANDS // KEYS_PER_PART + 1

    def pack_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            sub_batch
            for batch in batches
            for sub_batch in iter_batches(batch[0], MAX_BATCH_BYTES)
        ):
            key_counts = np.column_stack(
                np.unique(_unpack_longs(chunk), return_counts=True)
            )
            key_counts = key_counts[np.argsort(key_counts[:, 0] % num_partitions)]
            partition_ids, starts = np.unique(
                key_counts[:, 0] % num_partitions, return_index=True
            )
            payloads = [group.tobytes() for group in np.split(key_counts, starts)[1:]]
            yield pa.record_batch(
                {"part": partition_ids, "packet": pa.array(payloads, pa.binary())}
            )

    def merge_counts(partition: pa.Table) -> pa.Table:
        keys, counts = _unpack_longs(partition["packet"]).reshape(-1, 2).T
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        sizes = np.bincount(inverse, counts).astype(np.int64)
        shared_keys = (
            pa.array(unique_keys[sizes > 1]).view(pa.binary(8)).cast(pa.binary())
        )
        return pa.table({"key": shared_keys, "size": sizes[sizes > 1]})

    partial_counts_df = df.select(keys_col).mapInArrow(
        pack_partial_counts, "part bigint, packet binary"
    )
    return partial_counts_df.groupBy("part").applyInArrow(
        merge_counts, "key binary, size bigint"
    )


def _unpack_longs(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int64)
