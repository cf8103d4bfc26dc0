"""Document fingerprints that embed edit distance into Hamming distance.

At each step, a random walk over a text emits the current byte and flips a coin to decide whether
to advance. The coin flips depend only on the step and the byte and are shared by all texts, so the
walks of two texts resynchronise soon after an edit (Chakraborty, Goldenberg and Koucký,
"Streaming Algorithms for Embedding and Computing Edit Distance in the Low Distance Regime", 2016).

A fingerprint samples several walks at fixed steps and hashes each sampled byte to four bits (one
hex digit). The spacing between samples grows exponentially, so a fingerprint covers the whole text
and its size is logarithmic in the text length. Near-duplicate candidates are generated in
`walk_bands` and verified in `edit_groups`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatehub.llm.edit_groups import find_components, digest, with_component_id
from estatehub.llm.staging import staged_steps
from estatehub.llm.texts import sizes_to_offsets, map_column_batches, whole
from estatehub.storage.folders import get_shared_scratch_dir

NUM_WALKS = 3
NUM_COIN_FLIPS = 2**16
# Number of samples taken each time the step count doubles.
SAMPLES_PER_OCTAVE = 16
# Walks are vectorised across texts, in chunks of up to this many bytes.
LOCKSTEP_BYTES = 2**20
# With fewer texts than this, a scalar loop is faster and gives the same result.
MIN_LOCKSTEP_TEXTS = 8
MAX_BATCH_BYTES = 9 * 2**20
SEED = 7
HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
# Pads a walk that ends before the others.
END_MARKER = ord("-")


class RandomWalkEmbedding:
    """Random-walk embedding whose seeded lookup tables are shared by all texts."""

    def __init__(self):
        rng = np.random.RandomState(SEED)
        # All byte values read one cyclic sequence of coin flips, each at its own offset.
        self.offsets = rng.randint(NUM_COIN_FLIPS, size=(256, NUM_WALKS)).astype(
            np.uint16
        )
        heads = np.append(
            np.flatnonzero(rng.randint(2, size=NUM_COIN_FLIPS - 1)), NUM_COIN_FLIPS - 1
        )
        flip_idx = np.arange(NUM_COIN_FLIPS)
        self.dwell = (heads[np.searchsorted(heads, flip_idx)] - flip_idx + 1).astype(
            np.uint16
        )
        self.digits = HEX_DIGITS[[rng.permutation(256) % 16 for _ in range(NUM_WALKS)]]
        self.spans = np.repeat([1, *2 ** np.arange(30)], SAMPLES_PER_OCTAVE)
        self.ends = np.cumsum(self.spans)
        self.samples = (
            self.ends - 1 - (rng.random(len(self.spans)) * self.spans).astype(int)
        )

    def clocks(self, texts: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return, per text, the step at which each walk exits each byte, mod `NUM_COIN_FLIPS`."""
        # Allocate one large buffer: unlike many small ones, it is returned to the OS when freed.
        bounds = sizes_to_offsets([len(text) for text in texts])
        exit_steps = np.split(
            np.empty((NUM_WALKS, bounds[-1]), np.uint16), bounds[1:-1], axis=1
        )
        active = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        steps, start = np.zeros((len(texts), NUM_WALKS), np.uint16), 0
        while active := [i for i in active if len(texts[i]) > start]:
            # End the chunk no later than the median active text length, to limit padding.
            end = min(
                start + LOCKSTEP_BYTES // len(active) + 1,
                len(texts[active[len(active) // 2]]),
            )
            padded = np.zeros((end - start, len(active)), np.uint8)
            for column, i in enumerate(active):
                padded[: len(texts[i]) - start, column] = texts[i][start:end]
            chunk = self.offsets.take(padded, axis=0)
            walk_fn = (
                self._one_by_one
                if len(active) < MIN_LOCKSTEP_TEXTS
                else self._in_lockstep
            )
            walk_fn(chunk.reshape(len(chunk), -1), steps[: len(active)].ravel())
            for column, i in enumerate(active):
                exit_steps[i][:, start:end] = chunk[: len(texts[i]) - start, column].T
            steps, start = chunk[-1], end
        return exit_steps

    def _in_lockstep(self, chunk: np.ndarray, steps: np.ndarray) -> None:
        """Overwrite each column of offsets with its walk's exit steps, resuming from `steps`."""
        flip_idx = np.empty_like(steps)
        add = np.add
        get_dwell = self.dwell.take
        for row in chunk:
            steps = add(steps, get_dwell(add(steps, row, flip_idx)), row)

    def _one_by_one(self, chunk: np.ndarray, steps: np.ndarray) -> None:
        dwell = self.dwell.astype(np.uint8).tobytes()
        mask = NUM_COIN_FLIPS - 1
        for column, step in zip(chunk.T, steps.tolist()):
            column[:] = [
                step := step + dwell[step + offset & mask] & mask
                for offset in column.tolist()
            ]

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.binary()).dictionary_encode()
        unique_texts = [
            np.frombuffer(text, np.uint8) for text in encoded.dictionary.to_pylist()
        ]
        fingerprints = map(self._sampled, unique_texts, self.clocks(unique_texts))
        return pa.array(fingerprints, pa.string()).take(encoded.indices)

    def _sampled(self, text: np.ndarray, steps: np.ndarray) -> str:
        exit_steps = steps.astype(np.int64)
        wraparounds = steps[:, 1:] < steps[:, :-1]
        if wraparounds.any():
            exit_steps[:, 1:] += NUM_COIN_FLIPS * np.cumsum(wraparounds, axis=1)
        counts = (
            np.searchsorted(self.samples, exit_steps[:, -1])
            if len(text)
            else [0] * NUM_WALKS
        )
        digits = np.full((max(*counts, 1), NUM_WALKS), END_MARKER, np.uint8)
        for walk, count in enumerate(counts):
            sampled_bytes = text[
                exit_steps[walk].searchsorted(self.samples[:count], "right")
            ]
            digits[:count, walk] = self.digits[walk][sampled_bytes]
        return digits.tobytes().decode()

    def likeness(self, left: str, right: str) -> float:
        if left == right:
            return 1.0
        size = max(len(left), len(right))
        a = _fingerprint_to_matrix(left, size)
        b = _fingerprint_to_matrix(right, size)
        weights = self.spans[: len(a), None]
        has_sample = (a != END_MARKER) | (b != END_MARKER)
        return float(
            (weights * (has_sample & (a == b))).sum() / (weights * has_sample).sum()
        )


def _fingerprint_to_matrix(fingerprint: str, size: int) -> np.ndarray:
    return np.frombuffer(
        fingerprint.ljust(size, chr(END_MARKER)).encode(), np.uint8
    ).reshape(-1, NUM_WALKS)


def compute_edit_fingerprints(*columns: str) -> Column:
    """Return a struct with the fingerprint of each column's full text, treating null as empty.

    Identical texts have identical fingerprints and are processed only once per batch.
    """
    embedding = RandomWalkEmbedding()

    def compute(texts: pa.Array) -> pa.Array:
        fingerprints = embedding.fingerprints(pa.concat_arrays(texts.flatten()))
        arrays = [
            fingerprints.slice(i * len(texts), len(texts)) for i in range(len(columns))
        ]
        return pa.StructArray.from_arrays(arrays, columns)

    fields = ", ".join(f"`{name}` string" for name in columns)
    texts = F.struct(*(whole(name).alias(name) for name in columns))
    return map_column_batches(compute, texts, f"struct<{fields}>", MAX_BATCH_BYTES)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Estimate the similarity of two fingerprints as the fraction of steps where their walks agree.

    Identical texts score 1, and unrelated texts of similar length about 0.1. Returns null if either
    input is null.
    """
    embedding = RandomWalkEmbedding()

    def compare(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist())
        return pa.array(
            [a and b and embedding.likeness(a, b) for a, b in pairs], pa.float64()
        )

    return F.arrow_udf(compare, "double")(left, right)


def find_near_duplicates(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Identical texts, including null and empty ones, always share a component, and there are no
    false-positive matches. At any text length, recall is at least 90% when random edits change 10%
    of the text, and close to 100% when edits are fewer or contiguous. Recall is lower for evenly
    spaced edits at every twelfth character or closer, which leave few walks unaffected.
    """
    fingerprint = compute_edit_fingerprints("text")["text"].alias("fingerprint")
    fingerprints_df = documents.select(
        "doc_id", digest("text").alias("digest"), fingerprint
    )
    return with_component_id(fingerprints_df, find_components(documents))


def compare_edits(versions_df: DataFrame, documents: DataFrame) -> DataFrame:
    """Measure the fingerprint similarity between each ``text`` and its ``edited`` version.

    `versions_df` must also have ``doc_id`` and, as a baseline, the ``next`` document's text.
    ``near_edited`` and ``near_next`` are the `likeness` of ``text`` to ``edited`` and ``next``.
    ``component_id`` is the text's component among `documents`, as in `find_near_duplicates`.
    Nulls are treated as empty strings, and long texts are not truncated.
    """
    components_df = find_components(documents)
    texts_df = versions_df.select("doc_id", "text", "edited", "next").fillna("")
    similarity_df = texts_df.withColumn(
        "of", compute_edit_fingerprints("text", "edited", "next")
    ).select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.col("of.text").alias("fingerprint"),
        F.col("of.edited").alias("edited_fingerprint"),
        likeness("of.text", "of.edited").alias("near_edited"),
        likeness("of.text", "of.next").alias("near_next"),
        digest("text").alias("digest"),
    )
    staging_dir = get_shared_scratch_dir(documents.sparkSession).new_child(
        "fingerprints"
    )
    with staged_steps(documents):
        similarity_df.write.parquet(staging_dir.path, compression="zstd")
    return with_component_id(
        staging_dir.parent.scan(similarity_df.schema, staging_dir.name), components_df
    )
