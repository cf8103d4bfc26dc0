"""Apply vectorized functions to a text column in size-bounded batches."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BATCH_BYTES = 4 * 2**20
WORD_SEPARATOR_PATTERN = r"[^\pL\pN\pM]+"


def whole(text: Column | str) -> Column:
    """Sanitize text for all operators: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_text_batches(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to batches of text sanitized by `whole`."""
    return map_column_batches(func, whole(text), return_type, batch_bytes)


def map_column_batches(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    batch_bytes: int,
) -> Column:
    """Apply `func` as an Arrow UDF to a non-null column, batched by `iter_batches`."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(batch) for batch in iter_batches(texts, batch_bytes)]
        )
        # Workers are reused across tasks and would otherwise hold peak memory through later stages.
        pa.default_memory_pool().release_unused()
        return results

    # Mark as nondeterministic so the optimizer does not re-evaluate the UDF in filters on its result.
    return F.arrow_udf(apply_in_batches, return_type).asNondeterministic()(column)


def iter_batches(
    texts: pa.Array, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split texts, or structs of texts, into consecutive batches under `max_bytes` plus one row."""
    columns = texts.flatten() if isinstance(texts, pa.StructArray) else [texts]
    batch_ids = (
        sizes_to_offsets(sum(pc.binary_length(col).to_numpy() for col in columns))[:-1]
        // max_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1).tolist(), len(texts)]
    return (texts[start:end] for start, end in itertools.pairwise(boundaries))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`: each segment's start offset, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


def flat_map_chunks(
    texts: pa.Array, func: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split each text on ASCII whitespace and flat-map `func` over the resulting chunks.

    Chunks are deduplicated before calling `func`, which saves most of the work on natural language.
    """
    chunks = pc.ascii_split_whitespace(texts)
    encoded = chunks.flatten().dictionary_encode()
    mapped = func(encoded.dictionary).take(encoded.indices)
    return pa.ListArray.from_arrays(mapped.offsets.take(chunks.offsets), mapped.values)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``n`` has ``vocabulary[ids[offsets[n]:offsets[n + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def tokenize_words(texts: pa.Array, alone: str | None = None) -> TokenizedTexts:
    """Tokenize texts into lowercase runs of letters, marks and digits.

    Each match of the optional regex `alone` is split off as a separate word.
    """

    def split_words(chunks: pa.Array) -> pa.ListArray:
        if alone:
            chunks = pc.replace_substring_regex(chunks, alone, r" \0 ")
        parts = pc.split_pattern_regex(pc.utf8_lower(chunks), WORD_SEPARATOR_PATTERN)
        is_word = pc.binary_length(parts.values).to_numpy() > 0
        offsets = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
        return pa.ListArray.from_arrays(
            offsets, parts.values.filter(is_word).dictionary_encode()
        )

    words = flat_map_chunks(texts, split_words)
    return TokenizedTexts(
        words.values.dictionary,
        words.values.indices.to_numpy(),
        words.offsets.to_numpy(),
    )
