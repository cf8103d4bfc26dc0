"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad from its own surface features and those of the previous and next
lines, and transition weights couple adjacent labels. Forward-backward gives each line's probability
of being good, and the document score is the length-weighted mean of these probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from estatehub.llm.corpus import labelled_sample
from estatehub.llm.random_fields import Forest, RandomField
from estatehub.llm.texts import (
    sizes_to_offsets,
    map_text_batches,
    iter_batches,
    to_struct_array,
    tokenize_words,
)

BAD, GOOD = 0, 1
# The fraction of a line in each of these character classes is a feature.
CHARACTER_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b".,;:",
    b"!?",
    b"|/\\<>[]{}",
    b"#$%&*+=@^_~`",
)
# Labels are per document, so every n-th document is appended to the previous one's chain. This
# gives the CRF training examples of label transitions within a chain.
SPLICE_INTERVAL = 4
L2_PENALTY = 1.0
RESULT_SCHEMA = "score double, line_scores array<double>"


class LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch of texts."""

    document: np.ndarray
    length: np.ndarray
    surface: np.ndarray

    @property
    def starts_document(self) -> np.ndarray:
        return np.diff(self.document, prepend=-1) != 0


def _extract_line_features(texts: pa.Array) -> LineFeatures:
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.utf8_trim_whitespace(line_lists.flatten())
    non_blank = pc.greater(pc.binary_length(lines), 0)
    lines = lines.filter(non_blank)
    doc_index = pc.list_parent_indices(line_lists).filter(non_blank).to_numpy()
    length = pc.utf8_length(lines).to_numpy()
    doc_line_keys = (
        doc_index * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )
    _, inverse, occurrences = np.unique(
        doc_line_keys, return_inverse=True, return_counts=True
    )
    ends_sentence = pc.is_in(pc.utf8_slice_codeunits(lines, -1), pa.array(list('.?"')))
    ratios = np.sqrt(
        np.column_stack(
            [_compute_character_ratios(lines), *_compute_word_ratios(lines)]
        )
    )
    log_length = np.log1p(np.minimum(length, 1000)) / np.log(1000)
    # Ratios are more informative in long lines, so include their interaction with length.
    features = [
        ratios,
        ratios * log_length[:, None],
        log_length,
        occurrences[inverse] > 1,
        ends_sentence,
    ]
    return LineFeatures(doc_index, length, np.column_stack(features))


def _compute_character_ratios(lines: pa.Array) -> np.ndarray:
    num_classes = len(CHARACTER_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(CHARACTER_CLASSES, start=1):
        byte_to_class[list(chars)] = class_id
    byte_lengths = pc.binary_length(lines).to_numpy()
    line_bytes = np.frombuffer(b"".join(lines.cast(pa.binary()).to_pylist()), np.uint8)
    flat_index = np.repeat(np.arange(len(lines)) * num_classes, byte_lengths)
    flat_index += byte_to_class[line_bytes]
    counts = np.bincount(flat_index, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    )
    return counts[:, 1:] / byte_lengths[:, None]


def _compute_word_ratios(lines: pa.Array) -> list[np.ndarray]:
    """Return per-line ratios of consecutively repeated, duplicate, short and long words."""
    words = tokenize_words(lines)
    line_index = words.owners
    vocab_size = max(len(words.vocabulary), 1)
    line_word_keys = line_index * vocab_size + words.ids
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    masks = (
        np.diff(line_word_keys, prepend=-1) == 0,
        np.diff(np.sort(line_word_keys), prepend=-1) == 0,
        word_lengths <= 3,
        word_lengths >= 20,
    )
    return [
        np.bincount(line_index, mask, len(lines)) / np.maximum(words.counts, 1)
        for mask in masks
    ]


def _add_neighbour_features(
    features: np.ndarray, starts_chain: np.ndarray
) -> np.ndarray:
    """Combine each line's features with those of the previous and next lines.

    At a chain boundary, the line's own features replace those of the missing neighbour.
    """
    index = np.arange(len(features))
    ends_chain = np.roll(starts_chain, -1)
    prev_features = features[index - ~starts_chain]
    next_features = features[index + ~ends_chain]
    return np.column_stack(
        [
            np.ones(len(index)),
            starts_chain,
            ends_chain,
            features,
            prev_features,
            next_features,
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    field: RandomField

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 6000,
        max_bytes: int = 24 * 2**20,
    ) -> QualityModel:
        """Train on ``labels.quality`` (1 is good), sampling up to `max_documents` and `max_bytes`.

        Lines inherit their document's label. Without labels, every line scores 0.5.
        """
        sample = labelled_sample(
            documents, labels, ["quality"], max_documents, max_bytes
        )
        return cls.from_examples(
            sample["text"].combine_chunks(), sample["quality"].to_numpy() > 0
        )

    @classmethod
    def from_examples(cls, texts: pa.Array, is_good: np.ndarray) -> QualityModel:
        feature_batches = []
        index_batches = []
        doc_offset = 0
        for batch in iter_batches(texts):
            lines = _extract_line_features(batch)
            feature_batches.append(lines.surface)
            index_batches.append(lines.document + doc_offset)
            doc_offset += len(batch)
        doc_index = np.concatenate(index_batches)
        starts_chain = (
            np.diff(doc_index - (doc_index + 1) // SPLICE_INTERVAL, prepend=-1) != 0
        )
        features = _add_neighbour_features(np.vstack(feature_batches), starts_chain)
        states = np.where(is_good[doc_index], GOOD, BAD)
        return cls(
            RandomField.fit(
                Forest.of_chains(starts_chain), features, states, 2, L2_PENALTY
            )
        )

    def assess(self, text: Column | str) -> Column:
        """Return a ``score`` from 0 (bad) to 1 (good) and ``line_scores`` for the non-blank lines.

        A null, empty or blank text has no good lines and scores 0.
        """
        return map_text_batches(self.assess_array, text, RESULT_SCHEMA)

    def assess_array(self, texts: pa.Array) -> pa.StructArray:
        lines = _extract_line_features(texts)
        features = _add_neighbour_features(lines.surface, lines.starts_document)
        prob_good = self.field.marginals(
            Forest.of_chains(lines.starts_document), features
        )[:, GOOD]
        prob_good = prob_good.clip(0, 1)
        line_counts, total_length, good_length = (
            np.bincount(lines.document, weight, len(texts))
            for weight in (None, lines.length, lines.length * prob_good)
        )
        return to_struct_array(
            score=good_length / np.maximum(total_length, 1),
            line_scores=pa.ListArray.from_arrays(
                sizes_to_offsets(line_counts), prob_good
            ),
        )
