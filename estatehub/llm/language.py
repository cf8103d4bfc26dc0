"""Compression-based language identification.

Each language is modelled by a Zstandard raw-content dictionary: plain sample text that the
compressor can back-reference. A text is assigned the language whose dictionary gives the smallest
compressed size, and is rejected if the runner-up is too close.
"""

from __future__ import annotations

import itertools
import string
import zlib
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatehub.llm.corpus import bounded_sample, excerpt_long_text
from estatehub.llm.texts import map_text_batches, to_struct_array

UNDETERMINED = "und"
LETTER_PATTERN = r"\pL"
# Digits and punctuation carry little language signal and compress equally with every dictionary.
IGNORED_BYTES = (string.digits + string.punctuation).encode()
# Compress in blocks of this size, or a long text would match itself instead of the dictionary.
BLOCK_BYTES = 4096
EXCERPT_BYTES = 256
# Most of the signal comes from matches as short as a syllable or a short word.
LEVEL, SHORTEST_MATCH = 6, 4
# The margin at which the score is 0.5.
HALF_SCORE_MARGIN = 0.02
RESULT_SCHEMA = "lang_pred string, score double, margin double, rejected boolean"


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    lowercased = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [
        text.replace(b"\n", b" ").translate(None, IGNORED_BYTES) for text in lowercased
    ]


def _split_blocks(text: bytes, size: int) -> list[bytes]:
    return [text[start : start + size] for start in range(0, len(text), size)]


def _build_dictionary(texts: list[bytes], max_bytes: int) -> bytes:
    """Join distinct excerpts, taken round-robin so that no long text dominates the dictionary."""
    shuffled = (
        sorted(_split_blocks(text, EXCERPT_BYTES), key=zlib.crc32) for text in texts
    )
    interleaved = itertools.chain.from_iterable(
        itertools.zip_longest(*shuffled, fillvalue=b"")
    )
    return b" ".join(dict.fromkeys(interleaved))[:max_bytes]


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        LEVEL,
        source_size=BLOCK_BYTES,
        dict_size=len(dictionary),
        min_match=SHORTEST_MATCH,
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=parameters)


@dataclass(frozen=True)
class LanguageModel:
    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_documents: int = 500,
        dictionary_bytes: int = 2**16,
        max_languages: int = 500,
    ) -> LanguageModel:
        """Train on ``text`` and ``lang``, sampling at most `max_documents` per language.

        Each language's sample is capped at 16 times `dictionary_bytes`. A text longer than 5% of
        that cap (52,428 bytes by default) is reduced to excerpts spread over its full length.
        Rows with no language or no letters are ignored. More than `max_languages` distinct values
        raise a `ValueError`, which bounds the sample and model size without dropping a language.
        """
        training_df = documents.select("lang", "text").filter(
            F.col("lang") != UNDETERMINED
        )
        if training_df.select("lang").distinct().count() > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")
        max_bytes = 16 * dictionary_bytes
        training_df = training_df.withColumn(
            "text", excerpt_long_text("text", max_bytes)
        )
        sample = bounded_sample(training_df, "text", max_documents, max_bytes, ["lang"])
        sample = sample.filter(pc.match_substring_regex(sample["text"], LETTER_PATTERN))
        texts = defaultdict(list)
        for lang, text in zip(
            sample["lang"].to_pylist(), _normalize_texts(sample["text"])
        ):
            texts[lang].append(text)
        return cls(
            {
                lang: _build_dictionary(texts[lang], dictionary_bytes)
                for lang in sorted(texts)
            }
        )

    def identify(self, text: Column | str, min_margin: float = 0.005) -> Column:
        """Predict the language as a struct of ``lang_pred``, ``score``, ``margin``, ``rejected``.

        The margin is the fraction of bytes saved relative to the second-best language, or to no
        dictionary if there is only one language. The score increases with the margin from 0
        towards 1. A text below `min_margin` is rejected but keeps its prediction. Ties are broken
        alphabetically. A text with no letters, or any text if the model has no languages, is
        rejected as ``und`` with score 0.
        """
        return map_text_batches(
            lambda texts: self.identify_array(texts, min_margin), text, RESULT_SCHEMA
        )

    def identify_array(self, texts: pa.Array, min_margin: float) -> pa.StructArray:
        languages = list(self.dictionaries) or [UNDETERMINED]
        candidates = [*self.dictionaries.values(), b"", b""][: max(2, len(languages))]
        blocks = [_split_blocks(text, BLOCK_BYTES) for text in _normalize_texts(texts)]
        sizes = np.empty((len(texts), len(candidates)))
        for column, dictionary in enumerate(candidates):
            compress = _create_compressor(dictionary).compress
            sizes[:, column] = [
                sum(len(compress(block)) for block in text) for text in blocks
            ]

        lang_sizes = sizes[:, : len(languages)]
        second_best = np.partition(sizes, 1, axis=1)[:, 1]
        has_letter = np.asarray(pc.match_substring_regex(texts, LETTER_PATTERN))
        margin = (
            has_letter
            * (second_best - lang_sizes.min(axis=1))
            / np.maximum(second_best, 1)
        )
        lang_idx = np.where(has_letter, lang_sizes.argmin(axis=1), len(languages))
        return to_struct_array(
            lang_pred=pa.array([*languages, UNDETERMINED]).take(lang_idx),
            score=margin / (margin + HALF_SCORE_MARGIN),
            margin=margin,
            rejected=(margin < min_margin) | (margin == 0),
        )


def drop_unidentified(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out rows whose ``text`` the model rejects, keeping all columns."""
    return documents.filter(~model.identify("text")["rejected"])
