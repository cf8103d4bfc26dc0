"""Encode texts as token ids using a Hugging Face `tokenizers` definition file."""

from __future__ import annotations

import functools
import itertools
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from estatehub.llm.texts import flat_map_chunks

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_IDS_TYPE = pa.list_(pa.uint32())
WORD_CACHE_SIZE = 200_000

# The pipeline of a tokenizer that encodes each lowercased word independently and drops whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_LEVEL_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Printable ASCII and accented Latin letters: all Unicode libraries agree on their case and class.
PLAIN_CHUNK_PATTERN = r"^[!-~À-ÿ]*$"
# A byte-level vocabulary maps unprintable bytes to code points starting at U+0100.
UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
BYTE_TO_CODEPOINT = dict(zip(UNPRINTABLE_BYTES, itertools.count(0x100)))


@dataclass(frozen=True)
class TokenizerDefinition:
    """A tokenizer's JSON definition, serialized with the job so executors do not need the file."""

    definition: str
    wordwise: bool

    @classmethod
    def load(cls, path: str | Path | None = None) -> TokenizerDefinition:
        """Load from `path`, which defaults to `DEFAULT_TOKENIZER_FILE` in ``$TOKENIZER_DIR``."""
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        config |= {"truncation": None, "padding": None}
        is_word_level = all(
            config[name] == step for name, step in WORD_LEVEL_PIPELINE.items()
        ) and not any(
            token["normalized"] or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
        return cls(json.dumps(config), is_word_level)


class Encoder:
    """Encodes texts as token ids without adding special tokens.

    If the tokenizer encodes each word independently, token ids are cached per word.
    """

    def __init__(self, vocabulary: TokenizerDefinition):
        self.vocabulary = vocabulary
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.vocabulary.definition)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self.vocabulary.wordwise:
            return flat_map_chunks(texts, self._encode_chunks)
        return self._encode_each(texts)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encode = functools.partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array(
            [np.array(encode(text).ids, np.uint32) for text in texts.to_pylist()],
            TOKEN_IDS_TYPE,
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Lowercase and split plain chunks in bulk, falling back to the full tokenizer for others."""
        is_plain = np.asarray(pc.match_substring_regex(chunks, PLAIN_CHUNK_PATTERN))
        for token in self._tokenizer.get_added_tokens_decoder().values():
            is_plain = is_plain & ~np.asarray(pc.match_substring(chunks, token.content))
        pretokenized = pc.replace_substring_regex(
            pc.utf8_lower(chunks.filter(is_plain)), WORD_PATTERN, r"\0 "
        )
        encoded = [
            flat_map_chunks(pretokenized, self._encode_words),
            self._encode_each(chunks.filter(~is_plain)),
        ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        num_cached = len(self._words)
        tokenize = self._tokenizer.model.tokenize
        indexed = pa.concat_arrays([self._words, words]).dictionary_encode()
        new_words = indexed.dictionary[num_cached:]
        byte_level_words = (
            (
                word
                if word.isascii()
                else word.encode().decode("latin-1").translate(BYTE_TO_CODEPOINT)
            )
            for word in new_words.to_numpy(zero_copy_only=False)
        )
        new_ids = ([token.id for token in tokenize(word)] for word in byte_level_words)
        ids = pa.concat_arrays(
            [self._ids, pa.array(new_ids, TOKEN_IDS_TYPE, size=len(new_words))]
        )
        self._words, self._ids = (
            indexed.dictionary[:WORD_CACHE_SIZE],
            ids[:WORD_CACHE_SIZE],
        )
        return ids.take(indexed.indices[num_cached:])
