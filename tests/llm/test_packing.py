"""Test token IDs against the reference tokenizer and packing against naive best-fit decreasing."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from estatehub.llm import packing
from estatehub.llm.tokens import DEFAULT_TOKENIZER_FILE, Encoder, TokenizerDefinition
from tests.llm.support import (
    documents,
    edge_case_rows,
    prose,
    to_string_array,
    with_clashing_columns,
)
from tests.support import collect_dicts

EDGE_CASE_STRINGS = [
    *map(chr, range(0x180)),
    *"ΣİḰ 　漢😀",
    "<|endoftext|>",
    "'S",
    "'ll",
]


def tokenizer_path(name: str = DEFAULT_TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.mark.parametrize(
    ("name", "wordwise"), [(DEFAULT_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(name, wordwise):
    rng = np.random.default_rng(9)
    texts = [
        "".join(
            EDGE_CASE_STRINGS[n] for n in rng.integers(len(EDGE_CASE_STRINGS), size=6)
        )
        for _ in range(5000)
    ]
    texts += [f"It'S x{s}y {s} .{s}1" for s in EDGE_CASE_STRINGS] + [
        "",
        " ",
        "ab" * 5000,
    ]
    definition = TokenizerDefinition.load(tokenizer_path(name))
    expected = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    assert definition.wordwise == wordwise
    assert Encoder(definition).encode(to_string_array(texts)).to_pylist() == [
        encoding.ids for encoding in expected
    ]


@settings(max_examples=300)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_packing_plan_matches_naive_best_fit_decreasing(lengths):
    free_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length), default=24
        )
        if best_fit < 24:
            free_capacities.remove(best_fit)
        free_capacities.append(best_fit - length)
    patterns = packing.pack_best_fit_decreasing(Counter(lengths), 24)
    packed_counts = Counter()
    for pattern in patterns:
        for length, copies in pattern.runs:
            packed_counts[length] += copies * pattern.count
    assert sorted(free_capacities) == sorted(
        pattern.room for pattern in patterns for _ in range(pattern.count)
    )
    assert packed_counts == Counter(lengths)


def test_packing_plan_size_is_bounded_for_a_trillion_pieces():
    histogram = {length: 10**11 // length + length % 7 for length in range(1, 4097)}
    assert len(packing.pack_best_fit_decreasing(histogram, 4096)) <= 2 * 4096


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, prose(n, n % 40)) for n in range(200)] + edge_case_rows()
    rows += [(300, "a " * 63), (301, "a " * 64)]
    docs = with_clashing_columns(documents(spark, rows))
    placements_df = packing.place(
        packing.split_into_pieces(docs, TokenizerDefinition.load(), 64), 64, shards=7
    )
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, n // 64, n, *ids[n : n + 64]) for n in range(0, len(ids), 64)
        )

    sequences = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in collect_dicts(packing.assemble_sequences(placements_df))
    }
    actual = Counter()
    for row in collect_dicts(placements_df):
        ids = sequences[row["sequence_id"]][
            row["offset"] : row["offset"] + row["length"]
        ]
        actual[row["doc_id"], row["piece"], row["start"], *ids] += 1
    assert actual == expected
    num_tokens = sum(map(len, sequences.values()))
    assert (
        max(map(len, sequences.values())) == 64
        and len(sequences) <= num_tokens / 64 + 3
    )
