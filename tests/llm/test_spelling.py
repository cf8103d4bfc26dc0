"""Test spelling variants against a brute-force all-pairs comparison. Misspellings are synthetic."""

import itertools
import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from estatehub.llm import spelling
from estatehub.llm.automata import Acceptor, find_one_edit_pairs
from estatehub.llm.staging import staged_steps
from tests.llm.support import documents, edge_case_rows, with_clashing_columns
from tests.support import assert_same_rows, collect_dicts, frame, values

WORD_COUNT_SCHEMA = "word string, n bigint"


def is_within_one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_len = len(commonprefix([a, b]))
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


def reference_words(text) -> list[str]:
    return [
        token.encode().lower().decode()
        for token in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    ]


def reference_variants(counts: dict) -> list[dict]:
    rows = {}
    for word, n in counts.items():
        neighbors = sorted(
            (-counts[other], other)
            for other in counts
            if is_within_one_edit(word, other)
        )
        form = neighbors[0][1] if neighbors and -neighbors[0][0] >= 5 * n else None
        rows[word] = dict(
            word=word, form=form, n=n, n_near=len(neighbors), form_n=counts.get(form)
        )

    def find_root(word: str) -> str:
        return word if rows[word]["form"] is None else find_root(rows[word]["form"])

    return [row | {"root": find_root(word)} for word, row in rows.items()]


@given(st.sets(st.text("abé", max_size=5), min_size=1))
def test_acceptor_is_minimal_and_accepts_exactly_its_words(words):
    acceptor = Acceptor()

    def accepted_suffixes(state: int) -> frozenset:
        suffixes = {
            char + rest
            for char, target in acceptor.arcs[state].items()
            for rest in accepted_suffixes(target)
        }
        return frozenset(suffixes | {""} if acceptor.is_final[state] else suffixes)

    assert accepted_suffixes(acceptor.add(words)) == words
    assert len(set(map(accepted_suffixes, range(len(acceptor.arcs))))) == len(
        acceptor.arcs
    )


@given(st.sets(st.text("ab😀", min_size=3, max_size=4)))
def test_finds_each_one_edit_pair_exactly_once(words):
    pairs = itertools.combinations(sorted(words), 2)
    expected = [
        [a, b]
        for a, b in pairs
        if is_within_one_edit(a, b) and min(len(a), len(b)) == 3
    ]
    assert sorted(map(sorted, find_one_edit_pairs(Acceptor(), words, 3))) == expected


@pytest.mark.parametrize("max_words", [6, 20_000])
def test_variants_match_brute_force_regardless_of_partition_size(spark, max_words):
    rng = random.Random(1)
    words = {"".join(rng.choices("abÿ", k=rng.randint(0, 8))) for _ in range(900)}
    words |= {f"commonbeginning{word}" for word in sorted(words)[:150]}
    words |= {"z" * 3000, "z" * 3001, "z" * 1500 + "😀" + "z" * 1499}
    counts = {word: rng.choice([1, 5, 25, 125]) for word in sorted(words)}
    df = with_clashing_columns(frame(spark, WORD_COUNT_SCHEMA, *counts.items()))
    expected = reference_variants(counts)
    assert_same_rows(
        collect_dicts(spelling.group_variants(df, max_words=max_words)), expected
    )
    assert any(row["root"] not in (row["word"], row["form"]) for row in expected)


def test_words_with_common_prefix_are_split_across_partitions(spark):
    suffixes = map("".join, itertools.product("abcd", repeat=4))
    words_df = frame(
        spark,
        WORD_COUNT_SCHEMA,
        *((f"samebeginning{suffix}", 5) for suffix in suffixes),
    )
    with staged_steps(words_df) as steps:
        sizes_df = (
            spelling._partition_words(words_df, 20, steps).groupBy("part").count()
        )
        assert max(values(sizes_df, "count")) <= 20


def test_sums_duplicate_word_counts_and_drops_nulls(spark):
    rows = [
        ("colour", 3),
        ("colour", 2),
        ("color", 25),
        (None, 9),
        ("colors", None),
        ("colon", 0),
    ]
    assert values(spelling.group_variants(frame(spark, WORD_COUNT_SCHEMA, *rows))) == [
        ("color", None, "color", 25, 1, None),
        ("colour", "color", "color", 5, 1, 25),
    ]


def test_vocabulary_counts_whole_tokens_in_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (1, "ÉCOLES Écoles écoles×1STRAẞE " * 5 + ("Q" * 70_000 + " ") * 5),
    ]
    vocab_df = spelling.vocabulary(
        spelling.extract_word_occurrences(with_clashing_columns(documents(spark, rows)))
    )
    counts = Counter(word for _, text in rows for word in reference_words(text))
    assert dict(values(vocab_df)) == {
        w: n for w, n in counts.items() if len(w) >= 6 and n >= 5
    }
    assert counts["Écoles"] == 10
