"""Test random walks, edit distance and clustering against naive versions, using synthetic edits."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estatehub.llm import edit_distance, edit_groups, fingerprints, walk_bands
from estatehub.llm.neighbours import with_next_text
from tests.llm.support import (
    documents,
    brute_force_components,
    sort_nulls_first,
    edge_case_rows,
    prose,
    to_string_array,
    with_clashing_columns,
)
from tests.llm.test_near_duplicates import edited
from tests.support import values


def is_within_edit_distance(a: str, b: str, limit: int) -> bool:
    return edit_distance.edits(a, b, limit, limit) <= limit


def bands(texts) -> list[set]:
    return list(
        map(set, walk_bands.AnchoredWalks().bands(to_string_array(texts)).to_pylist())
    )


def reworded(text: str, fraction: float, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), int(fraction * len(words))):
        words[i] = prose(rng.random(), 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def embedding():
    return fingerprints.RandomWalkEmbedding()


@pytest.mark.parametrize("together", [1, 8])
def test_lockstep_walks_match_sequential_reference(embedding, monkeypatch, together):
    monkeypatch.setattr(fingerprints, "MIN_LOCKSTEP_TEXTS", together)

    def reference_walk(text: bytes, walk: int) -> str:
        output, pos = [], 0
        while pos < len(text):
            flip_index = (
                len(output) + int(embedding.offsets[text[pos], walk])
            ) % fingerprints.NUM_COIN_FLIPS
            output.append(chr(embedding.digits[walk][text[pos]]))
            pos += embedding.dwell[flip_index] == 1
        return "".join(output[step] for step in embedding.samples if step < len(output))

    texts = ["a", "é😀", prose(1, 50), prose(2, 7000)]
    for text, actual in zip(
        texts, embedding.fingerprints(to_string_array(texts)).to_pylist(), strict=True
    ):
        for walk in range(fingerprints.NUM_WALKS):
            assert actual[walk :: fingerprints.NUM_WALKS].rstrip("-") == reference_walk(
                text.encode(), walk
            )


def test_similarity_decreases_with_edit_distance_and_bands_match_small_edits(embedding):
    rng = random.Random(6)
    texts = [prose(n, 300) for n in range(200)]
    original_fingerprints = embedding.fingerprints(to_string_array(texts)).to_pylist()
    means = []
    for num_edits, min_recall in [(0, 1), (1, 0.98), (4, 0.95), (30, 0), (1500, 0)]:
        copies = [edited(text, num_edits, rng) for text in texts]
        copy_fingerprints = embedding.fingerprints(to_string_array(copies)).to_pylist()
        means.append(
            np.mean(
                list(map(embedding.likeness, original_fingerprints, copy_fingerprints))
            )
        )
        shared_bands = map(set.intersection, bands(texts), bands(copies))
        assert np.mean(list(map(bool, shared_bands))) >= min_recall
    assert means == sorted(means, reverse=True)
    assert means[0] == 1 and means[1] > 0.9 and means[-1] < 0.2


@settings(max_examples=1000)
@given(st.text("ab😀", max_size=12), st.text("ab😀", max_size=12))
def test_bounded_edit_distance_matches_full_dp_table(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    assert is_within_edit_distance(a, b, row[-1])
    assert not is_within_edit_distance(a, b, row[-1] - 1)


def test_components_include_near_duplicates_but_not_lsh_false_positives(spark):
    base = prose(1, 600)
    rows = [
        (5, base),
        (2, f"{base[:3000]}x{base[3000:]}"),
        (7, base),
        *edge_case_rows(),
    ]
    rows += [(3, base[:-80] + base[:-81:-1]), (4, base[:-900] + base[:-901:-1])]
    result_df = fingerprints.find_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    components = {3: 2, 5: 2, 7: 2, 9002: 9001}
    expected = Counter((doc_id, components.get(doc_id, doc_id)) for doc_id, _ in rows)
    assert Counter(values(result_df, "doc_id", "component_id")) == expected


@given(st.integers(0, 10**9), st.floats(0, walk_bands.MAX_EDIT_RATIO))
def test_lengths_within_max_edit_ratio_share_a_length_class(length, edit_ratio):
    shorter_length = length - int(edit_ratio * length)
    assert {*walk_bands.get_length_classes(length)} & {
        *walk_bands.get_length_classes(shorter_length)
    }


@pytest.mark.parametrize(
    "base", [prose(1, 400), "ab" * 1000], ids=["prose", "periodic"]
)
def test_large_edit_distances_are_exact(spark, base):
    copy = edited(base, 250, random.Random(7))
    (distance,) = spark.range(1).select(F.levenshtein(F.lit(base), F.lit(copy))).first()
    assert is_within_edit_distance(base, copy, distance)
    assert not is_within_edit_distance(base, copy, distance - 1)


def test_edit_threshold_is_ten_percent_of_length_for_long_texts(spark):
    text_a, text_b = (prose(seed, 3000)[:18_000] for seed in "ab")
    rows = [
        (1, text_a),
        (2, text_a + "#" * 2000),
        (3, text_b),
        (4, text_b + "#" * 2001),
    ]
    result_df = fingerprints.find_near_duplicates(documents(spark, rows))
    assert dict(values(result_df, "doc_id", "component_id")) == {1: 1, 2: 1, 3: 3, 4: 4}


def test_recall_within_threshold_is_at_least_90_percent_at_every_length(spark):
    # Both the texts and the edits to their copies are synthetic.
    rng, cases = random.Random(8), []
    for length, edit_ratio in itertools.product(
        [20, 100, 300, 1000, 5000], [0.05, 0.1]
    ):
        for text in (prose(rng.random(), length // 2)[:length] for _ in range(100)):
            cases.append(
                (
                    (length, edit_ratio),
                    0.9,
                    text,
                    edited(text, int(edit_ratio * length), rng),
                )
            )
    for num_words, edit_ratio in itertools.product(
        [400, 3000, 15_000], [0.01, 0.02, 0.03]
    ):
        text = prose(rng.random(), num_words)
        cases.append(("reworded", 1, text, reworded(text, edit_ratio, rng)))
    for text in (prose(rng.random(), 500) for _ in range(10)):
        cases.append(("line added", 1, text, f"{prose(rng.random(), 40)}\n{text}"))
    for text in (prose(rng.random(), 6) * 60 for _ in range(10)):
        cases.append(("repetitive", 1, text, edited(text, len(text) // 20, rng)))
    rows = enumerate(text for case in cases for text in case[2:])
    result_df = fingerprints.find_near_duplicates(documents(spark, rows))
    components = dict(values(result_df, "doc_id", "component_id"))
    hits_by_kind = {}
    for n, (kind, min_recall, text, copy) in enumerate(cases):
        assert is_within_edit_distance(text, copy, max(len(text), len(copy)) // 10)
        assert components[2 * n] == 2 * n <= components[2 * n + 1]
        hits_by_kind.setdefault((kind, min_recall), []).append(
            components[2 * n + 1] == 2 * n
        )
    for (kind, min_recall), hits in hits_by_kind.items():
        assert np.mean(hits) >= min_recall, kind


@settings(max_examples=500)
@given(st.text("abc", max_size=30), st.text("abc", max_size=30), st.integers(0, 20))
def test_banded_edit_distance_matches_full_dp_table(a, b, limit):
    exact_distance = edit_distance.distance(a, b, 60)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edit_distance, "COLUMNS_PER_BLOCK", 4)
        assert edit_distance.distance(a, b, limit) == min(exact_distance, limit + 1)


def test_components_connect_all_similar_texts_that_share_a_band(spark, monkeypatch):
    monkeypatch.setattr(edit_groups, "BLOCK_TEXTS", 8)
    rng, texts = random.Random(9), []
    for length in (120, 255, 256, 700):
        base = prose(length, 200)[:length]
        for centre in (edited(base, length // 14, rng) for _ in range(6)):
            texts += [
                edited(centre, rng.randint(0, length // 16), rng) for _ in range(8)
            ]

    def is_similar(a: int, b: int) -> bool:
        return is_within_edit_distance(
            texts[a], texts[b], max(len(texts[a]), len(texts[b])) // 10
        )

    band_keys, nodes = bands(texts), range(len(texts))
    actual = fingerprints.find_near_duplicates(documents(spark, enumerate(texts)))
    actual = dict(values(actual, "doc_id", "component_id"))
    banded = brute_force_components(
        nodes, lambda a, b: band_keys[a] & band_keys[b] and is_similar(a, b)
    )
    exact = brute_force_components(nodes, is_similar)
    assert all(
        actual[n] == actual[banded[n]] and exact[n] == exact[actual[n]] for n in nodes
    )
    assert np.mean([actual[n] == exact[n] for n in nodes]) >= 0.95
    assert 10 < len(set(actual.values())) < 100


def test_large_components_sharing_buckets_need_about_one_comparison_per_text(
    spark, monkeypatch
):
    rng = random.Random(10)
    prefix = prose(0, 90)
    comparison_count = spark.sparkContext.accumulator(0)
    original_edits = edit_distance.edits

    def spy_edits(*args) -> int:
        comparison_count.add(1)
        return original_edits(*args)

    monkeypatch.setattr(edit_groups, "edits", spy_edits)
    rows = [(n, edited(prefix + prose(1 + n % 2, 40), 6, rng)) for n in range(3000)]
    result_df = edit_groups.find_components(documents(spark, rows))
    assert set(values(result_df, "component_id")) == {0, 1}
    assert len(rows) / 2 < comparison_count.value < 1.5 * len(rows)


def test_large_component_is_expanded_once_regardless_of_near_miss_count(
    spark, monkeypatch
):
    row_counts = []
    original_doubtful = edit_groups._doubtful

    def spy_doubtful(*args):
        df = original_doubtful(*args)
        row_counts.append(df.count())
        return df

    def replace_span(start: int, size: int, fill_char: str) -> str:
        return base[:start] + fill_char * size + base[start + size :]

    monkeypatch.setattr(edit_groups, "_doubtful", spy_doubtful)
    base = prose(12, 300)[:1000]
    copies = [replace_span(0, 30, chr(0x4E00 + n)) for n in range(300)]
    near_misses = [replace_span(920, 80, chr(0x5E00 + n)) for n in range(40)]
    near_misses = [
        chr(0x6E00 + n) * 30 + text[30:] for n, text in enumerate(near_misses)
    ]
    # Each of these is within the edit threshold of exactly one copy and no other text.
    single_matches = [copies[n][:920] + chr(0x7E00 + n) * 80 for n in range(5)]
    texts = copies + single_matches + near_misses
    result_df = fingerprints.find_near_duplicates(documents(spark, enumerate(texts)))
    assert values(result_df, "doc_id", "component_id") == [
        (n, n * (n >= 305)) for n in range(345)
    ]
    assert 0 < sum(row_counts) < 2 * len(texts)


def test_compares_edge_case_rows_with_edited_version_and_next_row(spark, embedding):
    rows = [*edge_case_rows(), *((n, prose(n, 20)) for n in range(700))]
    docs = with_clashing_columns(documents(spark, rows))
    versions_df = with_next_text(docs).withColumn("edited", F.left("text", F.lit(50)))
    result_df = fingerprints.compare_edits(with_clashing_columns(versions_df), docs)
    rows = [(doc_id, text or "") for doc_id, text in rows]
    rows.sort(key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))
    full_fps, truncated_fps = (
        embedding.fingerprints(
            to_string_array(text[:end] for _, text in rows)
        ).to_pylist()
        for end in (None, 50)
    )
    expected = (
        (doc_id, len(text), a, embedding.likeness(a, b), embedding.likeness(a, next_fp))
        for (doc_id, text), a, b, next_fp in zip(
            rows, full_fps, truncated_fps, full_fps[1:] + full_fps[:1]
        )
    )
    columns = ("doc_id", "n_chars", "fingerprint", "near_edited", "near_next")
    assert values(result_df, *columns) == sort_nulls_first(expected)
