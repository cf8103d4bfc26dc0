"""Test union-find, SimHash and fuzzy line deduplication against all-pairs comparison."""

import itertools
import random
import re

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from estatehub.llm import lines, linking, simhash
from estatehub.llm.staging import staged_steps
from estatehub.storage.folders import Folder
from tests.llm.support import (
    documents,
    brute_force_components,
    sort_nulls_first,
    edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import frame, values


def edited(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "X", f"Y{text[pos]}"]) + text[pos + 1 :]
    return text


def test_union_find_merges_paths_cycles_and_stars(spark):
    rng = random.Random(3)
    edges = [
        *itertools.pairwise(range(-70, 0)),
        *itertools.pairwise(rng.sample(range(70), 70)),
    ]
    edges += [(999, n) for n in range(100, 150)] + [
        (200, 201),
        (201, 202),
        (202, 200),
        (7, 7),
    ] * 2
    symmetric_edges = {*edges, *((b, a) for a, b in edges)}
    expected = brute_force_components(
        {a for a, _ in symmetric_edges}, lambda *pair: pair in symmetric_edges
    )
    edges_df = frame(spark, "a long, b long", *edges)
    with staged_steps(edges_df) as steps:
        actual = values(linking.union_find(edges_df, steps))
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


class AdjacentNumberSimilarity:
    """Similarity stub that treats texts as numbers and matches those differing by at most one."""

    def sketched(self, texts):
        return texts.withColumn("sketch", F.lit(0))

    def unpacked(self, stored):
        return stored

    def could_be_alike(self):
        return F.lit(True)

    def verify(self, pairs):
        return pairs.selectExpr("*", "abs(text_a - text_b) <= 1 AS alike")


def test_finds_edges_between_non_leader_members_of_split_bucket(spark, monkeypatch):
    monkeypatch.setattr(linking, "SHARE_SIZE", 3)
    nodes = [0, 1, 2, 3, 10, 11, 12, 20, 30, 31]
    members_df = frame(
        spark, "bucket long, node long", *((5, node) for node in nodes), (6, 21)
    )
    with staged_steps(members_df) as steps:
        roots_df = linking.cluster_bucket_members(
            members_df,
            lambda df: df.selectExpr("node", "node AS text"),
            AdjacentNumberSimilarity(),
            steps,
        )
        assert dict(values(roots_df)) == {1: 0, 2: 0, 3: 0, 11: 10, 12: 10, 31: 30}


@pytest.mark.parametrize("lots", [1, 7, 300])
def test_finds_duplicate_buckets_within_and_across_partitions_under_skew(spark, lots):
    rng = random.Random(6)
    keys = [rng.randrange(-(2**63), 2**63) for _ in range(900)]
    adjacent_keys = [-(2**63), 0, *keys[:40]]
    distant_keys = [2**63 - 1, *keys[40:80]]
    buckets = [
        *distant_keys,
        *sorted(adjacent_keys * 2),
        *[5] * 3000,
        *keys[80:],
        *distant_keys,
    ]
    members_df = frame(spark, "node long, bucket long", *enumerate(buckets))
    assert values(linking.find_duplicate_buckets(members_df, lots), "bucket") == sorted(
        [5, *adjacent_keys, *distant_keys]
    )


def test_sketches_only_buckets_with_more_than_two_members(spark):
    sketched_nodes = []

    class SpySimilarity(AdjacentNumberSimilarity):
        def sketched(self, texts):
            sketched_nodes.extend(values(texts, "node"))
            return super().sketched(texts)

        def could_be_alike(self):
            return F.expr("sketch_a = sketch_b")

    buckets = {1: [0, 1], 2: [10, 20], 3: [30, 40, 41], 4: [41, 42], 5: [50]}
    rows = [(bucket, node) for bucket, nodes in buckets.items() for node in nodes]
    members_df = frame(spark, "bucket long, node long", *rows)
    with staged_steps(members_df) as steps:
        roots_df = linking.cluster_bucket_members(
            members_df,
            lambda df: df.selectExpr("node", "node AS text"),
            SpySimilarity(),
            steps,
        )
        assert dict(values(roots_df)) == {1: 0, 41: 40, 42: 40}
    assert sketched_nodes == [30, 40, 41]


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bits = sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


@given(st.integers(0, 10**11), st.integers(0, 5), st.randoms())
def test_close_fingerprints_match_under_some_mask_at_any_corpus_size(
    count, distance, rng
):
    flipped_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
    assert any(
        mask & flipped_bits == 0 for mask in simhash.build_block_masks(count, distance)
    )


def test_simhash_components_match_brute_force_when_buckets_are_tiled(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "SHARE_SIZE", 8)
    rng = random.Random(4)
    centres = [rng.randrange(-(2**63), 2**63) for _ in range(3)]
    bit_flips = (rng.sample(range(40), rng.randint(2, 7)) for _ in range(600))
    fingerprints = [
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    fingerprints += [fingerprints[-1]] * 300
    expected = brute_force_components(
        range(900), lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    )
    df = frame(spark, "doc_id long, fingerprint long", *enumerate(fingerprints))
    with staged_steps(df) as steps:
        actual = dict(
            values(simhash.assign_components(df, 4, steps), "doc_id", "component_id")
        )
    assert actual == expected
    assert 50 < len(set(expected.values())) < 500


def test_simhash_matches_reference_and_dedup_keeps_one_row_per_component(spark):
    base = prose(1, 2000)
    rows = [
        (3, base),
        (1, f"{base} more"),
        (2, base.upper()),
        (4, "A\x0bb\xa0É"),
        *edge_case_rows(),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    duplicate_of = {3: 1, 2: 1, 9002: 9001, 9003: 9001}
    expected = [
        (doc_id, reference_simhash(text), duplicate_of.get(doc_id, doc_id))
        for doc_id, text in rows
    ]
    assert values(simhash.near_duplicates(docs)) == sort_nulls_first(expected)
    deduped_rows = {row for row in values(docs) if row[0] not in duplicate_of}
    assert values(simhash.drop_near_duplicates(docs)) == sort_nulls_first(deduped_rows)


def shingles(line: str) -> set[str]:
    return {line[n : n + 8] for n in range(max(len(line) - 7, 1))}


def reference_line_dedup(rows) -> list[tuple]:
    first_seen = {}
    for doc_id, text in sort_nulls_first(rows):
        for line_number, line in enumerate((text or "").split("\n")):
            first_seen.setdefault(line.strip(" \t\r"), (doc_id, text, line_number))
    first_seen.pop("", None)
    shingle_sets = list(map(shingles, first_seen))
    locations = list(first_seen.values())

    def is_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap) >= 0.8

    retained = {
        locations[root]
        for root in brute_force_components(
            range(len(shingle_sets)), is_similar
        ).values()
    }
    results = []
    for doc_id, text in rows:
        doc_lines = list(enumerate((text or "").split("\n")))
        output_lines = [
            line
            for n, line in doc_lines
            if (doc_id, text, n) in retained or not line.strip(" \t\r")
        ]
        num_retained = sum((doc_id, text, n) in retained for n, _ in doc_lines)
        results.append(
            (
                doc_id,
                text and "\n".join(output_lines),
                num_retained,
                len(doc_lines) - len(output_lines),
            )
        )
    return sort_nulls_first(results)


def test_line_dedup_matches_brute_force(spark, monkeypatch):
    plans, original_keep = [], Folder.keep

    def spy_keep(folder, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_keep(folder, df)

    monkeypatch.setattr(Folder, "keep", spy_keep)
    rng = random.Random(5)
    base_lines = [prose(n, rng.choice([1, 12, 30, 60])) + "é😀" for n in range(40)]
    samples = (
        [edited(rng.choice(base_lines), rng.randint(0, 3), rng) for _ in "1234"]
        for _ in base_lines
    )
    rows = [
        (n, "\n".join([*doc_lines, "", " Read more\r"]))
        for n, doc_lines in enumerate(samples)
    ] + edge_case_rows()
    actual = values(lines.dedup_lines(with_clashing_columns(documents(spark, rows))))
    assert actual == reference_line_dedup(rows)
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans))


def test_drops_document_only_when_all_lines_are_duplicates_even_if_very_long(spark):
    line = prose(1, 150_000)
    rows = [(1, line), (2, f"{line}!\n"), (3, f"own\n{line}"), (4, None), (5, "\n")]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = lines.drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "text") == [
        (1, line),
        (3, "own"),
        (4, None),
        (5, "\n"),
    ]


@pytest.mark.parametrize("words", [3, 5, 14, 60])
def test_lsh_recall_is_high_for_lines_just_above_threshold(spark, words):
    originals = [prose(n, words).ljust(16, "x") for n in range(1000)]
    extended = [line + prose(-1, 50)[: len(shingles(line)) // 4] for line in originals]
    signatures_df = lines.LineSimilarity().signed_lines(
        documents(spark, enumerate(originals + extended))
    )
    buckets = dict(values(signatures_df, "doc_id", "buckets"))
    assert sum(bool({*buckets[n]} & {*buckets[n + 1000]}) for n in range(1000)) >= 985


def test_deduplicates_templated_lines_without_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(linking, "FEW_STRAYS", 32)
    rng = random.Random(11)
    template = f"{prose('head', 14)} {{}} {prose('tail', 14)}"
    templated_lines = [
        template.format(f"{rng.getrandbits(128):032x}") for _ in range(400)
    ]
    templated_lines += [
        line.replace("7", "8", 1)[:-2] for line in templated_lines[100:140]
    ]
    rows = list(enumerate(templated_lines))
    expected = reference_line_dedup(rows)
    assert values(lines.dedup_lines(documents(spark, rows))) == expected
    assert sum(num_removed for *_, num_removed in expected) == 40
    tokens_df = lines.LineSimilarity().prefixes(
        frame(spark, "node long, text string", *rows)
    )
    pair_counts_df = tokens_df.groupBy("token").agg(
        F.expr("count_if(is_early) * (count(*) - 1) AS n")
    )
    assert sum(values(pair_counts_df, "n")) < 10 * len(rows)


def test_signature_depends_only_on_shingle_set(spark):
    texts = ["abc" * 4, "abc" * 5000, "bca" * 70, "abd" * 4, "a", "b"]
    signatures_df = lines.LineSimilarity().signed_lines(
        documents(spark, enumerate(texts))
    )
    buckets = [set(keys) for _, keys in values(signatures_df, "doc_id", "buckets")]
    assert buckets[0] == buckets[1] == buckets[2]
    assert len(set.union(*buckets)) == 4 * lines.LineSimilarity().bands


@pytest.mark.parametrize("bands, rows", [(10, 4), (14, 5)])
def test_buckets_match_reference_densified_minhash(spark, bands, rows):
    texts = [
        "a",
        "é😀" * 5,
        *(prose(n, num_words) for n, num_words in enumerate([2, 5, 20, 60, 900])),
    ]
    num_bins = bands * rows
    bin_width = 2**31 >> (bands * rows).bit_length()
    shingle_rows = [
        (n, shingle) for n, text in enumerate(texts) for shingle in shingles(text)
    ]
    hashed_df = frame(spark, "n int, piece string", *shingle_rows).selectExpr(
        "n", f"pmod(hash(encode(piece, 'UTF-32')), {num_bins * bin_width}) AS code"
    )
    minima = [{} for _ in texts]
    for n, hash_code in values(hashed_df):
        minima[n].setdefault(*divmod(hash_code, bin_width))
    rng = random.Random(lines.SEED)
    probe_orders = [
        [bin_index, *rng.sample(range(num_bins), num_bins)]
        for bin_index in range(num_bins)
    ]
    signatures = [
        [next(mins[n] for n in order if n in mins) for order in probe_orders]
        for mins in minima
    ]
    band_exprs = (
        f"xxhash64({n}, slice(signature, {n * rows + 1}, {rows}))" for n in range(bands)
    )
    expected_df = frame(spark, "n long, signature array<int>", *enumerate(signatures))
    expected_df = expected_df.selectExpr(
        "n", f"array({', '.join(band_exprs)}) AS buckets"
    )
    similarity = lines.LineSimilarity(bands=bands, rows=rows)
    signatures_df = similarity.signed_lines(documents(spark, enumerate(texts)))
    assert values(signatures_df, "doc_id", "buckets") == values(expected_df)


def test_removes_duplicate_lines_at_any_position_in_long_document(spark):
    doc_lines = [prose(n, 30) for n in range(200)]
    for n in (31, 32, 63, 64, 127, 128, 199):
        doc_lines[n] = f"{doc_lines[n % 7]}!"
    rows = [(1, "\n".join(doc_lines)), (2, f"{doc_lines[191]}?")]
    expected = reference_line_dedup(rows)
    assert values(lines.dedup_lines(documents(spark, rows))) == expected
    assert [num_removed for *_, num_removed in expected] == [7, 1]
