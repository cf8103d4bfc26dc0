"""Test the trigram index against a full scan and the hash tree against a full comparison."""

import json
import random

import pytest

from estatehub.quality import compare, digests
from estatehub.reports.text_index import TrigramIndex
from estatehub.storage import buckets
from estatehub.storage.folders import get_shared_scratch_dir
from tests.support import measure_scan_bytes, frame, values

NAMED_SCHEMA = "id int, name string"
RECORD_SCHEMA = "dataset string, id string, record string"
TIMESTAMP_FIELDS = {"d": ["at"]}


def test_index_matches_full_scan_before_and_after_updates(site, spark):
    rng = random.Random(4)
    names = {n: "".join(rng.choices("aAbØø😀\n%", k=n % 12)) for n in range(400)} | {
        -1: None
    }
    index = TrigramIndex(site.store, "things", "id", "name")
    for updates in ({}, {5: "abab", 7: None, 999: "xAØ😀\n%"}):
        names |= updates
        index.update(frame(spark, NAMED_SCHEMA, *names.items()))
        for query in ("", "Ø", "ABA", "abab", "ø😀\n%", "zzz"):
            non_null = {key: name for key, name in names.items() if name is not None}
            expected = sorted(
                key for key, name in non_null.items() if query.lower() in name.lower()
            )
            assert values(index.containing(query), "id") == expected
    assert sum(index.postings.version.counts.values()) < 20


def test_index_lookup_prunes_most_files(site, spark, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 20_000)
    df = spark.range(20_000).selectExpr("id", "left(md5(string(id)), 8) AS name")
    index = TrigramIndex(site.store, "things", "id", "name").update(df)
    matches_df = index.containing("C4CA42")
    assert values(matches_df, "id") == [1]
    assert measure_scan_bytes(matches_df) < measure_scan_bytes(index.rows.read()) / 8
    postings_df = index.postings.read_for(
        frame(spark, "gram string", "c4c", "4ca", "ca4", "a42")
    )
    assert (
        measure_scan_bytes(postings_df) < measure_scan_bytes(index.postings.read()) / 4
    )


def pair_with_both_methods(spark, actual, expected):
    rows = (
        [("d", key, json.dumps(value)) for key, value in side]
        for side in (actual, expected)
    )
    dfs = [frame(spark, RECORD_SCHEMA, *side) for side in rows]
    normalized = compare.normalize_record(["ignored"], TIMESTAMP_FIELDS)
    return compare.pair_records(*dfs), digests.paired(
        *dfs, normalized, get_shared_scratch_dir(spark)
    )


@pytest.mark.parametrize("bits", [3, 10])
def test_hash_tree_joins_only_records_that_may_differ(spark, monkeypatch, bits):
    monkeypatch.setattr(digests, "BITS_PER_LEVEL", bits)
    actual = [
        (str(n), {"n": n, "at": "2025-01-01T01:00:00+01:00", "x": None})
        for n in range(900)
    ]
    expected = [
        (str(n), {"AT": "2025-01-01", "N": float(n), "ignored": n}) for n in range(900)
    ]
    actual += [("ours", {}), ("a", {"v": 1}), ("b", {"v": 2}), ("text", {"v": "1.0"})]
    expected += [("theirs", {}), ("a", {"v": 2}), ("b", {"v": 1}), ("text", {"v": "1"})]
    duplicates = [("twice", {"v": 1})] * 2
    full_df, pruned_df = pair_with_both_methods(
        spark, actual + duplicates, expected + duplicates
    )
    candidates_df = pruned_df.filter("coalesce(actual, expected) IS NOT NULL")
    assert values(candidates_df, "id") == ["a", "b", "ours", "text", "theirs", "twice"]
    assert values(pruned_df.drop(*compare.SIDES)) == values(
        full_df.drop(*compare.SIDES)
    )
    diffs = [
        values(compare.find_field_differences(df, ["ignored"], TIMESTAMP_FIELDS))
        for df in (full_df, pruned_df)
    ]
    assert diffs[0] == diffs[1] and len(diffs[0]) == 3


def test_hash_tree_omits_payloads_for_identical_or_empty_inputs(spark):
    for rows in ([("k", {"v": 1})], []):
        assert values(pair_with_both_methods(spark, rows, rows)[1], "actual") == [
            None
        ] * len(rows)
