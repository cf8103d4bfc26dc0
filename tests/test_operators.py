"""Test DataFrame operators against plain Python reference results."""

import random

import pytest
from pyspark.sql import functions as F

from estatehub.operators import graphs, joins, ranking
from estatehub.operators.changes import changes
from estatehub.operators.classify import suggest_labels
from estatehub.storage.folders import scratch_folder
from tests.support import frame, spark_settings, values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def scratch(spark):
    with scratch_folder(spark) as folder:
        yield folder


def test_first_per_key_sorts_nulls_last_and_groups_null_keys(spark):
    df = frame(
        spark, "k string, v int", ("a", None), ("a", 2), ("a", 1), (None, 5), (None, 4)
    )
    assert values(ranking.first_per_key(df, ["k"], "v")) == [(None, 4), ("a", 1)]
    counted_df = ranking.first_per_key_with_count(df.dropna(), ["k"], F.expr("-v"))
    assert values(counted_df) == [("a", 2, 2)]


@pytest.mark.parametrize("size", [0, 3, 500])
def test_rows_are_numbered_across_partitions(spark, scratch, size):
    with spark_settings(spark, NO_COALESCE_CONF):
        df = ranking.with_row_number(
            spark.range(size), "place", F.desc("id"), scratch=scratch
        )
    assert values(df) == [(n, size - n) for n in range(size)]


def test_lag_crosses_partitions_but_not_keys(spark, scratch):
    df = spark.range(300).selectExpr("IF(id < 290, 'hot', 'cold') AS k", "id")
    with spark_settings(spark, NO_COALESCE_CONF):
        result_df = ranking.with_lag(df, ["k"], "id", "id", "before", scratch)
    expected = [(n, None if n in (0, 290) else n - 1) for n in range(300)]
    assert values(result_df, "id", "before") == expected


def test_skew_safe_left_join_matches_plain_left_join(spark):
    left = frame(spark, "k string, a int", ("x", 1), ("x", 2), ("y", 3), (None, 4))
    right = frame(spark, "k string, b int", ("x", 5), ("x", 5), ("z", 6), (None, 7))
    assert values(joins.skew_safe_left_join(left, right, "k")) == values(
        left.join(right, "k", "left")
    )


def test_merge_sources_coalesces_each_column(spark):
    sources = {
        "first": frame(spark, "id int, name string", (1, None), (2, "")),
        "second": frame(
            spark, "id int, name string, own int", (1, "b", 1), (2, "b", 2)
        ),
        "third": frame(spark, "id int, name string", (3, "c")),
    }
    assert values(joins.merge_sources("id", sources)) == [
        (1, "first", "b", 1),
        (2, "first", "", 2),
        (3, "third", "c", None),
    ]


def test_changes_uses_null_safe_comparison(spark):
    before = frame(
        spark, "k int, v string", (1, None), (2, None), (3, "gone"), (None, "same")
    )
    after = frame(
        spark, "k int, v string", (1, None), (2, ""), (4, None), (None, "same")
    )
    assert values(changes(before, after, ["k"])) == [
        (2, "", "update"),
        (3, "gone", "delete"),
        (4, None, "insert"),
    ]


def test_clusters_finds_connected_components_with_long_chains(spark, scratch):
    rng = random.Random(3)
    ids = rng.sample(range(10_000), 400)
    chain = [
        (node, f"a{n // 2}", f"a{(n + 1) // 2}") for n, node in enumerate(ids[:100])
    ]
    link_values = [None] * 100 + [f"v{n}" for n in range(300)]
    rows = chain + [
        (node, rng.choice(link_values), rng.choice(link_values)) for node in ids[100:]
    ]

    components = {node: {node} for node in ids}
    for node, *links in rows:
        for other, *other_links in rows:
            if any(a and a == b for a, b in zip(links, other_links, strict=True)):
                merged = components[node] | components[other]
                components.update(dict.fromkeys(merged, merged))

    nodes_df = frame(spark, "n int, a string, b string", *rows)
    result_df = graphs.clusters(nodes_df, "n", ["a", "b"], scratch)
    assert dict(values(result_df, "n", "cluster_id")) == {
        node: min(components[node]) for node in ids
    }


def test_roots_resolves_any_depth_and_returns_null_for_cycles(spark, scratch):
    chain = [(n, n - 1) for n in range(300)]
    cycles = [(500, 501), (501, 502), (502, 500), (503, 502), (600, 600)]
    df = frame(spark, "n int, parent int", *chain, *cycles, (700, None))
    assert values(graphs.roots(df, "n", "parent", scratch)) == [
        *((n, 0, n) for n in range(300)),
        *((n, None, None) for n, _ in cycles),
        (700, 700, 0),
    ]


def test_suggest_labels_predicts_from_tokens_with_fallback(spark, scratch):
    schema = "text string, label bigint"
    train_df = frame(
        spark, schema, ("lift stuck", 1), ("no heat", 2), ("heat leak", 2), ("", 3)
    )
    texts_df = frame(spark, "text string", "the lift", "heat!", "unheard of", "")
    assert values(suggest_labels(train_df, texts_df, scratch)) == [
        ("", 2),
        ("heat!", 2),
        ("the lift", 1),
        ("unheard of", 2),
    ]
    assert (
        values(suggest_labels(train_df.limit(0), texts_df, scratch), "suggested")
        == [None] * 4
    )
