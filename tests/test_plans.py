"""Test the physical plan properties that determine whether jobs scale."""

import re

import pytest
from pyspark.sql import functions as F

from estatehub.operators.joins import skew_safe_left_join, lookup
from estatehub.operators.ranking import first_per_key
from estatehub.plans import catalog
from estatehub.plans.hub import Hub
from estatehub.plans.staged import open_hub
from estatehub.reports import entities, search
from estatehub.session import tune_shuffle_partitions
from estatehub.settings import DEMO_SECRET, Settings
from estatehub.storage import buckets
from estatehub.storage.folders import Folder
from estatehub.streaming.ingest import webhook_ingest
from tests.support import spark_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(df) -> set[str]:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
        "formatted"
    )
    plan_text = df._jdf.queryExecution().explainString(mode)
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+]: (.*)", plan_text)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@pytest.fixture(scope="module")
def hub(spark, data_dir):
    return Hub(spark, str(data_dir / "sf0.001"))


def test_feeds_avoid_python_udfs_broadcasts_cross_joins_and_single_partitions(
    spark, hub
):
    for feed in catalog.FEEDS.values():
        with spark_settings(spark, NO_BROADCAST_CONF):
            plan_text = plan(feed.build(hub))
        assert not re.search(
            "Python|Broadcast|Cartesian|SinglePartition", plan_text
        ), feed.name
        assert DEMO_SECRET not in plan_text
        assert "document" not in shuffled_columns(feed.build(hub)), feed.name
        # Every window must be a ranking with a group limit applied before its shuffle.
        group_limits = re.findall("WindowGroupLimit .*Final", plan_text)
        assert plan_text.count("Window [") == len(group_limits), feed.name


def test_large_input_is_not_broadcast_after_parsing(spark, hub):
    threshold = hub.inputs.require("webhook_events").size() // 5
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}
    ):
        assert "Broadcast" not in plan(catalog.FEEDS["ticket_message_feed"].build(hub))


def test_webhooks_are_filtered_at_scan_parsed_once_and_deduplicated_before_shuffle(hub):
    plan_text = plan(
        hub.live_contacts.filter("name != ''").select("contact_id", "name")
    )
    assert "EqualTo(topic,contact)" in plan_text
    (parse_line,) = (line for line in plan_text.splitlines() if "parseJson" in line)
    # The last two calls are fallbacks for JSON that the first call rejects: they parse its
    # nested layers and its top level.
    prefix, *parse_calls = parse_line.split("parseJson")
    assert "coalesce(" in prefix and len(parse_calls) == 3
    assert plan_text.count("Exchange") == 1
    assert re.search("Exchange.*WindowGroupLimit [^\n]*Partial", plan_text, re.DOTALL)
    assert "userDefinedFields" not in plan_text


def test_unused_webhook_fields_are_pruned_before_shuffle(hub):
    shuffled = shuffled_columns(hub.live_contacts.select("contact_id", "name"))
    assert shuffled == {"entity_key", "seq", "name", "is_deleted"}


def test_credit_profile_scans_topics_once_and_paging_is_distributed(
    spark, hub, monkeypatch
):
    plans, original_keep = [], Folder.keep
    monkeypatch.setattr(
        Folder,
        "keep",
        lambda self, df: plans.append(plan(df)) or original_keep(self, df),
    )
    plans.append(plan(entities.global_credit_profile(spark, hub.inputs.folder.path)))
    assert "".join(plans).count("EqualTo(topic") == 3
    plans.append(plan(search.page(hub, search.SearchRequest(offset=10**8, limit=10))))
    assert not re.search("TakeOrdered|SinglePartition", "".join(plans))


def test_single_feed_reads_persisted_entities_when_store_is_configured(
    spark, hub, tmp_path
):
    staged_hub = open_hub(
        spark, hub.inputs.folder.path, Settings(store_dir=str(tmp_path))
    )
    files = catalog.FEEDS["portal_user_feed"].build(staged_hub).inputFiles()
    assert files and all("/entities/users/" in path for path in files)


def test_key_lookup_scans_small_fraction_of_bucketed_table(spark, site, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 2**18)
    table = site.store.bucketed("state/large", ["id"])
    with spark_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        table.replace(
            spark.range(400_000).selectExpr("id", "md5(string(id)) AS content")
        )
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = table.read_for(spark.range(5, 7))
        assert len(matched_df.collect()) == 2
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 40_000


def test_topic_partitioned_log_supports_partition_pruning_and_streaming(
    spark, hub, tmp_path
):
    landing_path = str(tmp_path / "by_topic")
    hub.inputs.table("webhook_events").write.partitionBy("topic").parquet(landing_path)
    args = (
        spark,
        hub.inputs.folder.path,
        Settings(input_paths={"webhook_events": landing_path}),
    )
    tickets_df = Hub(*args).webhooks("ticket")
    assert re.search(r"PartitionFilters: \[[^]]*= ticket", plan(tickets_df))
    staged_df = webhook_ingest(*args).filter("topic = 'ticket'")
    assert staged_df.count() == tickets_df.count() == hub.webhooks("ticket").count()


def test_shuffle_partitions_scale_with_input_unless_explicitly_configured(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    tune_shuffle_partitions(session, 2**40)
    assert session.conf.get(conf_key, None) is None
    session.conf.unset("spark.sql.shuffle.partitions")
    for input_bytes, partitions in [(2**30, None), (2**36, "2048"), (2**35, "2048")]:
        tune_shuffle_partitions(session, input_bytes)
        assert session.conf.get(conf_key, None) == partitions


def test_skewed_join_key_is_split_across_tasks(spark):
    # Spark measures skew in compressed bytes, so the rows need a payload that compresses poorly.
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS content"
    )
    lookup_df = first_per_key(
        spark.range(120_000).selectExpr("id DIV 2 AS k", "id AS v"), ["k"], "v"
    )

    def max_partition_rows(joined_df) -> int:
        with spark_settings(spark, LOW_SKEW_THRESHOLD_CONF):
            aggregates = F.count("*"), F.max("content"), F.max("v")
            partition_stats = (
                joined_df.groupBy(F.spark_partition_id()).agg(*aggregates).collect()
            )
        row_counts = [row[1] for row in partition_stats]
        assert sum(row_counts) >= 60_000
        return max(row_counts)

    assert max_partition_rows(skewed_df.join(lookup_df, "k", "left")) >= 20_000
    assert max_partition_rows(lookup(skewed_df, lookup_df, "k")) < 6_000
    assert max_partition_rows(skew_safe_left_join(lookup_df, skewed_df, "k")) < 6_000
