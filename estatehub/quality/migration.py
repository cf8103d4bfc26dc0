"""Parity checks against the legacy hub, required before cutting over a destination."""

from __future__ import annotations

import functools
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.feeds import billing, customers, leases
from estatehub.functions import documents, trees
from estatehub.functions.fields import conform, shred, text
from estatehub.functions.keys import joined
from estatehub.operators.joins import union_tagged
from estatehub.operators.ranking import top_n_per_group, with_row_number
from estatehub.plans.hub import Hub
from estatehub.quality import compare, digests
from estatehub.session import run_concurrently
from estatehub.settings import Settings
from estatehub.sources import legacy
from estatehub.sources.polls import TASK_DEFINITIONS

POLLED_DATASETS = ("customer", "guarantee", "reminder")
DATASETS = ("contract", *POLLED_DATASETS)
# Surrogate keys, audit timestamps and references that each hub generates independently.
METADATA_FIELDS = ("record_id", "created", "lastupdated", "kunde_ref", "rdf:type")
# Datasets that hold parent records in the legacy hub but flattened child records here.
FLATTENED_DATASETS = ("process_definition",)
# A difference of up to this many rows may be due to in-flight changes, so it is only a warning.
COUNT_TOLERANCE = 5
MAX_WORKLIST_ROWS = 40


def _get_hub_records(hub: Hub, dataset: str, key: Sequence[str] | None) -> DataFrame:
    """Return the hub's records for a dataset, keyed by the `key` fields or by record id if unset."""
    if dataset not in POLLED_DATASETS:
        return compare.to_records(hub.erp("erp_contracts"), key or ["record_id"])
    if not key:
        return hub.polled(dataset).toDF("id", "record")
    keyed_df = conform(hub.polled(dataset), "record", dict.fromkeys(key, text()))
    return keyed_df.select(joined(*key, separator=":").alias("id"), "record")


def _load_comparison_sides(
    hub: Hub, keys: Mapping[str, Sequence[str]] | None = None
) -> list[DataFrame]:
    hub_records = {
        name: _get_hub_records(hub, name, (keys or {}).get(name)) for name in DATASETS
    }
    legacy_df = legacy.get_latest_entities(
        hub.inputs.table("legacy_entities"), DATASETS
    )
    return [
        union_tagged("dataset", hub_records),
        legacy_df.selectExpr("dataset", "entity_id AS id", "entity AS record"),
    ]


def _get_time_columns(hub: Hub) -> dict[str, list[str]]:
    return {"contract": compare.get_time_columns(hub.erp("erp_contracts"))}


def _pairs(
    hub: Hub, ignored: Collection[str], keys: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return one row per dataset and id, including its records only if they may differ."""
    normalized = compare.normalize_record(ignored, _get_time_columns(hub))
    return digests.paired(
        *_load_comparison_sides(hub, keys),
        normalized,
        hub.scratch,
        expected_ids_repeat=False,
    )


def _find_unmatched_ids(pairs: DataFrame) -> DataFrame:
    side_labels = {"actual_only": "hub_only", "expected_only": "legacy_only"}
    return compare.find_unmatched_ids(pairs).replace(side_labels, subset="side")


def _find_differences(
    hub: Hub, pairs: DataFrame, ignored: Collection[str]
) -> DataFrame:
    return (
        compare.find_field_differences(pairs, ignored, _get_time_columns(hub))
        .replace(compare.HUB_DIFF_KINDS, subset="kind")
        .withColumnsRenamed(
            {"actual_value": "hub_value", "expected_value": "legacy_value"}
        )
    )


def _count_legacy_records(export_df: DataFrame) -> DataFrame:
    """Return ``legacy_count`` for every exported dataset, including those with only tombstones."""
    per_entity = export_df.groupBy("dataset", "entity_id").agg(
        F.expr("bool_or(deleted IS NOT TRUE) AS is_live")
    )
    return per_entity.groupBy("dataset").agg(
        F.count_if("is_live").alias("legacy_count")
    )


def staging_count_parity(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Check that each staging table has exactly as many rows as the legacy hub's dataset."""
    hub = Hub(spark, input_dir, settings)
    tables = (
        {"contract": hub.erp("erp_contracts")}
        | {name: hub.polled(name) for name in (*POLLED_DATASETS, "vendor")}
        | {topic: hub.webhooks(topic) for topic in ("bureau", "sanctions", "ticket")}
        | {"process_definition": hub.snapshot(TASK_DEFINITIONS)}
    )
    status = (
        F.when(F.expr("legacy_count IS NULL"), "NOT_IN_LEGACY")
        .when(F.expr("diff = 0"), "OK")
        .when(F.col("dataset").isin(*FLATTENED_DATASETS), "OK_CHILDREN")
        .otherwise("MISMATCH")
    )
    return (
        compare.count_rows(tables, "hub_count")
        .join(
            _count_legacy_records(hub.inputs.table("legacy_entities")),
            "dataset",
            "left",
        )
        .selectExpr("*", "hub_count - legacy_count AS diff")
        .withColumn("status", status)
    )


def evaluate_count_parity(counts: DataFrame) -> DataFrame:
    """Add ``diff`` and ``status``, using ``mart_count`` or ``feed_count``, whichever is closer.

    The legacy hub filters some datasets before copying them and others after, so either count may
    be the right one to compare with ``expected``.
    """
    closest_count = "IF(abs(feed_count - expected) < abs(mart_count - expected), feed_count, mart_count)"
    return counts.selectExpr(
        "*",
        f"{closest_count} - expected AS diff",
        f"""
        CASE WHEN diff IS NULL THEN 'SKIPPED' WHEN diff = 0 THEN 'OK'
             WHEN abs(diff) <= {COUNT_TOLERANCE} THEN 'WARN' ELSE 'MISMATCH' END AS status
        """,
    )


def feed_count_parity(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compare each feed's row counts with the legacy hub's, and write the ranked results as CSV.

    Legacy leases are counted only if they have a customer, and legacy customers are deduplicated
    by customer number.
    """
    hub = Hub(spark, input_dir, settings, reuse=["contacts"])
    export_df = hub.inputs.table("legacy_entities")
    marts_and_feeds = {
        "contract": (hub.erp("erp_contracts"), leases.CONTRACTS),
        "customer": (hub.customers, customers.MANAGER_CUSTOMERS),
        "guarantee": (hub.polled("guarantee"), leases.GUARANTEES),
        "reminder": (hub.polled("reminder"), billing.REMINDERS),
        "invoice": (hub.erp("erp_invoices"), billing.ELECTRONIC_INVOICES),
    }
    marts = {name: mart for name, (mart, _) in marts_and_feeds.items()}
    feeds = {name: feed.build(hub) for name, (_, feed) in marts_and_feeds.items()}
    entities = legacy.get_latest_entities(export_df, ["contract", "customer"])
    customer_number_counts = (
        shred(entities, "entity", {"number": text("kundenummer")})
        .groupBy("dataset")
        .agg(
            F.expr(
                "IF(dataset = 'customer', count(DISTINCT number), count(number)) AS numbered"
            )
        )
    )
    counts = (
        compare.count_rows(marts, "mart_count")
        .join(compare.count_rows(feeds, "feed_count"), "dataset")
        .join(_count_legacy_records(export_df), "dataset", "left")
        .join(customer_number_counts, "dataset", "left")
        .selectExpr(
            "dataset AS feed",
            "mart_count",
            "feed_count",
            "coalesce(numbered, legacy_count) AS expected",
        )
    )
    sort_order = F.abs("diff").desc_nulls_last(), "feed"
    ranked = with_row_number(
        evaluate_count_parity(counts), "position", *sort_order, scratch=hub.scratch
    )
    results = ranked.withColumn("position", F.expr("int(position)"))
    hub.store.report("parity/feed_counts", results.orderBy("position"))
    return results


def key_parity(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the ids found in only one of the two hubs, and write them as CSV."""
    hub = Hub(spark, input_dir, settings)
    unmatched_ids = hub.scratch.keep(
        _find_unmatched_ids(compare.pair_records(*_load_comparison_sides(hub)))
    )
    hub.store.report("parity/unmatched_ids", unmatched_ids)
    return unmatched_ids


def value_parity(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    keys: Mapping[str, Sequence[str]] | None = None,
    ignored: Collection[str] = METADATA_FIELDS,
) -> DataFrame:
    """Return the field differences between matched rows of the two hubs, and report duplicate keys.

    `keys` maps a dataset to the fields that make up its legacy id, if that is not the record id.
    """
    hub = Hub(spark, input_dir, settings)
    pairs = _pairs(hub, ignored, keys)
    hub.store.report("parity/repeated_keys", compare.repeated(pairs))
    return _find_differences(hub, pairs, ignored)


def parity_report(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the parity status per dataset.

    The summary is also written as CSV, along with worklists of field differences and unmatched ids.
    """
    hub = Hub(spark, input_dir, settings)
    pairs = _pairs(hub, METADATA_FIELDS)
    id_counts, differences = run_concurrently(
        spark,
        [
            lambda: hub.scratch.keep(pairs.drop(*compare.SIDES)),
            lambda: hub.scratch.keep(_find_differences(hub, pairs, METADATA_FIELDS)),
        ],
    )
    summary = compare.summarize_comparison(id_counts, differences, DATASETS).selectExpr(
        "dataset",
        "actual_ids AS hub_rows",
        "expected_ids AS legacy_rows",
        "matched",
        "actual_only AS hub_only",
        "expected_only AS legacy_only",
        "rows_with_diffs",
        "field_diffs",
        """
        CASE WHEN hub_rows = 0 THEN 'HUB_EMPTY' WHEN legacy_rows = 0 THEN 'LEGACY_EMPTY'
             WHEN hub_only + legacy_only > 0 THEN 'ID_MISMATCH'
             WHEN field_diffs > 0 THEN 'DIFFERENCES' ELSE 'PARITY' END AS status
        """,
    )
    worklist = top_n_per_group(
        differences, ["dataset"], MAX_WORKLIST_ROWS, "id", "field"
    )
    reports = {
        "parity/summary": summary.orderBy("dataset"),
        "parity/differences": worklist.orderBy("dataset", "id", "field"),
        "parity/unmatched_ids": _find_unmatched_ids(id_counts),
    }
    run_concurrently(
        spark,
        (functools.partial(hub.store.report, *report) for report in reports.items()),
    )
    return summary


def _compare_bureau_payloads(hub: Hub) -> DataFrame:
    """Return each bureau id with a presence flag per hub and the JSON ``paths`` that differ."""
    decoded_payload = documents.unwrap_double_encoded("payload")
    hub_df = hub.webhooks("bureau").selectExpr(
        "entity_key AS id", f"{decoded_payload} AS payload"
    )
    legacy_df = legacy.get_latest_entities(
        hub.inputs.table("legacy_entities"), ["bureau"]
    )
    return hub_df.join(
        legacy_df.withColumnRenamed("entity_id", "id"), "id", "full"
    ).select(
        "id",
        F.expr("payload IS NOT NULL AS in_hub"),
        F.expr("dataset IS NOT NULL AS in_legacy"),
        trees.diff_json_paths("payload", "entity").alias("paths"),
    )


def payload_parity(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Check whether each bureau record's nested payload is equivalent in both hubs."""
    return _compare_bureau_payloads(Hub(spark, input_dir, settings)).selectExpr(
        "id",
        """
        CASE WHEN NOT in_legacy THEN 'hub_only' WHEN NOT in_hub THEN 'legacy_only'
             WHEN array_size(paths) = 0 THEN 'equal' ELSE 'different' END AS status
        """,
    )


def payload_drift(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return each JSON path where the hubs' bureau payloads differ, with a count and an example id.

    Array indexes are replaced with ``*``, so that one root cause shows up as one row.
    """
    wildcard_paths = (
        r"transform(paths, path -> regexp_replace(path, r'/[0-9]+(?=/|\z)', '/*'))"
    )
    return (
        _compare_bureau_payloads(Hub(spark, input_dir, settings))
        .selectExpr("id", f"explode(array_distinct({wildcard_paths})) AS path")
        .groupBy("path")
        .agg(F.count("*").alias("records"), F.min("id").alias("example_id"))
    )


def unkeyed_parity(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compare the two hubs' customers by name, city and group only, without relying on their ids."""
    hub = Hub(spark, input_dir, settings)
    layout = {
        "navn": text("navn"),
        "city": text("by"),
        "kundegruppe": text("kundegruppe"),
    }
    legacy_df = legacy.get_latest_entities(
        hub.inputs.table("legacy_entities"), ["customer"]
    )
    return compare.find_multiset_differences(
        shred(hub.polled("customer").select("record"), "record", layout),
        shred(legacy_df.select("entity"), "entity", layout),
    ).withColumnsRenamed(
        {"actual_count": "hub_count", "expected_count": "legacy_count"}
    )
