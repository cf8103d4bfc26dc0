"""Compare feeds with the legacy hub's datasets, using a per-feed key and column mapping."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions import documents
from estatehub.functions.fields import with_column_no_inline, read, text
from estatehub.functions.keys import joined
from estatehub.operators.joins import union_tagged
from estatehub.plans import catalog
from estatehub.plans.hub import Hub
from estatehub.quality import compare, digests
from estatehub.settings import Settings
from estatehub.sources import legacy

logger = logging.getLogger(__name__)

# Sentinel that maps a column to the legacy entity's id instead of one of its fields.
ENTITY_ID = "entity_id"
FINDINGS_SCHEMA = "feed string, id string, field string, kind string"


@dataclass(frozen=True)
class FeedComparison:
    """A feed, the legacy `dataset` that it replaces, and the feed's key columns.

    `legacy_names` maps feed columns to legacy fields where the names differ.
    """

    feed: str
    dataset: str
    key: Sequence[str]
    legacy_names: Mapping[str, str] = field(default_factory=dict)
    ignored: Collection[str] = ()


COMPARISONS = (
    FeedComparison(
        "contract_feed",
        "contract",
        ["id"],
        {
            "id": ENTITY_ID,
            "annual_rent": "leie",
            "shared_costs": "felleskost",
            "property_tax": "eiendomsskatt",
        },
        ignored=["display_name"],
    ),
    FeedComparison(
        "customer_portal_feed",
        "customer",
        ["kundenummer"],
        {"land": "region_id", "epost": "kontakt_epost", "telefon": "kontakt_tlf"},
        ignored=["contact_id", "candidates"],
    ),
    FeedComparison(
        "reminder_feed",
        "reminder",
        ["kunde_nummer", "purring_nummer"],
        {"reminder_type": "purring_kode", "pdf_name": "pdf_filnavn"},
        ignored=["due_at", "invoiced_at"],
    ),
)


def _to_records(
    df: DataFrame, key: Sequence[Column | str], values: Sequence[Column]
) -> DataFrame:
    return df.filter(joined(*key) != "").select(
        joined(*key, separator=":").alias("id"),
        documents.build_message_body(*values).alias("record"),
    )


def _get_legacy_records(
    export_df: DataFrame, comparison: FeedComparison, columns: Sequence[str]
) -> DataFrame:
    """Return the legacy entities as records, with their fields projected and renamed to `columns`."""

    def get_field_expr(column: str) -> str:
        legacy_name = comparison.legacy_names.get(column, column)
        return (
            "CAST(entity_id AS variant)"
            if legacy_name == ENTITY_ID
            else f"members[{legacy_name.lower()!r}]"
        )

    entities = legacy.get_latest_entities(export_df, [comparison.dataset])
    return _to_records(
        with_column_no_inline(
            entities, "members", documents.lowercase_members("entity")
        ),
        [read(get_field_expr(column), text()) for column in comparison.key],
        [F.expr(get_field_expr(column)).alias(column) for column in columns],
    )


def find_discrepancies(
    hub: Hub, feeds: Sequence[tuple[FeedComparison, DataFrame]]
) -> DataFrame:
    """Return one row per duplicate or unmatched id, and one per differing column of the other ids."""
    hub_records = {}
    legacy_records = {}
    time_columns = {}
    for comparison, df in feeds:
        columns = [name for name in df.columns if name not in comparison.ignored]
        hub_records[comparison.feed] = _to_records(
            df, comparison.key, [df[name] for name in columns]
        )
        legacy_records[comparison.feed] = _get_legacy_records(
            hub.inputs.table("legacy_entities"), comparison, columns
        )
        time_columns[comparison.feed] = compare.get_time_columns(df)
    sides = (union_tagged("dataset", side) for side in (hub_records, legacy_records))
    pairs = digests.paired(
        *sides, compare.normalize_record((), time_columns), hub.scratch
    )
    key_diffs = pairs.filter("actual_rows != 1 OR expected_rows != 1").selectExpr(
        "dataset",
        "id",
        "string(NULL) AS field",
        """
        CASE WHEN greatest(actual_rows, expected_rows) > 1 THEN 'repeated_key'
             WHEN expected_rows = 0 THEN 'hub_only' ELSE 'legacy_only' END AS kind
        """,
    )
    field_diffs = compare.find_field_differences(pairs, (), time_columns).replace(
        compare.HUB_DIFF_KINDS, subset="kind"
    )
    return key_diffs.union(field_diffs.select(key_diffs.columns)).withColumnRenamed(
        "dataset", "feed"
    )


def feed_parity(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    comparisons: Sequence[FeedComparison] = COMPARISONS,
) -> DataFrame:
    """Return the discrepancies between the feeds and the legacy hub, and write them as CSV.

    The feeds are not published. Comparisons that cannot be run are listed in the
    ``parity/skipped_feeds`` report.
    """
    hub = Hub(spark, input_dir, settings)
    export_counts = dict(
        hub.inputs.table("legacy_entities").groupBy("dataset").count().collect()
    )
    feeds, skipped = [], []
    for comparison in comparisons:
        df = catalog.select([comparison.feed])[0].rows(hub)
        if comparison.dataset not in export_counts:
            skipped.append(
                (comparison.feed, f"the export has no dataset {comparison.dataset}")
            )
        elif missing_columns := sorted(set(comparison.key) - set(df.columns)):
            skipped.append(
                (
                    comparison.feed,
                    f"the feed has no column {', '.join(missing_columns)}",
                )
            )
        else:
            feeds.append((comparison, df))
    for feed, reason in skipped:
        logger.error("%s is not compared: %s", feed, reason)
    skipped_df = spark.createDataFrame(skipped, "feed string, reason string")
    hub.store.report("parity/skipped_feeds", skipped_df.coalesce(1))
    findings = (
        hub.scratch.keep(find_discrepancies(hub, feeds))
        if feeds
        else hub.scratch.scan(FINDINGS_SCHEMA)
    )
    hub.store.report("parity/feed_findings", findings)
    return findings
