"""Cutover in one staging area: publish feeds from legacy hub seed data, then from live data."""

from __future__ import annotations

import functools
import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions.keys import joined
from estatehub.operators.joins import union_tagged
from estatehub.plans import catalog
from estatehub.plans.feed import Feed
from estatehub.plans.staged import StagedHub
from estatehub.session import run_concurrently
from estatehub.settings import Settings
from estatehub.sources import configured, cutover, polled
from estatehub.storage.tables import TableGroup
from estatehub.streaming.ingest import stage_webhooks
from estatehub.workspace import Workspace

# Feeds that depend on the seeded tables, mapped to the column shown in the cutover report.
DISPLAY_COLUMNS = {
    "customer_manager_feed": "navn",
    "contract_feed": "display_name",
    "contract_line_feed": "byggnummer",
    "invoice_feed": "common_id",
    "guarantee_feed": "contract_id",
    "reminder_feed": "kunde_nummer",
    "vendor_assessment": "rating",
    "ticket_feed": "title",
}
INPUT_TABLES = (
    "legacy_entities",
    "webhook_events",
    "polled_entities",
    "code_lists",
    *configured.ERP_TABLES,
)


class CutoverHub(StagedHub):
    """A hub that filters out rows with an empty key from the cutover tables."""

    def polled_together(self, *names: str) -> DataFrame:
        is_cutover_entity = F.col("entity").isin(
            *cutover.get_datasets_by_type(cutover.PolledTable)
        )
        return (
            super()
            .polled_together(*names)
            .filter((F.col("record_id") != "") | ~is_cutover_entity)
        )

    def configured(self, table: configured.SourceTable) -> DataFrame:
        df = super().configured(table)
        return df.filter("record_id != ''") if table == configured.LEASES else df


class SeededHub(CutoverHub):
    """The hub before go-live: skips live data for seeded tables, and later invoice runs."""

    def __init__(
        self, spark: SparkSession, input_dir: str, settings: Settings, through_run: int
    ):
        super().__init__(spark, input_dir, settings)
        self.through_run = through_run

    def stage_webhooks(self) -> TableGroup:
        return stage_webhooks(
            self, held_back=cutover.get_datasets_by_type(cutover.PayloadTable)
        )

    def stage_polled(self) -> TableGroup:
        return polled.stage_polled_records(self, keep_seeds=True)

    def stage_configured(self, table: configured.SourceTable) -> None:
        if table != configured.LEASES:
            configured.poll_table(self, table, self.through_run)


def _diff_feed(
    feed: Feed, seeded_df: DataFrame, live_df: DataFrame, display_col: str
) -> DataFrame:
    """Compare a feed's seeded and live rows, and classify the change for each key."""
    row_key = joined(*feed.key, separator=":").alias("row_key")
    before_df, after_df = (
        df.drop(*feed.extras).select(row_key, F.struct("*").alias(name))
        for name, df in {"seeded": seeded_df, "live": live_df}.items()
    )
    return before_df.join(after_df, "row_key", "full").selectExpr(
        "row_key",
        """
        CASE WHEN seeded IS NULL THEN 'insert' WHEN live IS NULL THEN 'delete'
             WHEN seeded = live THEN 'same' ELSE 'update' END AS change
        """,
        f"string(seeded.{display_col}) AS seeded_value",
        f"string(live.{display_col}) AS live_value",
    )


def cutover_to_feeds(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    shown: Mapping[str, str] = DISPLAY_COLUMNS,
    seeded_through_run: int = 2,
) -> DataFrame:
    """Publish feeds from seeded staging tables, then switch to live data and publish the delta.

    The initial load includes invoices up to `seeded_through_run`. It runs only once; reruns just
    sync the destinations. Returns every row from either load, read back from the destinations,
    with its change type and the before and after values of its `shown` column.
    """
    workspace = Workspace(spark, input_dir, settings)
    for name in INPUT_TABLES:
        workspace.inputs.require(name)
    feeds = catalog.select(list(shown))
    checkpoint_dir = workspace.store.root / "logs/cutover"

    def publish_feeds(hub: StagedHub) -> list[DataFrame]:
        return run_concurrently(
            spark, (functools.partial(feed.publish, hub) for feed in feeds)
        )

    if not (checkpoint_dir / "seeded").exists():
        hub = SeededHub(spark, input_dir, workspace.lasting, seeded_through_run)
        run_concurrently(
            spark,
            (
                functools.partial(cutover.seed, hub, table)
                for table in cutover.CUTOVER_TABLES
            ),
        )
        publish_feeds(hub)
        seeded_versions = {feed.name: feed.stored(hub).version.number for feed in feeds}
        checkpoint_dir.write_text("seeded", json.dumps(seeded_versions))

    hub = CutoverHub(spark, input_dir, workspace.lasting)
    seeded_versions = json.loads(checkpoint_dir.read_text("seeded"))
    diffs_by_feed = {}
    for feed, live_df in zip(feeds, publish_feeds(hub), strict=True):
        seeded_df = feed.stored(hub).read_version(seeded_versions.get(feed.name, 0))
        diffs_by_feed[feed.name] = _diff_feed(
            feed, seeded_df, live_df, shown[feed.name]
        )
    return union_tagged("feed", diffs_by_feed)
