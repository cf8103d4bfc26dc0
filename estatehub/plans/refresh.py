"""End-to-end refresh: stage raw inputs, build shared entities and publish to destinations."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.feeds import billing, users
from estatehub.functions.keys import joined
from estatehub.operators.joins import union_tagged
from estatehub.plans import catalog
from estatehub.plans.feed import Feed
from estatehub.plans.hub import Hub
from estatehub.plans.staged import StagedHub, open_hub
from estatehub.quality.compare import count_rows
from estatehub.session import run_concurrently, small_broadcasts
from estatehub.settings import Settings
from estatehub.storage.tables import CHANGE_COLUMN


def hub_refresh(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    feeds: Sequence[str] | None = None,
) -> DataFrame:
    """Publish the named feeds (the main feeds by default) and return the stored row count of each.

    Only the inputs that those feeds need are staged, and an entity or feed is recomputed only if
    one of its inputs has changed. Every step commits atomically, so an interrupted run resumes
    where it left off. A missing input fails the feeds that read it and leaves their destinations
    unchanged.
    """
    selected_feeds = catalog.MAIN_FEEDS if feeds is None else catalog.select(feeds)
    hub = StagedHub(spark, input_dir, settings)
    with small_broadcasts(spark):
        published_dfs = run_concurrently(
            spark, (functools.partial(feed.publish, hub) for feed in selected_feeds)
        )
    dfs_by_feed = {
        feed.name: df for feed, df in zip(selected_feeds, published_dfs, strict=True)
    }
    return count_rows(dfs_by_feed, "row_count").withColumnRenamed("dataset", "feed")


def refresh_changes(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    feeds: Sequence[str] | None = None,
) -> DataFrame:
    """Publish feeds as `hub_refresh` does, and list each inserted, updated or deleted row.

    Defaults to the incremental feeds, which are cheap to refresh often. Returns the ``feed``, the
    row's key as a string in ``row_id``, and the change type in ``change``.
    """
    hub = StagedHub(spark, input_dir, settings)
    selected_feeds = [feed for feed in catalog.select(feeds) if feeds or feed.follows]

    def publish_and_get_changes(feed: Feed) -> tuple[str, DataFrame]:
        previous_version = feed.stored(hub).version.number
        feed.publish(hub)
        changes_df = feed.stored(hub).changes_since(previous_version)
        return feed.name, changes_df.select(
            joined(*feed.key, separator=":").alias("row_id"), CHANGE_COLUMN
        )

    with small_broadcasts(spark):
        changes_by_feed = dict(
            run_concurrently(
                spark,
                (
                    functools.partial(publish_and_get_changes, feed)
                    for feed in selected_feeds
                ),
            )
        )
    return union_tagged("feed", changes_by_feed).withColumnRenamed(
        CHANGE_COLUMN, "change"
    )


def publish_and_read_destinations(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish invoices and internal users, and return each destination's rows and column names."""
    hub = open_hub(spark, input_dir, settings)
    feeds = (billing.ELECTRONIC_INVOICES, users.INTERNAL_USERS)
    run_concurrently(spark, (functools.partial(feed.publish, hub) for feed in feeds))
    destinations = {
        "manager_invoices": (billing.ELECTRONIC_INVOICES, billing.MANAGER_INVOICES),
        "portal_invoices": (billing.ELECTRONIC_INVOICES, billing.PORTAL_INVOICES),
        "manager_users": (users.INTERNAL_USERS, users.MANAGER_USERS),
        "app_users": (users.INTERNAL_USERS, users.APP_USERS),
    }
    dfs_by_destination = {}
    for name, (feed, destination) in destinations.items():
        state_table = destination.state(hub.store)
        df = (
            state_table.read()
            if state_table.exists
            else destination.view(feed.build(hub)).limit(0)
        )
        dfs_by_destination[name] = df.withColumn(
            "stored_columns", F.lit(sorted(df.columns))
        )
    return union_tagged("destination", dfs_by_destination).selectExpr(
        "destination",
        "id",
        "stored_columns",
        "* EXCEPT (destination, id, stored_columns)",
    )


def feed_preview(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    feed: str = "customer_manager_feed",
) -> DataFrame:
    """Return the rows that a feed would publish, with their row ids, without writing anything."""
    return catalog.select([feed])[0].preview(Hub(spark, input_dir, settings))
