"""End-to-end delivery of the hub's topics: publish feeds, send messages and record requests."""

from __future__ import annotations

import dataclasses
import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.delivery.outbox import Outbox, RedeliveryPolicy, get_state_name
from estatehub.delivery.sending import RecordedSender, Sender
from estatehub.delivery.subscriptions import VENDOR_WRITEBACK, Subscription
from estatehub.feeds import buildings, customers, sales, users, vendors
from estatehub.plans.feed import Feed
from estatehub.plans.hub import SHARED_ENTITIES, Hub
from estatehub.plans.staged import StagedHub
from estatehub.session import run_concurrently
from estatehub.settings import Settings
from estatehub.sinks.destinations import MESSAGE_SCHEMA, Topic
from estatehub.workspace import Workspace


@dataclass(frozen=True)
class Route:
    """Maps a feed's topic for `destination` to the subscription that delivers its messages."""

    feed: Feed
    destination: str
    subscription: Subscription

    @property
    def topic(self) -> Topic:
        topics = (sink for sink in self.feed.destinations if isinstance(sink, Topic))
        return {topic.system: topic for topic in topics}[self.destination]


def _make_post_route(
    feed: Feed, destination: str, path: str, key: str, name: str | None = None
) -> Route:
    return Route(
        feed, destination, Subscription(name or feed.name, path, key_field=key)
    )


ROUTES = (
    _make_post_route(vendors.CREDIT, "crm", "credit", "contact_id"),
    _make_post_route(vendors.ASSESSMENTS, "crm", "assessments", "contact_id"),
    _make_post_route(vendors.TURNOVERS, "crm", "turnover", "contact_id"),
    _make_post_route(customers.RENT, "crm", "rent", "kundenummer"),
    _make_post_route(sales.LEGAL_OWNERS, "crm", "project-owners", "project_id"),
    _make_post_route(users.LEASING_USERS, "leasing", "users", "person_id"),
    _make_post_route(
        buildings.BUILDING_MESSAGES, "leasing", "buildings", "building_id"
    ),
    _make_post_route(
        customers.LEASING_CUSTOMERS,
        "leasing",
        "tenants",
        "contact_id",
        "customer_message_feed",
    ),
    Route(
        vendors.WRITEBACK,
        "facilities",
        dataclasses.replace(VENDOR_WRITEBACK, name="vendor_writeback_delivery"),
    ),
)
# Simulated delivery starts one quarter before the demo data ends, to demonstrate a second run.
SIMULATED_REPLAY_CUTOFFS = ("2025-10-01T00:00:00Z",)


class PointInTimeHub(Hub):
    """A hub that reads only the webhooks received before a cutoff timestamp."""

    def __init__(
        self, spark: SparkSession, input_dir: str, settings: Settings, before: str
    ):
        super().__init__(spark, input_dir, settings, reuse=SHARED_ENTITIES)
        self.before = before

    def webhook_events(self) -> DataFrame:
        return super().webhook_events().filter(F.col("received_at") < self.before)


def subscription_from_path(
    path_column: str, subscription_names: Mapping[str, str]
) -> Column:
    """Look up the subscription name for the ``<system>/<topic>`` part of a batch file's path.

    This runs for every message, so the path is split by position. A regex would be tried at every
    character offset and cost more than the rest of the delivery combined.
    """
    topic_dir = F.substring_index(F.substring_index(path_column, "/", -4), "/", 2)
    name_map = F.create_map(
        *(F.lit(value) for pair in subscription_names.items() for value in pair)
    )
    return F.coalesce(name_map.cast("map<string, string>")[topic_dir], F.lit(""))


def deliver_topics(
    hub: Hub, routes: Sequence[Route], sender: Sender, max_deliveries: int, run_no: int
) -> DataFrame:
    """Append each feed's changes to its topic, send pending messages and return all outcomes."""
    active_routes = [route for route in routes if not route.topic.is_paused(hub)]

    def publish(route: Route) -> None:
        route.topic.deliver(hub, route.feed.build(hub))

    run_concurrently(
        hub.spark, (functools.partial(publish, route) for route in active_routes)
    )
    names = {
        f"{route.destination}/{route.topic.name}": route.subscription.name
        for route in active_routes
    }
    all_topics = hub.store.log(f"topics/{{{','.join(names) or 'none'}}}")
    queue = all_topics.stream(MESSAGE_SCHEMA).select(
        F.col("sequence").alias("message_id"),
        subscription_from_path("_metadata.file_path", names).alias("subscription"),
        F.col("value").alias("body"),
        F.expr("CAST(NULL AS array<int>) AS responses"),
    )
    audit_columns = {
        "run_no int": str(run_no),
        "method string": "method",
        "request string": "request",
    }
    redelivery = RedeliveryPolicy(max_deliveries, subscriptions=list(names.values()))
    outbox = Outbox(
        hub,
        "topics",
        sender,
        [r.subscription for r in routes],
        redelivery,
        audit_columns,
    )
    outbox.follow(queue)
    return outbox.outcomes()


def topic_delivery(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    sender: Sender | None = None,
    routes: Sequence[Route] = ROUTES,
    replay: Sequence[str] | None = None,
    max_deliveries: int = RedeliveryPolicy.max_deliveries,
) -> DataFrame:
    """Send every subscribed topic's changes and return all requests so far with their run number.

    If the topics have never been published, they are first backfilled with one run per cutoff in
    `replay`, each reading the webhooks received before that cutoff. By default only simulated
    delivery has a cutoff. Paused destinations are skipped and catch up later. Failed requests are
    retried by later runs, up to `max_deliveries` attempts in total. `ROUTES` includes the vendor
    write-back, so schedule either this job or `vendor_writeback_delivery`, not both.
    """
    workspace = Workspace(spark, input_dir, settings)
    sender = sender or RecordedSender()
    if replay is None:
        replay = () if sender.live else SIMULATED_REPLAY_CUTOFFS
    store_dir = workspace.store.root.path
    run_settings = dataclasses.replace(
        workspace.settings, store_dir=store_dir, trigger_interval=None
    )
    run_counter = workspace.store.root / "logs" / get_state_name("topic_runs", sender)
    if run_counter.last_number() is None:
        is_first_publish = not any(
            route.topic.state(workspace.store).exists for route in routes
        )
        run_counter.write_text(f"{1 if is_first_publish else len(replay) + 1:06}", "")
    for run_no in range(run_counter.last_number(), len(replay) + 1):
        replay_hub = PointInTimeHub(
            spark, input_dir, run_settings, before=replay[run_no - 1]
        )
        deliver_topics(replay_hub, routes, sender, max_deliveries, run_no)
        run_counter.write_text(f"{run_no + 1:06}", "")
    run_no = run_counter.last_number()
    hub = StagedHub(spark, input_dir, run_settings)
    outcomes = deliver_topics(hub, routes, sender, max_deliveries, run_no)
    run_counter.write_text(f"{run_no + 1:06}", "")

    topic = F.col("subscription")
    destination = F.coalesce(
        *(F.when(topic == r.subscription.name, r.destination) for r in routes)
    )
    return outcomes.filter("attempts > 0").select(
        "run_no",
        topic.alias("topic"),
        "message_key",
        destination.alias("destination"),
        "method",
        F.col("last_status").alias("status"),
        F.col("request").alias("body"),
    )
