"""Delivery jobs for the outbound message queue and the vendor write-back."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.delivery.outbox import ORDERING_KEY, Outbox, RedeliveryPolicy
from estatehub.delivery.sending import OutageSender, RecordedSender, Result, Sender
from estatehub.delivery.subscriptions import (
    SUBSCRIPTIONS,
    VENDOR_WRITEBACK,
    Subscription,
)
from estatehub.feeds.vendors import WRITEBACK, WRITEBACK_TOPIC
from estatehub.plans.staged import open_hub
from estatehub.settings import Settings
from estatehub.sinks.destinations import MESSAGE_SCHEMA
from estatehub.streaming.runner import read_backlog
from estatehub.workspace import Workspace

_OUTPUT_COLUMNS = ("message_id", *ORDERING_KEY, *Result._fields)
ALWAYS_SEND_SUBSCRIPTIONS = tuple(
    dataclasses.replace(sub, enabled=True, suppress_unchanged=False)
    for sub in SUBSCRIPTIONS
)
# The simulation replays the demo year in three runs, with a CRM outage during the second.
SIMULATED_REPLAY_CUTOFFS = ("2025-07-01T00:00:00Z", "2025-10-01T00:00:00Z")
SIMULATED_OUTAGES = {2: ("customer_rent", "credit")}


def message_delivery(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    sender: Sender | None = None,
) -> DataFrame:
    """Deliver outbound messages. Uses a stub sender by default; pass an `HttpSender` to go live."""
    workspace = Workspace(spark, input_dir, settings)
    outbox = Outbox(workspace, "queue", sender or RecordedSender())
    outbox.follow(read_backlog(workspace, "outbound_messages").drop("published_at"))
    return outbox.outcomes().select(*_OUTPUT_COLUMNS)


def outage_redelivery(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    sender: Sender | None = None,
    max_deliveries: int = 3,
    subscriptions: Sequence[Subscription] = ALWAYS_SEND_SUBSCRIPTIONS,
    replay: Sequence[str] | None = None,
) -> DataFrame:
    """Deliver outbound messages, requeue failures for later runs, and return the final outcomes.

    A message ends as 'sent', as 'superseded' by a newer message with the same key, or as 'dead'
    after `max_deliveries`. A new queue starts with one run per cutoff in `replay`, covering the
    messages published before it; by default, cutoffs apply only to stub senders. A live sender
    then gets one run per invocation, giving outages time to clear, while a stub sender runs until
    the queue is drained. Schedule either this job or `message_delivery`, not both.
    """
    workspace = Workspace(spark, input_dir, settings)
    sender = sender or OutageSender(SIMULATED_OUTAGES)
    if replay is None:
        replay = () if sender.live else SIMULATED_REPLAY_CUTOFFS
    outbox = Outbox(
        workspace,
        "redelivered",
        sender,
        subscriptions,
        RedeliveryPolicy(max_deliveries),
    )
    for cutoff in replay[outbox.next_run - 1 :]:
        published_df = workspace.inputs.table("outbound_messages").filter(
            F.col("published_at") < cutoff
        )
        outbox.deliver(published_df.drop("published_at"))
    outbox.follow(read_backlog(workspace, "outbound_messages").drop("published_at"))
    is_draining = not sender.live
    while is_draining:
        is_draining = outbox.retry()
    final_outcomes_df = outbox.outcomes().filter(
        "outcome NOT IN ('queued', 'error', 'skipped')"
    )
    return final_outcomes_df.selectExpr(
        "message_id",
        *ORDERING_KEY,
        "IF(outcome = 'failed', 'dead', outcome) AS outcome",
        "in_run AS settled_run",
        "earlier_deliveries + int(attempts > 0) AS deliveries",
        "earlier_attempts + attempts AS attempts",
    )


def vendor_writeback_delivery(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    sender: Sender | None = None,
    max_deliveries: int = RedeliveryPolicy.max_deliveries,
) -> DataFrame:
    """Run the write-back end to end: detect changed vendors and send their update requests.

    Failed requests are redelivered in later runs, up to `max_deliveries` deliveries in total.
    """
    hub = open_hub(spark, input_dir, settings)
    sender = sender or RecordedSender()
    WRITEBACK.publish(hub)
    name = VENDOR_WRITEBACK.name
    topic_stream = WRITEBACK_TOPIC.log(hub.store).stream(MESSAGE_SCHEMA)
    messages = topic_stream.selectExpr(
        "sequence AS message_id",
        f"{name!r} AS subscription",
        "value AS body",
        "CAST(NULL AS array<int>) AS responses",
    )
    outbox = Outbox(
        hub, name, sender, [VENDOR_WRITEBACK], RedeliveryPolicy(max_deliveries)
    )
    outbox.follow(messages)
    return outbox.outcomes().select(*_OUTPUT_COLUMNS)
