"""Feed rollout: pausing and resuming a destination, and starting a feed without a backfill."""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.feeds.documents import ENVELOPE_TABLE, build_envelope_states
from estatehub.functions.fields import json_text, shred
from estatehub.marts.documents import ENVELOPE_FIELDS, get_active_envelopes
from estatehub.operators.joins import lookup, union_tagged, without_key_in
from estatehub.operators.ranking import first_per_key, with_lag
from estatehub.settings import Settings
from estatehub.sinks.destinations import MESSAGE_SCHEMA, Topic
from estatehub.sources import webhooks
from estatehub.storage.folders import cached, scratch_folder
from estatehub.storage.tables import CHANGE_COLUMN
from estatehub.streaming.runner import follow, for_each_batch, read_backlog, read_stream
from estatehub.workspace import Workspace

LEASE_TOPIC = Topic("leasing", "leases", ["entity_key"])


class EnvelopeStream:
    """Streaming version of the envelope feed. Each new instance resumes from persisted state."""

    def __init__(self, run: Workspace):
        self.run = run
        self.envelopes = run.store.table(
            "state/envelopes", ["envelope_id"], sequence="seq"
        )

    def ingest(self, name: str, condition: Column) -> int:
        """Ingest the webhooks matching `condition`, delivering after each batch unless paused."""
        events_df = read_stream(self.run, "webhook_events").filter(condition)
        versions_df = webhooks.versions(
            events_df, self.run.settings.webhook_secret, "envelope"
        )
        for_each_batch(self.run, f"envelopes/{name}", versions_df, self._absorb)
        return self.deliver()

    def deliver(self) -> int:
        """Send pending changes to the destination, unless it is paused, and return its version."""
        follow(self.run, ENVELOPE_TABLE, self.envelopes, self._states)
        return ENVELOPE_TABLE.state(self.run.store).version.number

    def _absorb(self, batch_df: DataFrame, _batch_id: int) -> None:
        latest_df = first_per_key(batch_df, ["entity_key"], F.desc("seq"))
        self.envelopes.upsert(
            latest_df.selectExpr("entity_key AS envelope_id", "seq", "payload")
        )
        self.deliver()

    @staticmethod
    def _states(envelopes_df: DataFrame) -> DataFrame:
        payloads_df = envelopes_df.selectExpr("envelope_id AS entity_key", "payload")
        return build_envelope_states(
            get_active_envelopes(shred(payloads_df, "payload", ENVELOPE_FIELDS))
        )


def feed_pause_resume(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    paused_from: str = "2025-07-01T00:00:00Z",
    paused_until: str = "2025-10-01T00:00:00Z",
) -> DataFrame:
    """Pause and resume the envelope feed's destination, and return the changes in each delivery.

    Every phase restarts from persisted state. Ingestion continues during the pause, but nothing is
    written to the destination; the 'catch_up' delivery then sends only the net changes.
    """
    run = Workspace(spark, input_dir, settings)
    if ENVELOPE_TABLE.is_paused(run):
        raise ValueError(
            f"{ENVELOPE_TABLE.system} is paused already, so it cannot be resumed here"
        )
    delivery_log_dir = run.store.root / "logs" / "envelope_deliveries"
    received_at = F.col("received_at")

    def restart(paused: bool) -> EnvelopeStream:
        paused_systems = frozenset({ENVELOPE_TABLE.system} if paused else ())
        phase_settings = dataclasses.replace(
            run.settings,
            store_dir=run.store.root.path,
            paused=paused_systems,
            trigger_interval=None,
        )
        return EnvelopeStream(Workspace(spark, input_dir, phase_settings))

    def deliver_once(name: str, step: Callable[[EnvelopeStream], int]) -> int:
        """Run `step` and return the version it first delivered. Reruns only ingest late rows."""
        is_delivered = (delivery_log_dir / name).exists()
        version = step(restart(paused=is_delivered))
        if not is_delivered:
            delivery_log_dir.write_text(name, str(version))
        return int(delivery_log_dir.read_text(name))

    initial_version = deliver_once(
        "initial", lambda feed: feed.ingest("initial", received_at < paused_from)
    )
    restart(paused=True).ingest(
        "paused", (received_at >= paused_from) & (received_at < paused_until)
    )
    catch_up_version = deliver_once("catch_up", EnvelopeStream.deliver)
    final_version = restart(paused=False).ingest("final", received_at >= paused_until)

    table = ENVELOPE_TABLE.state(run.store)
    deliveries = {
        "initial": table.changes_since(0, initial_version),
        "catch_up": table.changes_since(initial_version, catch_up_version),
        "final": table.changes_since(catch_up_version, final_version),
    }
    value_columns = ("name", "completed", "expired")
    value_exprs = (
        f"IF({CHANGE_COLUMN} = 'delete', NULL, {name}) AS {name}"
        for name in value_columns
    )
    return union_tagged("delivery", deliveries).selectExpr(
        "delivery", "envelope_id", f"{CHANGE_COLUMN} AS change", *value_exprs
    )


def lease_feed_without_backfill(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    start: str = "2025-07-01T00:00:00Z",
) -> DataFrame:
    """Publish lease changes from `start` onwards to a system that already has the earlier ones.

    Earlier webhooks only seed the state, which holds the digest of each lease's latest payload. A
    webhook whose normalized JSON equals its predecessor's is skipped. All available input is
    ordered by ``seq`` first. A webhook that arrives after a newer one was published would revert
    the lease, so it goes to ``quarantine/late_leases``. No input is consumed while the destination
    is paused.
    """
    run = Workspace(spark, input_dir, settings)
    state = run.store.table("state/lease_digests", ["entity_key"], sequence="known_seq")
    topic = LEASE_TOPIC.log(run.store)
    arrival_log = run.store.log("logs/lease_arrivals")
    quarantine = run.store.log("quarantine/late_leases")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct()) as deduped_df, scratch_folder(
            spark
        ) as scratch:
            latest_df = first_per_key(
                deduped_df, ["entity_key"], F.desc("seq")
            ).selectExpr("entity_key", "seq AS known_seq", "digest AS known_digest")
            joined_df = lookup(deduped_df, state.read(latest_df.schema), "entity_key")
            new_events_df = joined_df.filter("known_seq IS NULL OR seq > known_seq")
            messages_df = (
                with_lag(
                    new_events_df, ["entity_key"], "seq", "digest", "previous", scratch
                )
                .filter(F.col("received_at") >= start)
                .filter("NOT digest <=> coalesce(previous, known_digest)")
                .selectExpr("entity_key AS key", "seq AS sequence", "payload AS value")
            )
            # Publish before updating the state: if the job fails in between, the replayed batch
            # finds its messages already written.
            topic.append(messages_df.sortWithinPartitions("key", "sequence"), batch_id)
            if state.exists:
                seen_seqs_df = arrival_log.overlapping(
                    "seq bigint", deduped_df, rising="seq"
                )
                late_df = without_key_in(
                    joined_df.filter("seq < known_seq"), seen_seqs_df
                )
                quarantine.append(
                    late_df.select("seq", "entity_key", "payload"), batch_id
                )
            arrival_log.append(deduped_df.select("seq"), batch_id)
            state.upsert(latest_df)

    events_df = read_backlog(run, "webhook_events")
    # Parsing normalizes the JSON: sorted keys, no whitespace and consistent escaping.
    leases_df = webhooks.versions(
        events_df, run.settings.webhook_secret, "lease", {"json": json_text()}
    )
    if not LEASE_TOPIC.is_paused(run):
        hashed_df = leases_df.withColumn("digest", F.sha2("json", 256)).drop("json")
        for_each_batch(run, "leases", hashed_df, process_batch)
    return topic.read(MESSAGE_SCHEMA).selectExpr(
        "sequence AS seq", "key AS entity_key", "value AS payload"
    )
