"""At-least-once message delivery with per-key ordering and a persistent outcome log."""

from __future__ import annotations

import functools
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatehub.delivery.routing import UNDELIVERABLE_ROUTES, route_messages
from estatehub.delivery.sending import Result, Sender, send_in_order
from estatehub.delivery.shaping import format_requests
from estatehub.delivery.subscriptions import (
    SUBSCRIPTIONS,
    Subscription,
    get_subscription_setting,
)
from estatehub.operators.joins import lookup, with_key_in, without_key_in
from estatehub.operators.ranking import first_per_key
from estatehub.session import run_concurrently
from estatehub.storage.folders import scratch_folder
from estatehub.streaming.runner import for_each_batch
from estatehub.workspace import Workspace

# Hot key threshold: a key with more pending requests would delay committing all other outcomes.
BUSY_KEY_REQUESTS = 10_000
ORDERING_KEY = ["subscription", "message_key"]
MESSAGE_SCHEMA = (
    "message_id bigint, subscription string, body string, responses array<int>"
)
_PROGRESS_SCHEMA = (
    "message_key string, in_run int, earlier_deliveries int, earlier_attempts int"
)
_PENDING_SCHEMA = f"{MESSAGE_SCHEMA}, {_PROGRESS_SCHEMA}, digest string"
_LAST_SENT_SCHEMA = (
    "message_id bigint, subscription string, message_key string, digest string"
)
_RESULT_SCHEMA = "outcome string, attempts int, last_status int, backoff_seconds int"
OUTCOME_SCHEMA = f"{_PENDING_SCHEMA}, highest_sent bigint, {_RESULT_SCHEMA}"
_IS_DEAD_LETTER = "outcome IN ('error', 'failed')"


@dataclass(frozen=True)
class RedeliveryPolicy:
    """Policy that keeps failed messages 'queued' for later runs, up to `max_deliveries`.

    A queued message does not block others. Once a newer message with the same key has been sent,
    it is marked 'superseded' to avoid overwriting the destination with stale data. If
    `subscriptions` is set, only their messages are redelivered and the rest stay queued.
    """

    max_deliveries: int = 5
    subscriptions: Collection[str] | None = None


def build_requests(
    messages: DataFrame, subscriptions: Sequence[Subscription]
) -> DataFrame:
    """Route messages and format their requests, setting ``held_as`` on those not to be sent.

    Messages of an unconfigured subscription are posted unchanged, with its name as the path.
    """
    subs_to_format = {sub.name: sub for sub in subscriptions if sub.reshapes}
    routed_df = route_messages(messages, subscriptions)
    sub_col = F.col("subscription")
    passthrough_cols = {
        "path": get_subscription_setting(subscriptions, "path", default=sub_col),
        "request": F.col("body"),
    }
    requests_df = routed_df.filter(~sub_col.isin(*subs_to_format)).withColumns(
        passthrough_cols
    )
    for name, subscription in subs_to_format.items():
        requests_df = requests_df.unionByName(
            format_requests(routed_df.filter(sub_col == name), subscription)
        )
    hold_reason = (
        F.when(F.col("route").isin(*UNDELIVERABLE_ROUTES), "error")
        .when(F.col("route") == "deleted", "skipped")
        .when(~get_subscription_setting(subscriptions, "enabled"), "disabled")
    )
    return requests_df.withColumns(
        {
            "held_as": hold_reason,
            "method": get_subscription_setting(
                subscriptions, "method", default=F.lit("POST")
            ),
            "suppress_unchanged": get_subscription_setting(
                subscriptions, "suppress_unchanged"
            ),
            "digest": F.sha2("body", 256),
        }
    ).drop("members", "route")


def get_state_name(name: str, sender: Sender) -> str:
    """Return the name a queue's state is stored under. Stub senders use a separate namespace."""
    return name if sender.live else f"rehearsal/{name}"


class Outbox:
    """Manages the persistent state and delivery runs of one queue.

    A run of any size is sent in one pass, plus a second pass for hot keys, if any. Each pass
    commits its outcomes to the log first. Dead letters, requeued messages, and each key's last
    body digest and highest id are then derived from that log, so a restart resends only the
    requests of the interrupted pass.

    Without `redelivery`, failures are final. `extra_columns` maps the DDL of each additional
    column to store to a SQL expression over the output of `build_requests`.
    """

    def __init__(
        self,
        run: Workspace,
        name: str,
        sender: Sender,
        subscriptions: Sequence[Subscription] = SUBSCRIPTIONS,
        redelivery: RedeliveryPolicy | None = None,
        extra_columns: Mapping[str, str] | None = None,
    ):
        self.run = run
        self.name = get_state_name(name, sender)
        self.sender = sender
        self.subscriptions = subscriptions
        self.redelivery = redelivery
        self._recorded = {
            ddl.split()[0]: F.expr(sql) for ddl, sql in (extra_columns or {}).items()
        }
        self._schema = StructType.fromDDL(
            ", ".join([*(extra_columns or ()), OUTCOME_SCHEMA])
        )
        self._runs = run.store.root / f"logs/delivery_runs/{self.name}"
        self._passes = run.store.log(f"logs/deliveries/{self.name}")
        self.dead_letters = run.store.log(f"quarantine/undelivered/{self.name}")
        self.last_sent = run.store.table(
            f"state/last_sent/{self.name}", ORDERING_KEY, sequence="pass_no"
        )
        self.queued = run.store.table(
            f"state/queued/{self.name}", ["message_id", *ORDERING_KEY, "digest"]
        )
        # The last run may have crashed between committing outcomes and updating derived state.
        if last_pass := self._passes.last_batch():
            self._follow_up(last_pass)

    @property
    def next_run(self) -> int:
        """The 1-based number of the next run to start or resume."""
        return (self._runs.last_number() or 0) + 1

    def outcomes(self) -> DataFrame:
        """Return the outcome log, with one row per message per run that processed it."""
        return (
            self._passes.read(self._schema)
            .select(*self._schema.names)
            .drop("digest", "body")
        )

    def deliver(self, incoming_df: DataFrame) -> None:
        """Execute one run, processing each queued message and each one without an outcome once."""
        processed_df = self._passes.overlapping(self._schema, incoming_df, "message_id")
        new_df = incoming_df.distinct().selectExpr(
            "*", "0 earlier_deliveries", "0 earlier_attempts"
        )
        requests_df = build_requests(new_df, self.subscriptions)
        requests_df = without_key_in(
            requests_df, processed_df.select("message_id", *ORDERING_KEY)
        )
        if self.redelivery and self.queued.exists:
            redelivery_df = build_requests(
                self._due().select(*new_df.columns), self.subscriptions
            )
            requests_df = requests_df.unionByName(redelivery_df)
        requests_df = requests_df.withColumns(
            {"in_run": F.lit(self.next_run), **self._recorded}
        )
        with scratch_folder(self.run.spark) as scratch:
            pending_df = scratch.keep(requests_df)
            key_counts_df = (
                pending_df.filter("held_as IS NULL").groupBy(*ORDERING_KEY).count()
            )
            hot_keys_df = key_counts_df.filter(
                F.col("count") > BUSY_KEY_REQUESTS
            ).select(*ORDERING_KEY)
            if hot_keys_df.isEmpty():
                self._one_pass(pending_df)
            else:
                self._one_pass(without_key_in(pending_df, hot_keys_df))
                self._one_pass(with_key_in(pending_df, hot_keys_df))
        self._runs.write_text(f"{self.next_run:012}", "")

    def retry(self) -> bool:
        """Redeliver queued messages, if any, and return whether a run was executed."""
        if not (self.redelivery and self.queued.exists) or self._queued().isEmpty():
            return False
        self.deliver(self.run.scratch.scan(MESSAGE_SCHEMA))
        return True

    def follow(self, messages: DataFrame) -> None:
        """Execute one run per micro-batch, or retry queued messages if there is no new data."""
        initial_run = self.next_run
        query_name = f"deliveries/{self.name}"
        for_each_batch(
            self.run,
            query_name,
            messages,
            lambda batch_df, _batch_id: self.deliver(batch_df),
        )
        if self.next_run == initial_run:
            self.retry()

    def _queued(self) -> DataFrame:
        subscription_names = self.redelivery.subscriptions
        df = self.queued.read()
        return (
            df
            if subscription_names is None
            else df.filter(F.col("subscription").isin(*subscription_names))
        )

    def _due(self) -> DataFrame:
        return self._queued().filter(F.col("in_run") < self.next_run)

    def _sent(self, requests_df: DataFrame) -> DataFrame:
        """Lazily send the requests and return their outcomes. Every Spark action resends them.

        To preserve ordering, all requests for a key are sent sequentially by a single task. Parsing
        and formatting run before that, on evenly distributed data, and held messages get their
        outcome without a shuffle or a Python UDF.
        """
        passthrough_cols = [
            name for name in self._schema.names if name not in Result._fields
        ]
        held_df = requests_df.filter("held_as IS NOT NULL").withColumn(
            "highest_sent", F.lit(None)
        )
        last_sent_df = self.last_sent.read(_LAST_SENT_SCHEMA).selectExpr(
            *ORDERING_KEY, "digest AS stored_digest", "message_id AS highest_sent"
        )
        num_partitions = [self.sender.connections] if self.sender.connections else []
        send_partition = functools.partial(
            send_in_order, sender=self.sender, carried=passthrough_cols
        )
        return (
            lookup(requests_df.filter("held_as IS NULL"), last_sent_df, ORDERING_KEY)
            .withColumn(
                "overtaken", F.expr("message_id < highest_sent") & bool(self.redelivery)
            )
            .repartition(*num_partitions, *ORDERING_KEY)
            .sortWithinPartitions(*ORDERING_KEY, "message_id")
            .mapInArrow(send_partition, self._schema)
            .union(held_df.selectExpr(*passthrough_cols, "held_as", "0", "NULL", "0"))
        )

    def _one_pass(self, pending_df: DataFrame) -> None:
        max_deliveries = self.redelivery.max_deliveries if self.redelivery else 1
        should_requeue = (
            f"outcome = 'failed' AND earlier_deliveries + 1 < {max_deliveries}"
        )
        outcomes_df = (
            self._sent(pending_df)
            .withColumn("outcome", F.expr(f"IF({should_requeue}, 'queued', outcome)"))
            .withColumn(
                "body",
                F.expr(f"IF({_IS_DEAD_LETTER} OR outcome = 'queued', body, NULL)"),
            )
        )
        number = (self._passes.last_batch() or 0) + 1
        self._passes.append(outcomes_df, number)
        self._follow_up(number)

    def _follow_up(self, number: int) -> None:
        outcomes_df = self._passes.read_batch(self._schema, number)
        latest_df = first_per_key(
            outcomes_df.filter("outcome = 'sent'"), ORDERING_KEY, F.desc("message_id")
        )
        last_sent_df = latest_df.selectExpr(
            "greatest(message_id, highest_sent) AS message_id",
            *ORDERING_KEY,
            "digest",
            f"{number} pass_no",
        )
        writes = [
            lambda: self.dead_letters.append(
                outcomes_df.filter(_IS_DEAD_LETTER), number
            ),
            lambda: self.last_sent.upsert(last_sent_df),
        ]
        if self.redelivery:
            writes.append(lambda: self._requeue(outcomes_df))
        run_concurrently(self.run.spark, writes)

    def _requeue(self, outcomes_df: DataFrame) -> None:
        updated_counters = {
            "earlier_deliveries": F.expr("earlier_deliveries + 1"),
            "earlier_attempts": F.expr("earlier_attempts + attempts"),
        }
        requeued_df = outcomes_df.filter("outcome = 'queued'").withColumns(
            updated_counters
        )
        affected_df = outcomes_df.filter("outcome = 'queued' OR earlier_deliveries > 0")
        columns = StructType.fromDDL(_PENDING_SCHEMA).names
        self.queued.sync(
            requeued_df.select(*columns), within=affected_df.select(*self.queued.key)
        )
