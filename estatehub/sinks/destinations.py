"""Feed destinations: keyed tables and message topics in downstream systems.

Each destination stores the rows last delivered to it, and a delivery sends only the diff against
that state. Replays are therefore idempotent, and a paused destination catches up with only the net
changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatehub.functions.documents import build_message_body
from estatehub.functions.keys import joined
from estatehub.sinks import jdbc
from estatehub.storage.store import BatchLog, Store
from estatehub.storage.tables import KeyedTable
from estatehub.workspace import Workspace

MESSAGE_SCHEMA = "key string, sequence bigint, value string"


@dataclass(frozen=True)
class Destination:
    """A named, keyed output to `system`. The optional `view` filters or projects the feed.

    A view must be row-wise, so that applying it to changed rows yields the changes to its output.
    """

    system: str
    name: str
    key: Sequence[str]
    view: Callable[[DataFrame], DataFrame] | None = None

    def state(self, store: Store, bucketed: bool = False) -> KeyedTable:
        """Return the table of last delivered rows. Frequent writers force it to be `bucketed`."""
        open_table = store.bucketed if bucketed else store.synced
        return open_table(f"destinations/{self.system}/{self.name}", self.key)

    def is_paused(self, workspace: Workspace) -> bool:
        return self.system in workspace.settings.paused

    def share(self, df: DataFrame) -> DataFrame:
        return self.view(df) if self.view else df

    def deliver(self, workspace: Workspace, df: DataFrame) -> None:
        """Sync the destination with its view of the feed `df`, unless it is paused."""
        if not self.is_paused(workspace):
            view_df = self.share(df)
            self.forward(
                workspace,
                self.state(workspace.store).sync(
                    view_df, mark=workspace.fingerprint(view_df)
                ),
            )

    def forward(self, workspace: Workspace, state: KeyedTable) -> None:
        """Send the changes committed to `state` since the last successful call."""
        raise NotImplementedError


class Table(Destination):
    """A table that mirrors the feed in the store and, if configured, in the system's database."""

    def forward(self, workspace: Workspace, state: KeyedTable) -> None:
        database = workspace.settings.databases.get(self.system)
        if database is None:
            return
        checkpoint_dir = state.folder / "forwarded"
        last_sent_version = checkpoint_dir.last_number() or 0
        if last_sent_version < state.version.number:
            jdbc.merge(
                database, self.name, state.changes_since(last_sent_version), self.key
            )
            checkpoint_dir.write_text(f"{state.version.number:012}", "")


@dataclass(frozen=True)
class Topic(Destination):
    """A topic with one keyed JSON message per inserted or updated row. Deletes are not published.

    ``sequence`` increases with each delivery, which orders the messages for a key. If `backfill` is
    false, the first delivery only records the state, for consumers that already have those rows.
    """

    backfill: bool = True

    def log(self, store: Store) -> BatchLog:
        return store.log(f"topics/{self.system}/{self.name}")

    def forward(self, workspace: Workspace, state: KeyedTable) -> None:
        log = self.log(workspace.store)
        current_version = state.version.number
        last_sent_version = log.last_batch() or (0 if self.backfill else 1)
        if last_sent_version < current_version:
            messages_df = state.upserts_since(last_sent_version).select(
                joined(*self.key, separator=":").alias("key"),
                F.lit(current_version).cast("long").alias("sequence"),
                build_message_body("*").alias("value"),
            )
            log.append(messages_df, current_version)


def filter_view(condition: str, *columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a view that filters on a SQL condition and selects `columns` (all by default)."""
    return lambda df: df.filter(condition).selectExpr(*columns or ["*"])


def columns(*expressions: str) -> Callable[[DataFrame], DataFrame]:
    """Return a view that selects the given SQL expressions."""
    return lambda df: df.selectExpr(*expressions)


def drop_columns_view(*column_names: str) -> Callable[[DataFrame], DataFrame]:
    """Return a view that drops the given columns."""
    return lambda df: df.drop(*column_names)


def union_branch_view(
    tag_column: str, branch_name: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a view that selects one branch of a tagged union and drops the tag column."""
    return filter_view(f"{tag_column} = '{branch_name}'", f"* EXCEPT ({tag_column})")


def collision_report_table(name: str, key: Sequence[str]) -> Table:
    """Return a report table of the keys for which a feed had multiple ``candidates``."""
    return Table(
        "reports",
        f"{name}_collisions",
        key,
        filter_view("candidates > 1", *key, "candidates"),
    )
