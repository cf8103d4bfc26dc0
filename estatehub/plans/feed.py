"""Feed definition: a keyed query over the hub and the destinations it is published to."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from estatehub.functions.keys import joined
from estatehub.operators.joins import push_down_key_filter
from estatehub.plans.following import ALL_COLUMNS, Follows
from estatehub.plans.hub import Hub
from estatehub.session import run_concurrently
from estatehub.sinks.destinations import Destination
from estatehub.storage.tables import KeyedTable

ROW_ID = "#id"


@dataclass(frozen=True)
class Feed:
    """A keyed query and its destinations.

    `extras` lists helper columns that `build` adds only for destination views. `follows` lists the
    source tables tracked incrementally: when one changes, only the affected keys are recomputed.
    """

    name: str
    key: Sequence[str]
    build: Callable[[Hub], DataFrame]
    destinations: Sequence[Destination]
    extras: Sequence[str] = ()
    follows: Sequence[Follows] = ()

    def rows(self, hub: Hub) -> DataFrame:
        """Return the feed's rows without writing anything."""
        return self.build(hub).drop(*self.extras)

    def preview(self, hub: Hub) -> DataFrame:
        """Return the rows that the feed would publish, with the key as a string in `ROW_ID`."""
        return self.rows(hub).select(
            joined(*self.key, separator=":").alias(ROW_ID), "*"
        )

    def _takes_all(self, hub: Hub) -> Destination | None:
        return next(
            (d for d in self.destinations if d.view is None and not d.is_paused(hub)),
            None,
        )

    def stored(self, hub: Hub) -> KeyedTable:
        """Return the full feed table: a destination's state table, or else one under ``feeds/``."""
        if full_destination := self._takes_all(hub):
            return full_destination.state(hub.store)
        return hub.store.synced(f"feeds/{self.name}", self.key)

    def _serve(
        self, hub: Hub, feed_table: KeyedTable, destination: Destination
    ) -> None:
        """Deliver `feed_table` to a destination, incrementally if the feed is incremental."""
        if not self.follows or destination.is_paused(hub):
            destination.deliver(hub, feed_table.read())
            return
        dependency = Follows(
            feed_table.folder.path.removeprefix(f"{hub.store.root.path}/"),
            lambda _hub, changed_df: destination.share(changed_df).select(
                *destination.key
            ),
            ALL_COLUMNS,
        )
        state_table = destination.state(hub.store)
        view_df = destination.share(feed_table.read())
        with hub.outdated(state_table, view_df, [dependency]) as (keys, marker):
            state_table.sync(
                view_df if keys is None else push_down_key_filter(view_df, keys),
                keys,
                marker,
            )
        destination.forward(hub, state_table)

    def publish(self, hub: Hub) -> DataFrame:
        """Sync every destination that is not paused, and return the feed's stored rows.

        The query runs once, and the remaining destinations read its materialized result.
        """
        query = self.build(hub)
        full_destination = self._takes_all(hub)
        feed_table = self.stored(hub)
        with hub.outdated(feed_table, query, self.follows) as (keys, marker):
            feed_table.sync(
                query if keys is None else push_down_key_filter(query, keys),
                keys,
                marker,
            )
        tasks = (
            [functools.partial(full_destination.forward, hub, feed_table)]
            if full_destination
            else []
        )
        other_destinations = (d for d in self.destinations if d is not full_destination)
        tasks += [
            functools.partial(self._serve, hub, feed_table, d)
            for d in other_destinations
        ]
        run_concurrently(hub.spark, tasks)
        return feed_table.read().drop(*self.extras)
