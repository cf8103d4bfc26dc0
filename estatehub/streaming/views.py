"""Incremental maintenance of materialized views, at a cost proportional to the changed data.

Each commit of a view records the source versions it reflects, and the next refresh applies each
source's `Delta` since then. That commit is itself a delta, so views can be chained. Rows and source
versions are committed atomically, so these functions are idempotent and safe to retry.

Existing rows are not recomputed when a view's definition changes. Store a changed definition under
a new name.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatehub.functions.numbers import split_for_exact_sum
from estatehub.operators.changes import Delta
from estatehub.operators.joins import with_key_in
from estatehub.operators.ranking import first_per_key
from estatehub.storage.folders import Folder, scratch_folder
from estatehub.storage.tables import KeyedTable

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyScope:
    """The `keys` to build a view for, or None for all keys.

    A query that reads through a scope works for both the initial load and incremental batches.
    """

    scratch: Folder
    keys: DataFrame | None = None

    def read(self, table: KeyedTable, *key_exprs: str) -> DataFrame:
        """Read the rows in scope. `key_exprs` map the scope's keys to the table's key columns."""
        if self.keys is None:
            return table.read()
        return table.read_for(self.keys.selectExpr(*key_exprs or ["*"]))

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize `df` so that reusing it, as with `onward`, does not repeat the lookup.

        With an unrestricted scope, `df` is returned unchanged.
        """
        return df if self.keys is None else self.scratch.keep(df)

    def onward(self, get_keys: Callable[[], DataFrame]) -> KeyScope:
        """Derive a scope from the result of `get_keys`, for example to follow a foreign key.

        An unrestricted scope stays unrestricted.
        """
        return (
            self
            if self.keys is None
            else KeyScope(self.scratch, self.scratch.keep(get_keys()))
        )


def merge_by_sequence(table: KeyedTable, updates_df: DataFrame, sequence: str) -> None:
    """Merge rows, keeping the highest `sequence` per key so late and replayed rows are ignored.

    Unlike an upsert, this reads the replaced rows, which downstream views need in order to retract
    them. A single aggregation picks each key's latest row and compares it with the stored one.
    """
    if not table.has_files:
        table.replace(first_per_key(updates_df, table.key, F.desc(sequence)))
        return
    existing_df = table.read_for(updates_df.select(*table.key).distinct())
    table.apply(
        table.changes(
            existing_df, existing_df.limit(0).unionByName(updates_df), sequence
        )
    )


def update_incrementally(
    view: KeyedTable,
    sources: Sequence[KeyedTable],
    compute_full: Callable[[Folder], DataFrame],
    compute_changes: Callable[..., DataFrame],
) -> None:
    """Update a view from its sources by applying ``compute_changes(scratch, *deltas)``.

    A full refresh with `compute_full` runs only on the initial load or after a source has been
    overwritten.
    """
    current_versions_json = json.dumps([source.version.number for source in sources])
    if current_versions_json == view.version.mark:
        return
    synced_versions = json.loads(view.version.mark or "[]")
    deltas = [
        source.delta_since(version) for source, version in zip(sources, synced_versions)
    ]
    with scratch_folder(view.folder.spark) as scratch:
        if not deltas or any(delta.is_whole for delta in deltas):
            view.sync(compute_full(scratch), mark=current_versions_json)
        elif all(delta.is_empty for delta in deltas):
            view.note(current_versions_json)
        else:
            view.apply(compute_changes(scratch, *deltas), mark=current_versions_json)


def refresh_affected_keys(
    view: KeyedTable,
    sources: Sequence[KeyedTable],
    get_affected_keys: Callable[..., DataFrame],
    build: Callable[[KeyScope], DataFrame],
) -> None:
    """Maintain a join, merge or ranking by recomputing only the keys affected by source deltas.

    `get_affected_keys` receives one delta per source. The columns it returns that are part of the
    view's key determine which rows to replace. `build` may use the other columns, and may return
    rows for additional keys, which are filtered out.
    """

    def compute_changes(scratch: Folder, *deltas: Delta) -> DataFrame:
        keys_df = scratch.keep(get_affected_keys(*deltas).distinct())
        view_keys_df = keys_df.select(
            *(name for name in view.key if name in keys_df.columns)
        )
        return view.difference(
            with_key_in(build(KeyScope(scratch, keys_df)), view_keys_df), view_keys_df
        )

    update_incrementally(
        view, sources, lambda scratch: build(KeyScope(scratch)), compute_changes
    )


def index(view: KeyedTable, source: KeyedTable, entries: Transform) -> None:
    """Maintain a secondary index without reading the index or any unchanged source rows.

    `entries` must be a row-wise transform that returns a foreign key along with the source row's
    key. If the view is bucketed by the foreign key, ``read_for`` does reverse lookups without a
    full scan. Entries for a hot key are spread over many files and never gathered in one task.
    """

    def compute_changes(_scratch: Folder, delta: Delta) -> DataFrame:
        return view.changes(entries(delta.old), entries(delta.new))

    update_incrementally(
        view, [source], lambda _scratch: entries(source.read()), compute_changes
    )


@dataclass(frozen=True)
class RunningSums:
    """Incremental sums of `measures` (SQL expressions) over the `members` rows of each `group`.

    A removed row is subtracted without reading the rest of its group. The state tracks a row count,
    so that empty groups are deleted, and non-null counts, so that a sum of only nulls is null. Sums
    are exact and never drift from `deterministic_sum`. The part of a value that is too large to add
    exactly, including infinity, is counted under a separate state key instead.
    """

    members: Transform
    group: Sequence[str]
    measures: Mapping[str, str]

    @property
    def key(self) -> list[str]:
        """The key columns of the state table."""
        return [*self.group, *(f"{name}_large" for name in self.measures)]

    def _signed(self, df: DataFrame, sign: str) -> DataFrame:
        select_exprs = [*self.group, f"{sign}1L AS members"]
        for name, measure_expr in self.measures.items():
            small, large = split_for_exact_sum(measure_expr)
            select_exprs += [
                f"coalesce({large}, 0) + 0D AS {name}_large",
                f"{sign}coalesce({small}, 0) AS {name}_small",
                f"IF(({measure_expr}) IS NULL, 0, {sign}1L) AS {name}_values",
            ]
        return self.members(df).selectExpr(*select_exprs)

    def _added(self, terms_df: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in terms_df.columns if name not in self.key
        )
        return terms_df.groupBy(*self.key).agg(*sum_exprs)

    def maintain(self, state: KeyedTable, source: KeyedTable) -> None:
        """Update the state by adding the source's new rows and subtracting the retracted ones."""

        def compute_changes(scratch: Folder, delta: Delta) -> DataFrame:
            terms_df = self._signed(delta.new, "+").union(self._signed(delta.old, "-"))
            increments_df = scratch.keep(self._added(terms_df))
            existing_df = state.read_for(increments_df.select(*self.key))
            return state.changes(
                existing_df,
                self._added(existing_df.union(increments_df)).filter("members > 0"),
            )

        def compute_full(_scratch: Folder) -> DataFrame:
            return self._added(self._signed(source.read(), "+"))

        update_incrementally(state, [source], compute_full, compute_changes)

    def totals(self, state_df: DataFrame) -> DataFrame:
        """Compute each group's final sums from its state rows."""
        sum_exprs = (
            f"IF(sum({n}_values) = 0, NULL, double(sum({n}_small)) + sum({n}_large * {n}_values))"
            for n in self.measures
        )
        return (
            state_df.groupBy(*self.group)
            .agg(*map(F.expr, sum_exprs))
            .toDF(*self.group, *self.measures)
        )
