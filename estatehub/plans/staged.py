"""Hub backed by a persistent store: inputs are staged once and unchanged results are reused."""

from __future__ import annotations

import dataclasses
import functools
import hashlib
import json
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatehub.operators.joins import push_down_key_filter
from estatehub.plans import following
from estatehub.plans.following import Follows
from estatehub.plans.hub import SHARED_ENTITIES, Hub, RowFilter
from estatehub.settings import Settings
from estatehub.sources import cdc, configured, legacy, polled, snapshots, webhooks
from estatehub.sources.inputs import SCHEMAS
from estatehub.sources.webhooks import PayloadLayout
from estatehub.storage.folders import scratch_folder
from estatehub.storage.tables import (
    CHANGE_COLUMN,
    KeyedTable,
    CommitMarker,
    TableGroup,
    is_table_folder,
)
from estatehub.streaming.ingest import stage_webhooks, stage_workflow


def _hash_source_code(folder: Traversable) -> str:
    """Return a SHA-256 digest of all Python source files under a folder."""
    digest = hashlib.sha256()
    for entry in sorted(folder.iterdir(), key=lambda entry: entry.name):
        if entry.name.endswith(".py"):
            digest.update(entry.read_bytes())
        elif entry.is_dir() and not entry.name.startswith("_"):
            digest.update(_hash_source_code(entry).encode())
    return digest.hexdigest()


def _get_input_paths(df: DataFrame) -> set[str]:
    """Return the root paths that a query reads, without listing the files under them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    paths = set()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "LogicalRelation":
            paths.update(
                leaf.relation().location().rootPaths().mkString("\n").splitlines()
            )
    return paths


class StagedHub(Hub):
    """A hub whose entities read from staging tables, each refreshed on first use.

    A multiplexed input is scanned once instead of once per topic or entity, and logs are read
    incrementally since the last run. The `SHARED_ENTITIES` are materialized for later runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        settings: Settings | None = None,
        keep: Collection[str] = (),
    ):
        catch_up_settings = dataclasses.replace(
            settings or Settings(), trigger_interval=None
        )
        super().__init__(
            spark, input_dir, catch_up_settings, keep={*SHARED_ENTITIES, *keep}
        )
        # Record each input's version before reading it, so a file that lands between the listing
        # and the read only causes a redundant rerun.
        self.inputs.before_opening = lambda location: self._edition(
            location.qualified()
        )

    def fingerprint(self, df: DataFrame) -> str:
        """Hash everything a result depends on: the code, the as-of date and the input versions."""
        return self._digest(_get_input_paths(df))

    def _digest(self, paths: Collection[str]) -> str:
        code_hash = self.once(
            "code", lambda: _hash_source_code(resources.files("estatehub"))
        )
        input_versions = [(path, self._edition(path)) for path in sorted(paths)]
        return hashlib.sha256(
            repr([code_hash, self.settings.as_of, input_versions]).encode()
        ).hexdigest()

    @contextmanager
    def outdated(
        self, target: KeyedTable, query: DataFrame, dependencies: Sequence[Follows]
    ) -> Iterator[tuple[DataFrame | None, CommitMarker]]:
        """Yield the stale keys (None if a full comparison is needed) and the new commit marker.

        The marker is a fingerprint of everything untracked, followed by the versions of the tracked
        `dependencies`. A change to the code, the as-of date or an unlisted source therefore
        triggers a full comparison.
        """
        untracked_paths, versions = _get_input_paths(query), {}
        for source in dependencies:
            version = self.store.table(source.table).version
            source_paths = {
                path
                for path in untracked_paths
                if path.rpartition("/")[2] in version.folders
            }
            if len(source_paths) == len(version.folders):
                untracked_paths, versions[source.table] = (
                    untracked_paths - source_paths,
                    following.stamp(version),
                )
        digest = self._digest(untracked_paths)
        marker = f"{digest} {json.dumps(versions)}" if versions else digest
        prev_digest, _, prev_versions_json = str(target.version.mark).partition(" ")
        prev_versions = (
            json.loads(prev_versions_json)
            if prev_versions_json and prev_digest == digest
            else {}
        )
        changed = [
            dep
            for dep in dependencies
            if prev_versions.get(dep.table) != versions.get(dep.table)
        ]
        is_incremental = changed and prev_versions.keys() == versions.keys()
        keys = (
            following.find_affected_keys(self, changed, prev_versions)
            if is_incremental
            else None
        )
        if keys is None:
            yield None, marker
        else:
            with scratch_folder(self.spark) as scratch:
                yield scratch.keep(keys), marker

    def renewed(
        self,
        name: str,
        key: str,
        dependencies: Sequence[Follows],
        build: Callable[[RowFilter], DataFrame],
    ) -> DataFrame:
        """Rebuild and upsert only the `outdated` keys, deleting those that produce no row."""
        target = self.store.table(f"entities/{name}", [key])
        full_df = build(lambda df: df)
        with self.outdated(target, full_df, dependencies) as (keys, marker):
            if keys is None:
                return target.replace(full_df, marker).read()
            updates = build(lambda df: push_down_key_filter(df, keys)).withColumn(
                CHANGE_COLUMN, F.lit("update")
            )
            changes = keys.join(updates, key, "left").fillna({CHANGE_COLUMN: "delete"})
            return target.upsert(changes, marker).read()

    def _edition(self, path: str) -> str | None:
        """Return the version of the input files at `path`, or None for an immutable table folder."""
        return None if is_table_folder(path) else self.inputs.edition_at(path)

    def webhooks(self, topic: str, layout: PayloadLayout = None) -> DataFrame:
        topics = self.once("staged webhooks", self.stage_webhooks)
        staged = topics.table(topic).read(webhooks.STAGED_SCHEMA)
        if (backfill := legacy.get_payload_tables(self).table(topic)).exists:
            legacy_only = backfill.read().join(staged, "entity_key", "left_anti")
            legacy_only = legacy_only.selectExpr(
                "dataset AS topic", "entity_key", "payload"
            )
            staged = staged.unionByName(legacy_only, allowMissingColumns=True)
        return webhooks.from_staging(staged, topic, layout)

    def polled_together(self, *names: str) -> DataFrame:
        entities = self.once("staged polls", self.stage_polled)
        tables = (
            entities.table(name).read(SCHEMAS["polled_entities"]) for name in names
        )
        return functools.reduce(DataFrame.unionByName, tables)

    def erp(self, name: str) -> DataFrame:
        columns = StructType.fromDDL(SCHEMAS[name]).names
        return self.configured(configured.ERP_TABLES[name]).select(*columns)

    def snapshot(self, poll: snapshots.Poll) -> DataFrame:
        return self.once(poll.name, lambda: snapshots.sync(self, poll))

    def workflow(self, source_table: str) -> DataFrame:
        replicas = self.once("staged workflow", lambda: stage_workflow(self))
        return cdc.exclude_deletes(
            replicas.table(source_table).read(cdc.LATEST_CHANGE_SCHEMA)
        )

    def stage_webhooks(self) -> TableGroup:
        return stage_webhooks(self)

    def stage_polled(self) -> TableGroup:
        return polled.stage_polled_records(self)


def open_hub(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    keep: Collection[str] = (),
    reuse: Collection[str] = (),
) -> Hub:
    """Return a `StagedHub` if the store is persistent, otherwise a `Hub` that reads raw inputs.

    Staging is only worth its cost if later runs can reuse the result.
    """
    if settings and settings.store_dir:
        return StagedHub(spark, input_dir, settings, keep)
    return Hub(spark, input_dir, settings, keep, reuse)
