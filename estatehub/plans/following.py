"""Change tracking for incremental refresh: map source changes to the result keys they may affect.

An entity or feed declares a `Follows` for each table it tracks. If none of its other
inputs have changed, a refresh runs the same query, restricted to the affected keys by
`push_down_key_filter`. Nearly all other rows are then pruned at the scan, before their JSON is
parsed, and none of them is compared or written.
"""

from __future__ import annotations

import functools
import itertools
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatehub.operators.joins import with_key_in
from estatehub.storage.tables import KeyedTable, TableVersion

if TYPE_CHECKING:
    from estatehub.plans.hub import Hub

logger = logging.getLogger(__name__)

ALL_COLUMNS = ("*",)


def stamp(version: TableVersion) -> str:
    """Return a version identifier that stays unique even if a rebuilt table reuses the number."""
    return ":".join([str(version.number), *version.folders[-1:]])


@dataclass(frozen=True)
class Follows:
    """A dependency on a stored `table`, where `reach` maps changed rows to affected result keys.

    If `uses` lists columns, changes to other columns are ignored, and `reach` receives the old and
    new values of the listed ones. With `ALL_COLUMNS` it receives both versions of each written row.
    If `uses` is empty it receives either version, and must rely only on the table's key.
    """

    table: str
    reach: Callable[[Hub, DataFrame], DataFrame]
    uses: Sequence[str] = ()

    def changed_rows(self, table: KeyedTable, checkpoint: str) -> DataFrame | None:
        """Return the rows changed since `checkpoint` (a `stamp`), or None if they are unknown."""
        since_version = int(checkpoint.partition(":")[0])
        recent_versions = itertools.takewhile(
            lambda version: version.number >= since_version, table.history()
        )
        if checkpoint not in map(stamp, recent_versions):
            return None
        touched_df = table.touched_since(since_version)
        if not self.uses or (touched_df is None and self.uses == ALL_COLUMNS):
            return touched_df
        old_df = table.read_version(since_version)
        new_df = table.read()
        combined_df = old_df.withColumn("_side", F.lit(-1)).unionByName(
            new_df.withColumn("_side", F.lit(1))
        )
        if touched_df is not None:
            combined_df = with_key_in(combined_df, touched_df.select(*table.key))
        if self.uses == ALL_COLUMNS:
            return combined_df.drop("_side")
        net_changes_df = combined_df.groupBy(*self.uses).agg(
            F.sum("_side").alias("_side")
        )
        return net_changes_df.filter("_side != 0").drop("_side")


def row_dependency(table: str, key_sql: str) -> Follows:
    """Declare a source where each row affects one result key, derived from its key by `key_sql`."""
    return Follows(table, lambda _hub, changed_df: changed_df.selectExpr(key_sql))


def lookup_dependency(
    table: str, entity_name: str, join_key: str, value_cols: Sequence[str], key_sql: str
) -> Follows:
    """Declare a lookup table that the entity `entity_name` joins on `join_key` for `value_cols`."""

    def get_affected_keys(hub: Hub, changed_df: DataFrame) -> DataFrame:
        return with_key_in(
            hub.table(entity_name), changed_df.select(join_key)
        ).selectExpr(key_sql)

    return Follows(table, get_affected_keys, [join_key, *value_cols])


def group_dependency(table: str, key: str) -> Follows:
    """Declare a source that is aggregated or deduplicated by a mutable `key` column.

    A row whose `key` changes affects both its old group and its new one.
    """
    return Follows(table, lambda _hub, changed_df: changed_df.select(key), ALL_COLUMNS)


def topic(name: str, key_sql: str) -> Follows:
    """Declare a `row_dependency` on a topic's current webhooks, keyed by ``entity_key``."""
    return row_dependency(f"staging/webhooks/table={name}", key_sql)


def topic_id_dependency(name: str, key: str) -> Follows:
    """Declare a `topic` dependency keyed by an integer id, named `key` in the result."""
    return topic(name, f"try_cast(entity_key AS BIGINT) AS {key}")


def find_affected_keys(
    hub: Hub, dependencies: Sequence[Follows], checkpoints: Mapping[str, str]
) -> DataFrame | None:
    """Return the keys affected by changes since `checkpoints`, or None if they are unknown."""
    affected_key_dfs = []
    for dependency in dependencies:
        try:
            changed_df = dependency.changed_rows(
                hub.store.table(dependency.table), checkpoints[dependency.table]
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            logger.info("%s: earlier versions have been cleared away", dependency.table)
            return None
        if changed_df is None:
            return None
        affected_key_dfs.append(dependency.reach(hub, changed_df))
    return functools.reduce(DataFrame.union, affected_key_dfs).distinct()
