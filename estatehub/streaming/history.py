"""Merge late-arriving restatements into the warehouse's monthly history of all meter feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatehub.feeds import meters
from estatehub.settings import Settings
from estatehub.sinks.warehouse import PartitionedTable
from estatehub.storage.store import Store
from estatehub.streaming import views
from estatehub.streaming.runner import for_each_batch, read_stream
from estatehub.workspace import Workspace

SYSTEM = "warehouse"
_KEY_COLUMNS = ["series", "id"]


def meter_history(store: Store) -> PartitionedTable:
    """Return the meter history table, partitioned by series and month (including null months)."""
    return PartitionedTable(
        store.root / f"destinations/{SYSTEM}/meter_history",
        store.bucketed("feeds/meter_history", _KEY_COLUMNS),
        by=["series", "mnd"],
        control="abs(coalesce(amount, 0))",
    )


def meter_restatement_merge(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Merge new meter readings into the monthly history and return the audit records of all loads.

    Each load is one micro-batch. The record with the highest ``seq`` wins across all loads, and a
    monthly partition is rewritten only if one of its rows was inserted, updated or deleted. While
    the warehouse is paused, input files are left unprocessed.
    """
    workspace = Workspace(spark, input_dir, settings)
    staging_table = workspace.store.bucketed(
        "staging/meter_statements", _KEY_COLUMNS, ["source"]
    )
    history_table = meter_history(workspace.store)
    readings_stream = meters.get_candidate_readings(
        read_stream(workspace, "meter_readings")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        views.merge_by_sequence(staging_table, batch_df, "seq")
        views.refresh_affected_keys(
            history_table.source,
            [staging_table],
            lambda changed: changed.rows.select(*_KEY_COLUMNS),
            lambda affected_keys: meters.build_all_series(
                affected_keys.read(staging_table)
            ),
        )
        history_table.merge(batch_id + 1)

    if SYSTEM not in workspace.settings.paused:
        for_each_batch(workspace, "meter_history", readings_stream, merge_batch)
    history_table.source.create(
        meters.build_all_series(staging_table.read(readings_stream.schema)).schema
    )
    return history_table.accounts()
