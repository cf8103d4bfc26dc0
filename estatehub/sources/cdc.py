"""Derive the current state of the workflow engine's tables from its CDC log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatehub.operators.ranking import first_per_key
from estatehub.sources.inputs import WORKFLOW_IMAGE_SCHEMA

LATEST_CHANGE_SCHEMA = (
    f"source_table string, id_ string, lsn bigint, op string, {WORKFLOW_IMAGE_SCHEMA}"
)


def get_latest_changes(change_log: DataFrame) -> DataFrame:
    """Return the latest change per table and row, with the row image flattened.

    Deletes are kept as tombstones, so replaying an older change cannot restore a deleted row.
    """
    flattened = change_log.select("source_table", "id_", "lsn", "op", "row_image.*")
    return first_per_key(flattened, ["id_", "source_table"], F.desc("lsn"))


def exclude_deletes(latest_changes: DataFrame) -> DataFrame:
    """Return the rows whose latest change is not a delete."""
    return latest_changes.filter("op != 'd'").drop("op")


def get_current_rows(change_log: DataFrame, source_table: str) -> DataFrame:
    """Return the current rows of one source table, computed directly from the change log."""
    return exclude_deletes(
        get_latest_changes(change_log.filter(F.col("source_table") == source_table))
    )
