"""Read and stage the small sources that land as JSON records: polled entities and code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatehub.functions.keys import integer_key
from estatehub.storage.tables import TableGroup
from estatehub.workspace import Workspace

# Commit marker for a staging table that was seeded from the legacy hub and not polled since.
SEEDED = "seeded"
# Sources keyed by an integer id. Their records are dropped if the key is not a valid id.
ID_KEYED_ENTITIES = frozenset(
    {
        "contact",
        "project",
        "sale",
        "user_role",
        "drawing",
        "ticket_category",
        "support_category",
    }
)


def get_keyed_records(df: DataFrame, source: str, key: str) -> DataFrame:
    """Select a source's `key` and JSON ``record``, casting the key for `ID_KEYED_ENTITIES`."""
    if source not in ID_KEYED_ENTITIES:
        return df.select(key, "record")
    return df.select(integer_key(key).alias(key), "record").filter(f"{key} IS NOT NULL")


def get_code_list_entries(code_lists_df: DataFrame, list_name: str) -> DataFrame:
    """Return the ``code`` and JSON ``record`` of each entry in one code list."""
    return get_keyed_records(
        code_lists_df.filter(F.col("list_name") == list_name), list_name, "code"
    )


def tables(workspace: Workspace) -> TableGroup:
    """Return the staging tables for polled records, one per entity."""
    return workspace.store.tables("staging/polled", by="entity", key=["record_id"])


def stage_polled_records(workspace: Workspace, keep_seeds: bool = False) -> TableGroup:
    """Sync the staging tables with the landed records if the input has changed.

    Seed data is overwritten by the first poll that contains its entity, unless `keep_seeds` is set.
    """
    entity_tables = tables(workspace)
    input_version = workspace.inputs.edition("polled_entities")
    seeded_versions = {
        name: t.version.number
        for name, t in entity_tables.items()
        if t.version.mark == SEEDED
    }
    landed_df = workspace.inputs.table("polled_entities")
    if keep_seeds:
        landed_df = landed_df.filter(~F.col("entity").isin(*seeded_versions))
    entity_tables.mirror(
        landed_df,
        repr([input_version, keep_seeds, sorted(seeded_versions.items())]),
        spared=seeded_versions,
    )
    return entity_tables
