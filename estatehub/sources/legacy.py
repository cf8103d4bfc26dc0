"""Read the latest entities from the legacy hub's export and backfill staging tables from them.

Webhook sources cannot replay their history, so a new hub is seeded from the legacy hub's data.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions import trees
from estatehub.functions.fields import Field, conform, instant, number, shred, text
from estatehub.operators.ranking import first_per_key, top_n_per_group
from estatehub.session import run_concurrently
from estatehub.settings import Settings
from estatehub.storage.folders import cached
from estatehub.storage.tables import TableGroup
from estatehub.workspace import Workspace

logger = logging.getLogger(__name__)

MAX_SAMPLE_IDS = 3


@dataclass(frozen=True)
class Backfill:
    """Configuration for loading one dataset into a typed table. Steps run in attribute order.

    Attributes:
        dataset: Name of the dataset in the export.
        fields: Fields to read, matched case-insensitively. All others are dropped and reported.
        where: SQL filter on those fields.
        renames: Mapping from field name to output column name.
        computed: Derived columns, as SQL expressions.
        key: SQL expression for ``record_id``. Defaults to the legacy id.
    """

    dataset: str
    fields: Mapping[str, Field]
    where: str = "true"
    renames: Mapping[str, str] = field(default_factory=dict)
    computed: Mapping[str, str] = field(default_factory=dict)
    key: str = "entity_id"


CONTRACTS = Backfill(
    "contract",
    {
        "kontrakt_id": text(),
        "kundenummer": text(),
        "byggnummer": text(),
        "kontrakt_navn": text(),
        "gyldig_til": instant(),
        "leie": number(data_type="decimal(18,2)"),
    },
)
CUSTOMERS = Backfill(
    "customer",
    dict.fromkeys(("kundenummer", "navn", "by", "kundegruppe", "mva_nummer"), text()),
    where="kundenummer != ''",
    renames={"by": "city"},
    key="kundenummer",
)
BACKFILLS = {backfill.dataset: backfill for backfill in (CONTRACTS, CUSTOMERS)}

# SQL that rebuilds the key each source's webhook would have sent, and the fields it references.
PAYLOAD_KEYS = {
    "bureau": "concat(duns, '_', coalesce(company_number, ''))",
    "sanctions": "IF(found_duns != '', concat_ws('', found_duns, '_', found_number), case_id)",
    "ticket": "ticket_id",
}
PAYLOAD_KEY_FIELDS = {
    "duns": text("companyInformation.identifiers.dunsNumber", "identifikasjon.dunsnr"),
    "company_number": text(
        "companyInformation.identifiers.registrationNumber",
        "companyInformation.identifiers.vatNumber",
        "identifikasjon.orgnr",
    ),
    "found_duns": text("verifiedCompany.dunsNo"),
    "found_number": text("verifiedCompany.regNo"),
    "case_id": text("reference"),
    "ticket_id": text("TicketId", "ticketId"),
}
_PAYLOAD_SCHEMA = "dataset string, entity_key string, entity_id string, payload string"


def get_latest_entities(
    export_df: DataFrame, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest version of each entity as plain JSON, using the lowest ``update_no`` on ties.

    Tombstones are filtered out first, so they do not supersede other versions. The JSON is
    cleaned only after deduplication.
    """
    if datasets is not None:
        export_df = export_df.filter(F.col("dataset").isin(*datasets))
    order_by = F.desc_nulls_last("version_at"), "update_no"
    latest_df = first_per_key(
        export_df.filter("deleted IS NOT TRUE"), ["entity_id", "dataset"], *order_by
    )
    entity = trees.clean_legacy_json("entity").alias("entity")
    return latest_df.select("dataset", "entity_id", "update_no", entity)


def build_typed_rows(entities_df: DataFrame, backfill: Backfill) -> DataFrame:
    """Build the typed table for `backfill` from the `get_latest_entities` output for its dataset."""
    typed_df = (
        conform(entities_df, "entity", backfill.fields)
        .filter(backfill.where)
        .withColumnsRenamed(dict(backfill.renames))
        .withColumns({name: F.expr(sql) for name, sql in backfill.computed.items()})
        .selectExpr(
            f"{backfill.key} AS record_id", "* EXCEPT (dataset, entity_id, entity)"
        )
    )
    if backfill.key != "entity_id":
        missing_key_error = F.raise_error(
            f"{backfill.dataset} has an entity without a key"
        )
        keyed_df = typed_df.withColumn(
            "record_id", F.coalesce("record_id", missing_key_error)
        )
        typed_df = first_per_key(keyed_df, ["record_id"], F.desc("update_no"))
    return typed_df.drop("update_no")


def dropped_fields(entities_df: DataFrame, backfill: Backfill) -> DataFrame:
    """Return the JSON fields that `backfill` does not map, with an entity count for each."""
    fields_df = entities_df.select(
        F.explode(F.json_object_keys("entity")).alias("field")
    )
    mapped_fields = [name.lower() for name in backfill.fields]
    return (
        fields_df.filter(~F.lower("field").isin(mapped_fields)).groupBy("field").count()
    )


def run_backfill(workspace: Workspace, backfill: Backfill, target: str) -> DataFrame:
    """Overwrite the staging table `target` using `backfill`, and report the dropped fields."""
    table = workspace.store.table(f"staging/{target}", ["record_id"])
    export_df = workspace.inputs.table("legacy_entities")
    with cached(get_latest_entities(export_df, [backfill.dataset])) as entities_df:
        dropped_fields_df = dropped_fields(entities_df, backfill)
        tasks = [
            lambda: table.replace(build_typed_rows(entities_df, backfill)),
            lambda: workspace.store.report(
                f"dropped_fields/{target}", dropped_fields_df
            ),
        ]
        run_concurrently(workspace.spark, tasks)
    return table.read()


def legacy_backfill_flat(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    dataset: str = "contract",
    target: str | None = None,
) -> DataFrame:
    """Backfill a typed staging table (default ``legacy_<dataset>``) using an entry in `BACKFILLS`."""
    workspace = Workspace(spark, input_dir, settings)
    return run_backfill(workspace, BACKFILLS[dataset], target or f"legacy_{dataset}")


def build_keyed_payloads(entities_df: DataFrame) -> DataFrame:
    """Return each entity as a ``payload`` with its webhook ``entity_key`` (null if it has none)."""
    when_clauses = " ".join(
        f"WHEN '{dataset}' THEN {sql}" for dataset, sql in PAYLOAD_KEYS.items()
    )
    parsed_df = shred(
        entities_df.withColumn("payload", F.col("entity")), "entity", PAYLOAD_KEY_FIELDS
    )
    return parsed_df.selectExpr(
        "dataset",
        f"CASE dataset {when_clauses} END AS entity_key",
        "entity_id",
        "payload",
        "update_no",
    )


def get_payload_tables(workspace: Workspace) -> TableGroup:
    """Return the backfilled payload tables per topic, used on refresh for keys with no webhook yet."""
    return workspace.store.tables(
        "staging/legacy_payloads", by="dataset", key=["entity_key"]
    )


def summarize_missing_keys(keyed_df: DataFrame) -> DataFrame:
    """Count null keys per affected dataset, with a few sample entity ids for debugging."""
    null_keys_df = keyed_df.filter("entity_key IS NULL").select("dataset", "entity_id")
    samples_df = (
        top_n_per_group(null_keys_df, ["dataset"], MAX_SAMPLE_IDS, "entity_id")
        .groupBy("dataset")
        .agg(F.expr("sort_array(collect_list(entity_id)) AS sample_ids"))
    )
    counts_df = null_keys_df.groupBy("dataset").agg(F.count("*").alias("missing_keys"))
    return counts_df.join(samples_df, "dataset")


def legacy_backfill_payloads(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Overwrite the payload staging tables, skipping any dataset that has a null key.

    A partial table would look like a mass delete downstream, so keys are validated first.
    Returns the loaded rows, plus one 'aborted' row for each skipped dataset.
    """
    workspace = Workspace(spark, input_dir, settings)
    tables = get_payload_tables(workspace)
    entities_df = get_latest_entities(
        workspace.inputs.table("legacy_entities"), list(PAYLOAD_KEYS)
    )
    with cached(build_keyed_payloads(entities_df)) as keyed_df:
        aborted_df = (
            workspace.store.table("quarantine/legacy_payloads")
            .replace(summarize_missing_keys(keyed_df))
            .read()
        )
        aborted_rows = aborted_df.collect()
        for row in aborted_rows:
            logger.error("%s not loaded: %d keys are missing, as for %s", *row)
        is_loaded = ~F.col("dataset").isin([row.dataset for row in aborted_rows])
        valid_df = keyed_df.filter(is_loaded)
        latest_df = first_per_key(
            valid_df, ["entity_key", "dataset"], F.desc("update_no")
        )
        tables.replace(latest_df.drop("update_no"))
    loaded_df = tables.read(_PAYLOAD_SCHEMA).filter(is_loaded)
    return (
        loaded_df.selectExpr("*", "'loaded' AS status", "0L AS missing_keys")
        .unionByName(
            aborted_df.selectExpr("*", "'aborted' AS status"), allowMissingColumns=True
        )
        .select(
            "dataset", "entity_key", "status", "missing_keys", "entity_id", "payload"
        )
    )


def legacy_clean_values(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Flatten the latest legacy entities into one row per cleaned scalar, with its JSON Pointer."""
    export_df = Workspace(spark, input_dir, settings).inputs.table("legacy_entities")
    return get_latest_entities(export_df).select(
        "dataset", "entity_id", F.inline(trees.flatten_json("entity"))
    )
