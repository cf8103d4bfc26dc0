"""Cutover from the legacy hub: seed staging from its export, then apply live data.

Seed rows are written to the same tables, in the same format, that polls and webhooks write and
feeds read. A seeded row therefore appears in its feeds until any job replaces it with live data.
"""

from __future__ import annotations

import dataclasses
import functools
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions import documents
from estatehub.functions.fields import Field, conform, fields_from_ddl, shred, text
from estatehub.operators.joins import union_tagged
from estatehub.operators.ranking import first_per_key
from estatehub.session import run_concurrently
from estatehub.settings import Settings
from estatehub.sources import configured, legacy, polled, webhooks
from estatehub.sources.inputs import SCHEMAS
from estatehub.storage.folders import cached
from estatehub.storage.tables import KeyedTable, content_digest
from estatehub.workspace import Workspace

logger = logging.getLogger(__name__)

_SEED_SCHEMA = "row_key string, entity_id string, value string"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _build_typed_seeds(
    run: Workspace, entities: DataFrame, dataset: str, columns: str
) -> DataFrame:
    """Conform entities to `columns`, with their id as ``record_id``, and report dropped fields."""
    fields = fields_from_ddl(columns, named=False)
    fields.pop("record_id", None)
    backfill = legacy.Backfill(dataset, fields)
    run.store.report(
        f"dropped_fields/{dataset}", legacy.dropped_fields(entities, backfill)
    )
    rows = conform(entities.filter("entity_id != ''"), "entity", fields)
    return rows.select(F.col("entity_id").alias("record_id"), *fields)


@dataclass(frozen=True)
class ErpTable:
    """A dataset of typed rows whose live data comes from snapshots of a configured `source`."""

    dataset: str
    source: configured.SourceTable
    shown: str

    def table(self, run: Workspace) -> KeyedTable:
        return configured.staged(run, self.source)

    def seed(self, run: Workspace, entities: DataFrame) -> DataFrame:
        rows = _build_typed_seeds(
            run, entities, self.dataset, SCHEMAS[self.source.source]
        )
        configured.seed_table(run, self.source, rows)
        return rows.selectExpr("record_id", "record_id", f"string({self.shown})")

    def take_over(self, run: Workspace) -> None:
        configured.poll_table(run, self.source)

    def values(self, table: KeyedTable) -> DataFrame:
        return table.read().selectExpr(
            "record_id", "run_no IS NOT NULL", f"string({self.shown})"
        )


@dataclass(frozen=True)
class PolledTable:
    """A dataset with DDL schema `columns` whose live data is the polled entity of the same name."""

    dataset: str
    columns: str
    shown: str

    def table(self, run: Workspace) -> KeyedTable:
        return polled.tables(run).table(self.dataset)

    def seed(self, run: Workspace, entities: DataFrame) -> DataFrame:
        rows = _build_typed_seeds(run, entities, self.dataset, self.columns)
        record = F.to_json(
            F.struct(*rows.columns[1:]), _MICROSECOND_TIMESTAMP_OPTIONS
        ).alias("record")
        records = rows.select("record_id", F.lit(self.dataset).alias("entity"), record)
        table = self.table(run)
        table.commit_content(table.draft(records), records.schema, polled.SEEDED)
        return rows.selectExpr("record_id", "record_id", f"string({self.shown})")

    def take_over(self, run: Workspace) -> None:
        live = run.inputs.table("polled_entities").filter(
            F.col("entity") == self.dataset
        )
        has_valid_rows, digest = live.agg(
            F.expr("any(record_id != '')"), content_digest(*live.columns)
        ).first()
        if has_valid_rows:
            self.table(run).sync(live, mark=digest)

    def values(self, table: KeyedTable) -> DataFrame:
        rows = shred(table.read(), "record", {"value": text(self.shown)})
        return rows.select(
            "record_id", F.lit(table.version.mark != polled.SEEDED), "value"
        )


@dataclass(frozen=True)
class PayloadTable:
    """A dataset of keys and payloads whose live data comes from the webhooks for its topic.

    Seed rows have a null ``seq``, so any webhook request takes precedence.
    """

    dataset: str
    shown: Field

    def table(self, run: Workspace) -> KeyedTable:
        return webhooks.tables(run).table(self.dataset)

    def seed(self, run: Workspace, entities: DataFrame) -> DataFrame | None:
        """Seed the table, or return None if any entity has no key.

        A partially seeded table would be mistaken for a complete one.
        """
        keyed = legacy.build_keyed_payloads(entities)
        if missing_keys := legacy.summarize_missing_keys(keyed).first():
            logger.error("%s not seeded: %d keys are missing, as for %s", *missing_keys)
            return None
        latest = first_per_key(
            keyed.filter("entity_key != ''"), ["entity_key"], F.desc("update_no")
        )
        table = self.table(run)
        live = table.read(webhooks.STAGED_SCHEMA).filter("seq IS NOT NULL")
        seeds = latest.selectExpr(
            "dataset AS topic", "entity_key", "payload", "false is_deleted"
        )
        rows = live.unionByName(seeds, allowMissingColumns=True)
        table.replace(first_per_key(rows, ["entity_key"], F.desc("seq")))
        extracted = shred(latest, "payload", {"value": self.shown})
        return extracted.select("entity_key", "entity_id", "value")

    def take_over(self, run: Workspace) -> None:
        events = run.inputs.table("webhook_events").filter(
            F.col("topic") == self.dataset
        )
        requests = webhooks.prepare_for_staging(
            webhooks.validate_requests(events, run.settings.webhook_secret)
        )
        live = webhooks.deduplicate_requests(requests.filter("reason IS NULL")).drop(
            "reason"
        )
        with cached(live):
            self.table(run).sync(live, within=live.select("entity_key"))

    def values(self, table: KeyedTable) -> DataFrame:
        decoded = table.read().withColumn(
            "payload", F.expr(documents.unwrap_double_encoded("payload"))
        )
        extracted = shred(decoded, "payload", {"value": self.shown})
        return extracted.selectExpr("entity_key", "seq IS NOT NULL", "value")


# For each type, `seed` stores the entities and returns their key, id and report value (`shown`).
# `values` returns each stored row's key, whether it came from live data, and its report value.
CutoverTable = ErpTable | PolledTable | PayloadTable

CUTOVER_TABLES = (
    ErpTable("contract", configured.LEASES, "kontrakt_navn"),
    PolledTable(
        "customer",
        """kundenummer string, navn string, adresse string, gate_adresse string, postnummer string,
        `by` string, region_id string, kontakt_tlf string, kontakt_epost string,
        kundegruppe string, mva_nummer string, opprettet_dato timestamp""",
        "navn",
    ),
    PolledTable(
        "guarantee",
        "garanti_id string, kontrakt_id string, firma_id string, garantibelop decimal(18,2)",
        "kontrakt_id",
    ),
    PolledTable(
        "reminder",
        """id string, kunde_nummer string, purring_nummer string, status bigint,
        purring_kode bigint, forfallsdato timestamp, faktura_dato timestamp, pdf_filnavn string,
        fil_finnes boolean""",
        "purring_nummer",
    ),
    PayloadTable("bureau", text("risk.creditRatings.currentCreditRating.code")),
    PayloadTable("sanctions", text("reference")),
    PayloadTable("ticket", text("Title", "title")),
)


def get_datasets_by_type(table_type: type[CutoverTable]) -> list[str]:
    """Return the dataset names of the `CUTOVER_TABLES` of the given type."""
    return [table.dataset for table in CUTOVER_TABLES if isinstance(table, table_type)]


def _get_seed_table(run: Workspace, layout: CutoverTable) -> KeyedTable:
    """Return the state table that records what a staging table was seeded with."""
    return run.store.table(f"state/cutover_seeds/{layout.dataset}", ["row_key"])


def seed(run: Workspace, layout: CutoverTable, force: bool = False) -> None:
    """Seed a staging table from the legacy export if it is empty or `force` is set.

    Seed rows that an interrupted run wrote but did not record in the state table are ignored when
    checking whether the table is empty.
    """
    table = layout.table(run)
    seed_state = _get_seed_table(run, layout)
    if table.exists and not force:
        existing = layout.values(table).toDF("row_key", "is_live", "value")
        if not existing.filter(F.col("is_live") | seed_state.exists).isEmpty():
            return
    export = run.inputs.table("legacy_entities")
    with cached(legacy.get_latest_entities(export, [layout.dataset])) as entities:
        if (seeded := layout.seed(run, entities)) is not None:
            seed_state.replace(seeded.toDF("row_key", "entity_id", "value"))


def cut_over_table(run: Workspace, layout: CutoverTable, force: bool) -> DataFrame:
    """Seed one table, apply its live data, and return the resulting state of each key."""
    seed(run, layout, force)
    layout.take_over(run)
    seeded = (
        _get_seed_table(run, layout)
        .read(_SEED_SCHEMA)
        .withColumnRenamed("value", "seeded_value")
    )
    final = layout.values(layout.table(run)).toDF("row_key", "is_live", "final_value")
    return seeded.join(final.filter("row_key != ''"), "row_key", "full").selectExpr(
        "row_key",
        """
        CASE WHEN is_live IS NULL THEN 'deleted' WHEN NOT is_live THEN 'seeded'
             WHEN entity_id IS NULL THEN 'added' ELSE 'replaced' END AS state
        """,
        "entity_id",
        "seeded_value",
        "final_value",
    )


def legacy_cutover(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    datasets: Sequence[str] | None = None,
    force: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Seed some or all `CUTOVER_TABLES`, apply live data, and report the state of every key.

    Non-empty tables are reseeded only if `force` is set. A `dry_run` works on copies in scratch
    space, so it produces the same report without modifying the store.
    """
    original_run = run = Workspace(spark, input_dir, settings)
    if dry_run:
        run = Workspace(
            spark, input_dir, dataclasses.replace(original_run.settings, store_dir=None)
        )
    tables_by_dataset = {table.dataset: table for table in CUTOVER_TABLES}
    selected = [
        tables_by_dataset[name] for name in dict.fromkeys(datasets or tables_by_dataset)
    ]

    def run_cutover(layout: CutoverTable) -> tuple[str, DataFrame]:
        for get_table in (
            (layout.table, lambda workspace: _get_seed_table(workspace, layout))
            if dry_run
            else ()
        ):
            if (original := get_table(original_run)).exists:
                get_table(run).replace(original.read(), original.version.mark)
        return layout.dataset, cut_over_table(run, layout, force)

    results = run_concurrently(
        spark, (functools.partial(run_cutover, layout) for layout in selected)
    )
    return union_tagged("dataset", dict(results))
