"""Configuration-driven polling of source tables into staging."""

from __future__ import annotations

import functools
import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatehub.functions.fields import fields_from_ddl, shred
from estatehub.functions.times import is_active
from estatehub.operators.joins import union_tagged
from estatehub.operators.ranking import first_per_key
from estatehub.session import run_concurrently
from estatehub.settings import Settings
from estatehub.sources import jdbc, snapshots
from estatehub.storage.tables import KeyedTable
from estatehub.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceTable:
    """Configuration for one staging table and its source.

    Each ``run_no`` of a source is a snapshot; a source without that column is a single snapshot.
    Rows are deduplicated by key, keeping the latest snapshot and breaking ties by the highest value
    in the source's first column.

    Attributes:
        target: The table name under ``staging/configured``.
        source: The name of a landed input, or of a table in `database`.
        key: A SQL expression for the row key. Rows with a null or empty key are quarantined.
        where: A SQL filter, applied at the source.
        columns: DDL of the fields to read from a JSON ``record``, or to conform a table to.
        expires: A timestamp column used to derive ``is_active`` for the as-of date.
        deletes: Whether to delete keys missing from a snapshot that has at least one valid row.
        database: The entry of `Settings.databases` to read from.
        split_by: An integer column used to partition the JDBC read across connections.
    """

    target: str
    source: str
    key: str
    where: str | None = None
    columns: str | None = None
    expires: str | None = None
    deletes: bool = True
    database: str | None = None
    split_by: str | None = None

    @property
    def staged_as(self) -> str:
        """The staging table's name in the store."""
        return f"staging/configured/{self.target}"


class PollCheckpoint(NamedTuple):
    """Last applied config (`rules`), input fingerprint (`edition`) and row counts per run."""

    rules: str = ""
    edition: str | None = None
    sizes: Sequence[tuple[int, int]] = ()
    errors: int = 0


class PollResult(NamedTuple):
    """Counts of rows written and deleted by one poll, and the table's total quarantined rows."""

    table: str
    written: int | None = None
    errors: int | None = None
    deleted: int | None = None
    failure: str | None = None


POLL_RESULT_SCHEMA = (
    "table string, written bigint, errors bigint, deleted bigint, failure string"
)
INVOICES = SourceTable("invoices", "erp_invoices", "id")
LINES = SourceTable("lines", "erp_contract_lines", "unik_id", expires="gyldig_til")
LEASES = SourceTable("leases", "erp_contracts", "'lease:' || record_id")
# The staging tables that feeds read ERP data from, keyed by input name.
ERP_TABLES = {table.source: table for table in (INVOICES, LINES, LEASES)}
SOURCE_TABLES = (
    INVOICES,
    SourceTable(
        "invoice_archive",
        "erp_invoices",
        "id",
        "faktura_sendt_elektronisk = 1",
        deletes=False,
    ),
    SourceTable(
        "contracts", "erp_contracts", "concat_ws('', kontrakt_id, '.', utleier_id)"
    ),
    LINES,
    SourceTable(
        "employees",
        "polled_entities",
        "coalesce(nullif(lower(epost), ''), record_id)",
        "entity = 'employee'",
        columns="epost string, fult_navn string",
    ),
    SourceTable(
        "portal_usage",
        "polled_entities",
        "coalesce(nullif(kundenummer, ''), domene)",
        "entity = 'portal_usage'",
        columns="kundenummer string, domene string, sist_aktivitet_dato timestamp",
    ),
    SourceTable(
        "waste",
        "meter_readings",
        "array_join(array(building_id, meter_id, string(mnd), reading_type, unit), '-', '')",
        "series = 'waste' AND reading_type != '(No chapter)'",
    ),
)


def _read_source_rows(run: Workspace, table: SourceTable) -> DataFrame:
    if table.database:
        database = run.settings.databases[table.database]
        rows = jdbc.read_snapshot(
            run.spark, database, table.source, table.where, table.split_by
        )
        # Materialize the snapshot, since the database may change between reads.
        rows = run.scratch.keep(rows)
    else:
        rows = run.inputs.table(table.source).filter(table.where or "true")
    if table.columns and "record" in rows.columns:
        return shred(rows, "record", fields_from_ddl(table.columns))
    return (
        jdbc.conform_to_schema(rows, StructType.fromDDL(table.columns))
        if table.columns
        else rows
    )


def _parse(run: Workspace, table: SourceTable, rows: DataFrame) -> DataFrame:
    first_col = f"`{rows.columns[0]}`"
    active = (
        is_active(table.expires, run.settings.as_of) if table.expires else F.lit(None)
    )
    keyed = rows.selectExpr(
        f"string({table.key}) AS row_key", f"string({first_col}) AS source_id", "*"
    )
    return keyed.withColumn("is_active", active.cast("boolean")).selectExpr(
        "*",
        *([] if "run_no" in rows.columns else ["1 AS run_no"]),
        f"array({first_col}) AS fetch_order",
        f"IF(row_key != '', NULL, '{snapshots.MISSING_KEY}') AS problem",
        "IF(row_key != '', NULL, to_json(struct(*))) AS raw",
    )


def _newest(parsed: DataFrame) -> DataFrame:
    order = (F.desc("run_no"), F.desc("fetch_order"))
    return first_per_key(parsed.filter("problem IS NULL"), ["row_key"], *order).drop(
        "fetch_order", "problem", "raw"
    )


def staged(run: Workspace, table: SourceTable) -> KeyedTable:
    return run.store.synced(table.staged_as, ["row_key"])


def seed_table(run: Workspace, table: SourceTable, rows: DataFrame) -> None:
    """Seed a staging table from rows in the source schema. Seeded rows have a null ``run_no``."""
    seeds = _newest(_parse(run, table, rows)).withColumn("run_no", F.expr("int(NULL)"))
    staged(run, table).replace(seeds)


def _quarantine_invalid_rows(
    run: Workspace, table: SourceTable, parsed: DataFrame, is_all: bool
) -> dict:
    """Quarantine invalid rows and return ``errors`` and ``last_loaded`` from the same scan."""
    observation = Observation()
    metric_exprs = (
        "count(problem) errors",
        "max(IF(problem IS NULL, run_no, NULL)) last_loaded",
    )
    invalid = parsed.observe(observation, *map(F.expr, metric_exprs)).filter(
        "problem IS NOT NULL"
    )
    quarantine = run.store.table(
        f"quarantine/configured/{table.target}", ["run_no", "source_id", "raw"]
    )
    write = quarantine.replace if is_all else quarantine.upsert
    write(invalid.select(*quarantine.key))
    return observation.get


def poll_table(
    run: Workspace, table: SourceTable, through_run: int | None = None
) -> PollResult:
    """Sync a staging table with its source, writing only the differences in a single commit.

    An input whose files are unchanged is skipped. Otherwise only unapplied snapshots up to
    `through_run` are processed, unless late data has landed for an already applied snapshot.
    """
    target = staged(run, table)
    checkpoint = PollCheckpoint(*json.loads(target.version.mark or "[]"))
    config = repr([table, table.expires and run.settings.as_of])
    fingerprint = (
        None
        if table.database
        else f"{run.inputs.edition(table.source)} to {through_run}"
    )
    if fingerprint and (checkpoint.rules, checkpoint.edition) == (config, fingerprint):
        return PollResult(table.target, 0, checkpoint.errors, 0)

    source = _read_source_rows(run, table)
    run_counts = {}
    if "run_no" in source.columns:
        source = (
            source
            if through_run is None
            else source.filter(F.col("run_no") <= through_run)
        )
        run_counts = snapshots.count_rows_per_run(source)
    if checkpoint.rules == config and snapshots.is_caught_up(
        dict(checkpoint.sizes), run_counts
    ):
        source = source.filter(F.col("run_no") > max(dict(checkpoint.sizes)))
    else:
        checkpoint = PollCheckpoint()
    parsed = _parse(run, table, source)
    metrics = _quarantine_invalid_rows(run, table, parsed, is_all=not checkpoint.sizes)
    errors = checkpoint.errors + metrics["errors"]
    run_counts = run_counts | dict(checkpoint.sizes)
    checkpoint_json = json.dumps(
        PollCheckpoint(config, fingerprint, sorted(run_counts.items()), errors)
    )

    is_full_sync = table.deletes and metrics["last_loaded"] is not None
    rows = _newest(
        parsed.filter(F.col("run_no") == metrics["last_loaded"])
        if is_full_sync
        else parsed
    )
    if target.exists:
        changes = target.difference(
            rows, within=None if is_full_sync else rows.select("row_key")
        )
        change_counts = dict(target.apply(changes, mark=checkpoint_json).version.counts)
    else:
        observation = Observation()
        draft = target.draft(
            rows, lambda df: df.observe(observation, F.expr("count(*) insert"))
        )
        target.commit_content(draft, rows.schema, checkpoint_json)
        change_counts = observation.get
    deleted = change_counts.pop("delete", 0)
    return PollResult(table.target, sum(change_counts.values()), errors, deleted)


def configured_poll_sync(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    tables: Sequence[SourceTable] = SOURCE_TABLES,
) -> DataFrame:
    """Poll all `tables` concurrently, report their counts, and return their staged keys.

    A failing table does not stop the others. Failures are raised after all tables have finished and
    the report is written.
    """
    run = Workspace(spark, input_dir, settings)
    failures = []

    def try_poll_table(table: SourceTable) -> PollResult:
        try:
            return poll_table(run, table)
        except Exception as exc:
            logger.exception("%s was not polled", table.target)
            failures.append(exc)
            return PollResult(table.target, failure=type(exc).__name__)

    results = run_concurrently(
        spark, (functools.partial(try_poll_table, table) for table in tables)
    )
    run.store.report(
        "configured_polls",
        spark.createDataFrame(results, POLL_RESULT_SCHEMA).coalesce(1),
    )
    if failures:
        raise ExceptionGroup("some tables were not polled", failures)
    output_columns = ("row_key", "source_id", "is_active")
    keys = {
        table.target: staged(run, table).read().select(*output_columns)
        for table in tables
    }
    return union_tagged("table_name", keys)
