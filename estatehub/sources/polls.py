"""Polled table definitions: parse each source's landed rows or pages into typed, keyed records."""

from __future__ import annotations

import dataclasses
import hashlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions import documents, keys
from estatehub.functions.fields import (
    Node,
    with_error_flag,
    with_column_no_inline,
    conform,
    elements,
    flag,
    optional_struct,
    instant,
    json_text,
    records,
    shred,
    text,
    truncated,
)
from estatehub.operators.joins import flag_duplicate_keys
from estatehub.settings import Settings
from estatehub.sources import snapshots
from estatehub.sources.snapshots import (
    BAD_VALUE,
    MISSING_KEY,
    NO_RECORD,
    UNREADABLE_PAGE,
    Poll,
)
from estatehub.workspace import Workspace

SERVICE_AGREEMENT_FIELDS = {
    "byggid": text(),
    "id": with_error_flag(truncated()),
    "navn": text(),
    "firma": text(),
    "pris": text(),
    "startdato": instant(),
    "utlopsdato": instant(),
}
FACILITY_VENDOR_FIELDS = {
    "company_id": text("companyId"),
    "name": text("name"),
    "organisation_id": text("organisationId"),
    "is_active": flag("isActive"),
    "user_defined_fields": json_text("userDefinedFields"),
}
TASK_DEFINITION_FIELDS = {
    "own_process": text("proc_def_key_"),
    "task_id": text("id"),
    "name": text("name"),
    "owner_role": text("ownerRole"),
    "task_index": truncated("index"),
    "form_fields": json_text("formFields"),
}


def _parse_invoices(landed: DataFrame) -> DataFrame:
    has_id = "coalesce(id, '') != ''"
    return landed.selectExpr(
        "*",
        "array(seq) AS fetch_order",
        f"IF({has_id}, NULL, '{MISSING_KEY}') AS problem",
        f"IF({has_id}, NULL, to_json(struct(*))) AS raw",
    )


def _validate_pages(responses: DataFrame, is_readable: Column) -> DataFrame:
    """Validate response pages, moving the text of malformed ones from ``body`` to ``broken``."""
    pages_df = with_column_no_inline(responses, "readable", is_readable)
    return pages_df.selectExpr(
        "run_no",
        "response_id",
        "IF(readable, body, NULL) AS body",
        "IF(readable, NULL, coalesce(body, '')) AS broken",
    )


def _build_metadata_columns(
    position_columns: str, error_sql: str = "NULL", raw: str = "to_json(item)"
) -> list[str]:
    """Build the columns `Poll.parse` must return, for pages exploded to one ``item`` per record."""
    return [
        "run_no",
        f"array_compact(array(response_id, {position_columns})) AS fetch_order",
        f"CASE WHEN broken IS NOT NULL THEN '{UNREADABLE_PAGE}'"
        f" WHEN item IS NULL THEN '{NO_RECORD}' ELSE {error_sql} END AS problem",
        f"coalesce(broken, IF({error_sql} IS NULL, NULL, {raw})) AS raw",
    ]


def _parse_service_agreements(responses: DataFrame) -> DataFrame:
    pages_df = _validate_pages(responses, documents.is_array("body"))
    # The variant identifies which elements are objects, but only their JSON text preserves key order.
    with_texts_df = pages_df.withColumn("texts", F.from_json("body", "array<string>"))
    parsed_df = shred(with_texts_df, "body", {"objects": elements(each=Node.is_object)})
    objects = F.zip_with(
        "objects", "texts", lambda is_object, item: F.when(is_object, item)
    )
    items_df = parsed_df.select(
        "*", F.posexplode_outer(objects).alias("position", "item")
    )
    return conform(items_df, "item", SERVICE_AGREEMENT_FIELDS).selectExpr(
        "concat_ws('', byggid, '_', id.value) AS record_id",
        "byggid",
        "id.value AS id",
        "navn",
        "firma",
        "pris",
        "startdato",
        "utlopsdato",
        *_build_metadata_columns(
            "position", f"IF(id.is_bad, '{BAD_VALUE}', NULL)", raw="item"
        ),
    )


def _parse_facility_vendors(responses: DataFrame) -> DataFrame:
    pages_df = _validate_pages(responses, documents.is_object("body"))
    fields = {
        "items": elements(
            "items", each=optional_struct("data", **FACILITY_VENDOR_FIELDS)
        )
    }
    error_sql = f"IF(coalesce(item.company_id, '') = '', '{MISSING_KEY}', NULL)"
    return (
        shred(pages_df, "body", fields)
        .selectExpr("* EXCEPT (items)", "posexplode_outer(items) AS (position, item)")
        .selectExpr("item.*", *_build_metadata_columns("position", error_sql))
    )


def _parse_task_definitions(responses: DataFrame) -> DataFrame:
    pages_df = _validate_pages(responses, documents.is_array("body"))
    fields = {
        "parents": records(
            id=text("id"), tasks=records("tasks", **TASK_DEFINITION_FIELDS)
        )
    }
    process_key_sql = "coalesce(parent_id, item.own_process)"
    return (
        shred(pages_df, "body", fields)
        .selectExpr(
            "* EXCEPT (parents)",
            "posexplode_outer(parents) AS (parent_position, parent)",
        )
        .selectExpr("* EXCEPT (parent)", "parent.id AS parent_id", "parent.tasks")
        .selectExpr("* EXCEPT (tasks)", "posexplode_outer(tasks) AS (position, item)")
        .selectExpr(
            f"concat_ws('', {process_key_sql}, '_', item.task_id) AS record_id",
            f"{process_key_sql} AS proc_def_key",
            "item.* EXCEPT (own_process)",
            *_build_metadata_columns("parent_position, position"),
        )
    )


INVOICES = Poll("invoices", "erp_invoices", "id", _parse_invoices)
SERVICE_AGREEMENTS = Poll(
    "service_agreements",
    "poll_responses",
    "record_id",
    _parse_service_agreements,
    where="endpoint = 'service_agreements'",
)
TASK_DEFINITIONS = Poll(
    "task_definitions",
    "poll_responses",
    "record_id",
    _parse_task_definitions,
    where="endpoint = 'process_definitions'",
)
FACILITY_VENDORS = Poll(
    "facility_vendors",
    "poll_responses",
    "company_id",
    _parse_facility_vendors,
    where="endpoint = 'facility_vendors'",
    errors_block_deletes=True,
)
POLLS = {
    p.name: p
    for p in (INVOICES, SERVICE_AGREEMENTS, TASK_DEFINITIONS, FACILITY_VENDORS)
}
INVOICE_SUMMARY_COLUMNS = (
    "id",
    "run_no",
    "seq",
    "since_run",
    "kunde_nummer",
    "faktura_nummer",
    "fakturadato",
    "belop",
    "sum_utestaaende",
)


def make_filtered_poll(poll: Poll, where: str) -> Poll:
    """Return a filtered poll with its own table, so that no feed mistakes it for the full source."""
    name = f"{poll.name}_where_{hashlib.sha256(where.encode()).hexdigest()[:12]}"
    return dataclasses.replace(
        poll, name=name, where=f"({poll.where or 'true'}) AND ({where})"
    )


def warehouse_poll_sync(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    table: str = INVOICES.name,
    where: str | None = None,
) -> DataFrame:
    """Sync one of the `POLLS` with its source's snapshots, optionally filtered by `where`."""
    poll = make_filtered_poll(POLLS[table], where) if where else POLLS[table]
    synced_df = snapshots.sync(Workspace(spark, input_dir, settings), poll)
    return (
        synced_df.select(*INVOICE_SUMMARY_COLUMNS)
        if table == INVOICES.name
        else synced_df
    )


def warehouse_poll_report(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Report the rows fetched, rejected, inserted, replaced and deleted by each invoice poll."""
    workspace = Workspace(spark, input_dir, settings)
    stats_df = snapshots.report(snapshots.fetch(workspace, INVOICES), INVOICES)
    audit_table = workspace.store.table(f"logs/poll_audits/{INVOICES.name}", ["run_no"])
    return audit_table.replace(stats_df).read().drop("held_back")


def rest_poll_sync(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Load service agreements from JSON array responses, matching field names case-insensitively."""
    workspace = Workspace(spark, input_dir, settings)
    return snapshots.sync(workspace, SERVICE_AGREEMENTS).drop("since_run")


def paged_poll_sync(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Load the facilities system's vendors, deleting only after a complete, error-free poll."""
    workspace = Workspace(spark, input_dir, settings)
    return snapshots.sync(workspace, FACILITY_VENDORS).drop("since_run")


def child_poll_sync(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Load process definitions as one staging row per task."""
    workspace = Workspace(spark, input_dir, settings)
    return snapshots.sync(workspace, TASK_DEFINITIONS).drop("run_no", "since_run")


def derive_row_keys(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Evaluate candidate key rules on the invoice polls and flag duplicate keys within each run.

    Each rule produces the columns ``<name>_key`` and ``<name>_collides``.
    """
    rules = rules or {
        "joined": keys.joined(
            F.upper("firma_id"),
            "kunde_nummer",
            "faktura_nummer",
            keys.day("fakturadato"),
            separator="-",
        ),
        "fallback": keys.first_non_empty(F.lower("id"), "faktura_nummer"),
    }
    invoices_df = Workspace(spark, input_dir, settings).inputs.table("erp_invoices")
    keyed_df = invoices_df.select(
        "seq", "run_no", *(rules[name].alias(f"{name}_key") for name in rules)
    )
    flagged_df = keyed_df
    for name in rules:
        flagged_df = flag_duplicate_keys(
            flagged_df, ["run_no", f"{name}_key"], f"{name}_collides", among=keyed_df
        )
    return flagged_df.select(*keyed_df.columns, *(f"{name}_collides" for name in rules))
