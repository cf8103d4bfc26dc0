"""CRM projects and sales.

Unlike for contacts and users, polled data is the source of truth here. Webhooks only fill in
missing values, and their tombstones do not delete records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatehub.functions.fields import (
    Field,
    flag,
    instant,
    integer,
    number,
    record,
    shred,
    text,
)
from estatehub.functions.text import first_quoted
from estatehub.operators.joins import lookup, merge_sources
from estatehub.sources.webhooks import select_fields_with_key

PROJECT_FIELDS = {
    "name": text("name"),
    "project_type": text("type"),
    "status": text("status"),
    "completed": flag("completed"),
    "updated": instant("updatedDate"),
    "custom": record("userDefinedFields", erp_project_number=text("Crm:8", "crm:8")),
}
SALE_FIELDS = {
    "heading": text("heading"),
    "amount": number("amount"),
    "sale_status": text("saleStatus"),
    "sale_type": text("saleType"),
    "kind": text("type"),
    "contact_id": integer("contactId"),
    "project_id": integer("projectId"),
    "project_name": text("projectName"),
    "completed": flag("completed"),
    "sold_at": instant("date"),
}


def _merge_preferring_poller(
    polled: DataFrame, webhooks: DataFrame, key: str, fields: Mapping[str, Field]
) -> DataFrame:
    from_poll = shred(
        polled.selectExpr(f"record_id AS {key}", "record"), "record", fields
    )
    return merge_sources(
        key, {"poller": from_poll, "webhook": select_fields_with_key(webhooks, key)}
    )


def merge_projects(polled: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Return one row per project, with labels extracted from its multilingual type and status."""
    return (
        _merge_preferring_poller(polled, webhooks, "project_id", PROJECT_FIELDS)
        .select(
            "*",
            first_quoted("project_type").alias("type_label"),
            first_quoted("status").alias("status_label"),
            "custom.erp_project_number",
        )
        .drop("custom")
    )


def merge_sales(polled: DataFrame, webhooks: DataFrame) -> DataFrame:
    """Return one row per sale, taking ``project_name`` only from the sale record itself."""
    return _merge_preferring_poller(polled, webhooks, "sale_id", SALE_FIELDS)


def with_project_names(sales: DataFrame, projects: DataFrame) -> DataFrame:
    """Fill each sale's null ``project_name`` with the name of its project."""
    return (
        lookup(sales, projects.select("project_id", "name"), "project_id")
        .withColumn("project_name", F.coalesce("project_name", "name"))
        .select(*sales.columns)
    )
