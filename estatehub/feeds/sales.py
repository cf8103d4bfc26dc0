"""Feeds for CRM projects, CRM sales and the ERP project ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions import keys
from estatehub.functions.fields import instant, number, shred, text
from estatehub.operators.joins import lookup, union_tagged
from estatehub.operators.ranking import first_per_key_with_count
from estatehub.plans.feed import Feed
from estatehub.plans.following import row_dependency
from estatehub.plans.staged import open_hub
from estatehub.settings import Settings
from estatehub.sinks.destinations import (
    Table,
    Topic,
    union_branch_view,
    collision_report_table,
    filter_view,
)

# Length of the building id that prefixes a property project's name.
BUILDING_ID_LENGTH = 6

_POSTING_FIELDS = {
    "prosjekt_id": text("prosjekt_id"),
    "konto_id": text("konto_id"),
    "amount": number("belop_firmavaluta"),
}
VOUCHER_FIELDS = _POSTING_FIELDS | {"booked_at": instant("bilagsdato")}
BUDGET_LINE_FIELDS = _POSTING_FIELDS | {
    "booked_at": instant("budsjettdato"),
    "department": text("bygg_avdeling_id"),
    "cost_centre": text("kontnadsted_id"),
}
_LEDGER_COLUMNS = ("id", "prosjekt_id", "konto_id", "booked_at", "amount")


def build_sales_by_destination(
    sales: DataFrame, primary_numbers: DataFrame
) -> DataFrame:
    """Return one row per sale and destination, as the two use different ids and sale types."""
    stack_expr = """
        stack(2, 'manager', string(sale_id), sale_type, 'portal', sale_id || ':crm-sale', kind)
        AS (feed, id, sale_type)
    """
    return lookup(sales, primary_numbers, "contact_id").selectExpr(
        stack_expr, "contact_id", "kundenummer", "amount", "sale_status", "project_name"
    )


def join_legal_owners(projects: DataFrame, properties: DataFrame) -> DataFrame:
    """Left join property projects to building owners on the building id prefix of the project name."""
    property_projects = projects.filter(
        "project_id != 0 AND project_type ILIKE '%property%'"
    ).selectExpr(
        "project_id",
        "name AS project_name",
        f"substring(name, 1, {BUILDING_ID_LENGTH}) AS prefix",
    )
    building_owners = properties.selectExpr(
        "building_id AS prefix",
        "building_id",
        "owner_name",
        "owner_orgnr",
        "building_address AS address",
        "parcel_number",
    )
    return lookup(property_projects, building_owners, "prefix").drop("prefix")


def build_ledger(vouchers: DataFrame, budgets: DataFrame) -> DataFrame:
    """Union all vouchers with the latest budget per project, account, department, cost centre and day."""
    valid_budgets = shred(budgets, "record", BUDGET_LINE_FIELDS).filter(
        "prosjekt_id != '' AND konto_id NOT IN ('', '-') AND department != ''"
        " AND booked_at IS NOT NULL"
    )
    key_columns = (
        "prosjekt_id",
        "konto_id",
        "department",
        "cost_centre",
        keys.day("booked_at"),
    )
    keyed_budgets = valid_budgets.withColumn(
        "id", keys.joined(*key_columns, separator="-")
    )
    branches = {
        "voucher": shred(
            vouchers.withColumnRenamed("record_id", "id"), "record", VOUCHER_FIELDS
        ),
        "budget": first_per_key_with_count(
            keyed_budgets, ["id"], F.expr("-unix_micros(booked_at)"), "record_id"
        ),
    }
    return union_tagged("feed", branches).select("feed", *_LEDGER_COLUMNS, "candidates")


PROJECTS = Feed(
    "global_project",
    ["project_id"],
    lambda hub: hub.projects,
    [Table("manager", "projects", ["project_id"])],
    follows=[row_dependency("entities/projects", "project_id")],
)
SALES = Feed(
    "sale_feeds",
    ["feed", "id"],
    lambda hub: build_sales_by_destination(hub.sales, hub.primary_numbers),
    [
        Table(system, "sales", ["id"], union_branch_view("feed", system))
        for system in ("manager", "portal")
    ],
)
LEGAL_OWNERS = Feed(
    "project_legal_owner_feed",
    ["project_id"],
    lambda hub: join_legal_owners(hub.projects, hub.properties),
    [Topic("crm", "project_owners", ["project_id"])],
    follows=[row_dependency("entities/projects", "project_id")],
)
LEDGER = Feed(
    "project_ledger_feeds",
    ["feed", "id"],
    lambda hub: build_ledger(hub.polled("voucher"), hub.polled("budget")),
    [
        Table(
            "manager",
            "vouchers",
            ["id"],
            filter_view("feed = 'voucher'", *_LEDGER_COLUMNS),
        ),
        Table(
            "manager",
            "budgets",
            ["id"],
            filter_view("feed = 'budget'", *_LEDGER_COLUMNS),
        ),
        collision_report_table("budget", ["id"]),
    ],
    extras=["candidates"],
)


def global_project(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Merge polled and webhook CRM projects and publish them to the manager database."""
    return PROJECTS.publish(open_hub(spark, input_dir, settings))


def sale_feeds(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish sales with their customer number to the manager database and the portal."""
    return SALES.publish(open_hub(spark, input_dir, settings))


def project_legal_owner_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish the legal owner of each property project's building to the CRM."""
    return LEGAL_OWNERS.publish(open_hub(spark, input_dir, settings))


def project_ledger_feeds(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish project vouchers and budget lines, and report budget key collisions."""
    return LEDGER.publish(open_hub(spark, input_dir, settings))
