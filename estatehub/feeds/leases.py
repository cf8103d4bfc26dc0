"""Feeds for lease contracts, contract lines, notice deadlines and guarantees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions.fields import anything, number, shred, text
from estatehub.functions.keys import integer_key
from estatehub.functions.times import subtract_months
from estatehub.operators.joins import lookup, with_key_in
from estatehub.operators.ranking import first_per_key
from estatehub.plans.feed import Feed
from estatehub.plans.following import Follows, row_dependency
from estatehub.plans.hub import Hub
from estatehub.plans.staged import open_hub
from estatehub.settings import Settings
from estatehub.sinks.destinations import Table
from estatehub.sources import legacy
from estatehub.sources.configured import ERP_TABLES

MAX_LINE_NAME_LENGTH = 50
# ERP codes: the cost group hidden from tenants, the status of an active line, the charge type for
# rent, and the prefix of buildings that always use the explicit termination date.
HIDDEN_COST_GROUP = 2
ACTIVE_STATUS = 2
RENT_KIND = "Leie"
FIXED_DATE_BUILDINGS = "D"

GUARANTEE_FIELDS = {
    "guarantee_id": anything("garanti_id"),
    "contract": text("kontrakt_id"),
    "company": text("firma_id"),
    "amount": number("garantibelop"),
}

_CONTRACT_JOIN_KEY = "lower(record_id) AS lease"
_LINE_JOIN_KEY = "lower(concat_ws('', kontrakt_nummer, '.', firma)) AS lease"


def build_portal_contracts(contracts: DataFrame) -> DataFrame:
    """Return contracts that have a customer number, defaulting null amounts to zero."""
    return contracts.filter("kundenummer IS NOT NULL").selectExpr(
        "record_id AS id",
        "kundenummer",
        "byggnummer",
        "gyldig_fra",
        "gyldig_til",
        "coalesce(leie, 0) AS annual_rent",
        "coalesce(felleskost, 0) AS shared_costs",
        "coalesce(eiendomsskatt, 0) AS property_tax",
        "kontrakt_id || ' ' || coalesce(kontrakt_navn, '') AS display_name",
    )


def join_contracts(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Inner join lines to contracts that have a customer number.

    The join key is lowercased because casing differs between the two tables.
    """
    customer_contracts = contracts.filter("kundenummer IS NOT NULL").selectExpr(
        _CONTRACT_JOIN_KEY, "record_id AS contract_id", "kundenummer", "byggnummer"
    )
    keyed_lines = lines.selectExpr("*", _LINE_JOIN_KEY)
    return lookup(
        keyed_lines,
        first_per_key(customer_contracts, ["lease"], "contract_id"),
        "lease",
        "inner",
    )


def build_manager_lines(lines: DataFrame, regions: DataFrame) -> DataFrame:
    """Enrich the output of `join_contracts` with the landlord's region.

    Lines measured in square metres get a quantity of zero, since an area is not a count.
    """
    return lookup(
        lines.withColumn("company", F.upper("firma")), regions, "company"
    ).selectExpr(
        "unik_id",
        "kundenummer",
        "nullif(byggnummer, '') AS byggnummer",
        "concat_ws('', kontrakt_nummer, '.', company) AS contract_number",
        f"substring(navn, 1, {MAX_LINE_NAME_LENGTH}) AS line_name",
        "IF(leie_enhet = 'm2', 0, coalesce(leie_antall, 0)) AS quantity",
        "coalesce(aarlig_beloep, 0) AS annual_amount",
        "areal_ikke_medregnet > 0 AS area_excluded",
        "coalesce(region, '') AS region",
    )


def _notice_deadline(notice_col: str, termination_col: str) -> Column:
    """Return the line's end date minus the notice period, or `termination_col` if no period is set.

    Only active, fixed-term rent lines have a deadline, except in fixed-date buildings, which
    always use `termination_col`.
    """
    no_deadline_condition = f"status_kode != {ACTIVE_STATUS} OR leie_art_gruppe_n1 != '{RENT_KIND}' OR lower(lopende) = 'ja'"
    notice_months = integer_key(notice_col, r"^[0-9]{1,3}\z").cast("int")
    return (
        F.when(
            F.expr(f"startswith(byggnummer, '{FIXED_DATE_BUILDINGS}')"),
            F.col(termination_col),
        )
        .when(F.expr(no_deadline_condition), None)
        .when(
            F.expr(f"{notice_col} != ''"),
            subtract_months(F.col("gyldig_til"), notice_months),
        )
        .otherwise(F.col(termination_col))
    )


def notice_deadlines(lines: DataFrame) -> DataFrame:
    """Compute tenant and landlord deadlines for the tenant-visible lines from `join_contracts`."""
    return lines.filter(f"NOT leie_kost_gruppe <=> {HIDDEN_COST_GROUP}").select(
        "unik_id",
        "contract_id",
        "kundenummer",
        *(
            _notice_deadline(
                f"frist_oppsigelse_{party}", f"first_termination_{party}"
            ).alias(name)
            for name, party in (
                ("tenant_deadline", "leietaker"),
                ("landlord_deadline", "utleier"),
            )
        ),
    )


def guarantees(raw_guarantees: DataFrame) -> DataFrame:
    """Parse guarantee records and derive the contract id in the portal's format."""
    return (
        shred(raw_guarantees, "record", GUARANTEE_FIELDS)
        .filter("guarantee_id IS NOT NULL")
        .selectExpr(
            "record_id AS id",
            "contract || '.' || upper(company) AS contract_id",
            "amount",
        )
    )


def _load_contract_lines(hub: Hub) -> DataFrame:
    return join_contracts(hub.erp("erp_contract_lines"), hub.erp("erp_contracts"))


def _get_affected_line_ids(hub: Hub, contracts: DataFrame) -> DataFrame:
    lines = hub.erp("erp_contract_lines").selectExpr("unik_id", _LINE_JOIN_KEY)
    return with_key_in(lines, contracts.selectExpr(_CONTRACT_JOIN_KEY)).select(
        "unik_id"
    )


_STAGED_CONTRACTS = ERP_TABLES["erp_contracts"].staged_as
_LINE_DEPENDENCIES = [
    row_dependency(ERP_TABLES["erp_contract_lines"].staged_as, "unik_id"),
    Follows(
        _STAGED_CONTRACTS,
        _get_affected_line_ids,
        uses=["record_id", "kundenummer", "byggnummer"],
    ),
]
CONTRACTS = Feed(
    "contract_feed",
    ["id"],
    lambda hub: build_portal_contracts(hub.erp("erp_contracts")),
    [Table("portal", "contracts", ["id"])],
    follows=[row_dependency(_STAGED_CONTRACTS, "record_id AS id")],
)
LINES = Feed(
    "contract_line_feed",
    ["unik_id"],
    lambda hub: build_manager_lines(_load_contract_lines(hub), hub.company_regions),
    [Table("manager", "contract_lines", ["unik_id"])],
    follows=_LINE_DEPENDENCIES,
)
NOTICES = Feed(
    "contract_notice_feed",
    ["unik_id"],
    lambda hub: notice_deadlines(_load_contract_lines(hub)),
    [Table("portal", "notice_deadlines", ["unik_id"])],
    follows=_LINE_DEPENDENCIES,
)
GUARANTEES = Feed(
    "guarantee_feed",
    ["id"],
    lambda hub: guarantees(hub.polled("guarantee")),
    [Table("portal", "guarantees", ["id"])],
)
INHERITED_CONTRACTS = Table("portal", "inherited_contracts", ["record_id"])


def contract_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish contracts that have a customer number to the tenant portal."""
    return CONTRACTS.publish(open_hub(spark, input_dir, settings))


def contract_line_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish contract lines with their customer, building and region to the manager database."""
    return LINES.publish(open_hub(spark, input_dir, settings))


def contract_notice_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish the notice deadlines of each contract line to the tenant portal."""
    return NOTICES.publish(open_hub(spark, input_dir, settings))


def guarantee_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish lease guarantees to the tenant portal."""
    return GUARANTEES.publish(open_hub(spark, input_dir, settings))


def contract_feed_takeover(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Upsert contracts into a table migrated from the legacy hub, preserving other rows and columns.

    The table is seeded with the legacy hub's contracts. ``action`` marks each row as 'inserted',
    'updated' or 'untouched' by this feed. A portal database already contains the legacy rows, so
    it receives only the upserted columns.
    """
    hub = Hub(spark, input_dir, settings)
    target_table = INHERITED_CONTRACTS.state(hub.store)
    legacy_keys_table = hub.store.table("state/takeover/inherited", ["record_id"])
    sent_table = hub.store.table("state/takeover/sent", ["record_id"])
    if not target_table.exists:
        entities = legacy.get_latest_entities(
            hub.inputs.table("legacy_entities"), ["contract"]
        )
        target_table.replace(legacy.build_typed_rows(entities, legacy.CONTRACTS))
    if not legacy_keys_table.exists:
        legacy_keys_table.replace(
            target_table.read().selectExpr("record_id", "true AS inherited")
        )
    updates = (
        hub.erp("erp_contracts")
        .filter("kundenummer IS NOT NULL")
        .selectExpr(
            "record_id", "kundenummer", "kontrakt_navn", "coalesce(leie, 0) AS leie"
        )
    )
    if INHERITED_CONTRACTS.is_paused(hub):
        updates = updates.limit(0)
    else:
        target_table.merge_columns(updates)
        INHERITED_CONTRACTS.forward(
            hub, sent_table.sync(updates, within=updates.select("record_id"))
        )
    return (
        target_table.read()
        .join(legacy_keys_table.read(), "record_id", "left")
        .join(updates.selectExpr("record_id", "true AS sent"), "record_id", "left")
        .selectExpr(
            "record_id",
            "CASE WHEN inherited IS NULL THEN 'inserted' WHEN sent THEN 'updated'"
            " ELSE 'untouched' END AS action",
            "kundenummer",
            "kontrakt_navn",
            "leie",
            "byggnummer",
        )
    )
