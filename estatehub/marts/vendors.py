"""Vendors: CRM classifications combined with ERP records and credit bureau ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatehub.functions.fields import integer, read, shred, text
from estatehub.functions.text import (
    bare_org_number,
    digits,
    is_blank,
    trimmed,
    without_language_frame,
)
from estatehub.functions.times import crm_time
from estatehub.marts import credit
from estatehub.operators.joins import skew_safe_left_join, lookup
from estatehub.operators.ranking import first_per_key

# The ERP's vendor group for companies of the same corporate group.
INTRA_GROUP_CODE = "200"

# The CRM's numbered custom fields that describe a vendor.
CUSTOM_FIELDS = {
    "location_label": "8:DisplayText",
    "vendor_field": "15",
    "class_field": "16",
    "class_label": "16:DisplayText",
    "comment": "20",
    "assessed_field": "26",
}
ERP_VENDOR_FIELDS = {
    "navn": text("navn"),
    "organisasjonsnummer": text("organisasjonsnummer"),
    "street": text("gate_adresse"),
    "address_zipcode": text("postnummer"),
    "address_city": text("by"),
    "phone": text("kontakt_tlf"),
    "vendor_group": text("leverandorgruppe"),
    "leverandorsperre": integer("leverandorsperre"),
    "liquidating": text("underAvvikling"),
    "forced_to_liquidate": text("underTvangsavvikling"),
    "aktiv": text("aktiv"),
    "one_off": text("engangsleverandor"),
}

# Desired-state columns that are sent to the facilities system but omitted from listings.
MESSAGE_DETAIL_COLUMNS = ("address_zipcode", "address_city", "location", "comment")

# A vendor is inactive in the facilities system if any of these is true. Null counts as false.
DISQUALIFYING_CONDITIONS = (
    "blocked",
    "in_liquidation",
    "sanctioned",
    "stop",
    "lower(aktiv) = 'nei'",
    "lower(one_off) = 'ja'",
    "NOT class_active",
)


def erp_vendors(polled: DataFrame) -> DataFrame:
    """Parse ERP vendor records, keyed by ``vendor_id``."""
    return shred(
        polled.withColumnRenamed("record_id", "vendor_id"), "record", ERP_VENDOR_FIELDS
    )


def get_custom_field(field_id: str) -> Column:
    """Read one of a contact's ``custom_fields``, trying all three key formats that senders use."""
    return read("custom_fields", text(f"crm:{field_id}", f"Crm:{field_id}", field_id))


def vendor_contacts(live_contacts: DataFrame) -> DataFrame:
    """Return contacts that have a vendor number, or both a classification and an org number.

    A contact without an org number gets a unique placeholder ``org_key`` that matches nothing else.
    """
    placeholder_key = F.expr("concat('uuid-', contact_id)")
    return (
        live_contacts.withColumns(
            {
                name: get_custom_field(field_id)
                for name, field_id in CUSTOM_FIELDS.items()
            }
        )
        .withColumn("vendor_number", F.nullif(digits("vendor_field"), F.lit("0")))
        .filter("contact_id > 0")
        .filter("vendor_number IS NOT NULL OR (class_field != '[I:0]' AND orgnr != '')")
        .select(
            "contact_id",
            "vendor_number",
            "name_department",
            F.when(F.expr("orgnr != ''"), bare_org_number("orgnr"))
            .otherwise(placeholder_key)
            .alias("org_key"),
            digits("class_field").alias("class_code"),
            without_language_frame("class_label").alias("classification"),
            without_language_frame("location_label").alias("location"),
            "comment",
            crm_time("assessed_field").alias("reviewed_at"),
            "orgnr",
            "email",
            "stop",
        )
    )


def join_vendor_contacts(vendors: DataFrame, contacts: DataFrame) -> DataFrame:
    """Left join ERP vendors to `vendor_contacts` on vendor number, with one row per match."""
    keyed_contacts = contacts.filter("vendor_number IS NOT NULL").selectExpr(
        "vendor_number AS vendor_id",
        "contact_id",
        "name_department",
        "nullif(classification, '') AS classification",
    )
    erp_columns = ["navn", "organisasjonsnummer", "aktiv", "leverandorsperre"]
    return skew_safe_left_join(
        vendors.select("vendor_id", *erp_columns), keyed_contacts, "vendor_id"
    ).select(
        "vendor_id", "contact_id", *erp_columns, "name_department", "classification"
    )


def assessments(
    contacts: DataFrame, vendors: DataFrame, bureau: DataFrame, screenings: DataFrame
) -> DataFrame:
    """Return each vendor's latest contact, enriched with ERP, credit bureau and sanctions data."""
    fallback_key = F.expr("IF(vendor_number IS NULL, contact_id, NULL)")
    latest_contacts = first_per_key(
        contacts, ["vendor_number", fallback_key], F.desc("contact_id")
    )
    joined = lookup(
        latest_contacts,
        vendors.selectExpr("*", "vendor_id AS vendor_number"),
        "vendor_number",
    )
    return credit.with_sanctions_flag(
        credit.with_bureau_record(joined, bureau), screenings
    ).selectExpr(
        "*",
        "coalesce(navn, name_department, bureau_name) AS name",
        "coalesce(leverandorsperre, 0) != 0 AS blocked",
        "liquidating = 'ja' OR forced_to_liquidate = 'ja' AS in_liquidation",
        f"vendor_group = '{INTRA_GROUP_CODE}' AS intra_group",
    )


def build_desired_state(assessed_vendors: DataFrame, classes: DataFrame) -> DataFrame:
    """Build the desired state of each vendor in the facilities system.

    Blank strings become null, which the destination treats as unspecified. A classification missing
    from the lookup table does not deactivate the vendor, and is flagged so that it can be added.
    """
    normalized_classes = classes.selectExpr(
        "code", "lower(trim(code)) AS class_key", "active AS class_active"
    )
    text_columns = (
        "name",
        "street",
        "address_zipcode",
        "address_city",
        "phone",
        "email",
        "comment",
    )
    label_columns = ("classification", "location")
    org_numbers = map(bare_org_number, ("organisasjonsnummer", "orgnr"))
    cleaned = assessed_vendors.filter(~is_blank("vendor_id")).withColumns(
        {name: trimmed(name) for name in text_columns}
        | {name: trimmed(F.substring_index(name, '"', 1)) for name in label_columns}
        | {"org_number": F.coalesce(*org_numbers)}
    )
    classified = lookup(
        cleaned.withColumn("class_key", F.lower("classification")),
        first_per_key(normalized_classes, ["class_key"], "code"),
        "class_key",
    )
    return classified.selectExpr(
        "vendor_id",
        "name",
        "street AS address_road",
        "phone",
        "email",
        "classification",
        "org_number",
        f"({' OR '.join(DISQUALIFYING_CONDITIONS)}) IS NOT TRUE AS is_active",
        "classification IS NOT NULL AND class_active IS NULL AS unknown_class",
        *MESSAGE_DETAIL_COLUMNS,
    )
