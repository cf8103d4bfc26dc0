"""Customers: CRM contacts, pushed and polled, merged with the ERP's customer register."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatehub.functions.fields import flag, instant, raw, records, shred, text
from estatehub.operators.joins import lookup, merge_sources
from estatehub.sources.webhooks import TOMBSTONE_FIELD

# A CRM category containing this label marks a customer relationship that has ended.
EXPIRED_LABEL = "Utgått"

POLLED_CONTACT_FIELDS = {
    "number": text("number"),
    "name_department": text("nameDepartment"),
    "orgnr": text("orgnr"),
    "category": text("category"),
    "country": text("country"),
    "registered": instant("registeredDate"),
    "updated": instant("updatedDate"),
}
PUSHED_CONTACT_FIELDS = POLLED_CONTACT_FIELDS | {
    "name": text("name"),
    "department": text("department"),
    "email": text("emailAddress"),
    "phone": text("contactPhoneFormattedNumber"),
    "city": text("city"),
    "street_address": text("address.street.formatted"),
    "stop": flag("stop"),
    "interests": records("interests", name=text("name"), selected=flag("selected")),
    "custom_fields": raw("userDefinedFields"),
    "is_deleted": TOMBSTONE_FIELD,
}
ERP_CUSTOMER_FIELDS = {
    "erp_name": text("navn"),
    "erp_address": text("adresse"),
    "erp_street": text("gate_adresse"),
    "erp_postcode": text("postnummer"),
    "erp_city": text("by"),
    "erp_region": text("region_id"),
    "erp_phone": text("kontakt_tlf"),
    "erp_email": text("kontakt_epost"),
    "erp_group": text("kundegruppe"),
    "erp_vat_number": text("mva_nummer"),
}

# Columns in both CRM sources. Empty strings become null so the merge can fall back to the other.
_SHARED_COLUMNS = {
    "kundenummer": "nullif(number, '')",
    "name_department": "name_department",
    "orgnr": "nullif(orgnr, '')",
    "category": "nullif(category, '')",
    "country": "nullif(country, '')",
    "updated": "updated",
}
_IS_COMPANY_SQL = "contact_id > 0 AND trim(name_department) != ''"


def pushed_contacts(webhooks: DataFrame) -> DataFrame:
    """Return contacts from webhooks parsed with `PUSHED_CONTACT_FIELDS`, including tombstones."""
    return webhooks.selectExpr(
        "entity_key AS contact_id", "* EXCEPT (entity_key, payload)"
    )


def prepare_pushed_contacts(contacts: DataFrame, *carried: str) -> DataFrame:
    """Select the merge columns from `pushed_contacts`, passing the `carried` columns through.

    A tombstone or unnamed contact keeps its row with null values, so that it can overwrite an
    older version in stored state.
    """
    expressions = _SHARED_COLUMNS | {
        "department": "department",
        "crm_email": "email",
        "crm_city": "city",
        "crm_phone": "phone",
    }
    flagged = contacts.selectExpr(
        "*", f"NOT is_deleted AND {_IS_COMPANY_SQL} AS usable"
    )
    columns = (
        f"IF(usable, {sql}, NULL) AS {name}" for name, sql in expressions.items()
    )
    return flagged.selectExpr("contact_id", *carried, *columns)


def prepare_polled_contacts(polled: DataFrame) -> DataFrame:
    """Parse polled contacts and select the merge columns for those with a valid id and name."""
    contacts = shred(
        polled.withColumnRenamed("record_id", "contact_id"),
        "record",
        POLLED_CONTACT_FIELDS,
    )
    shared_columns = (f"{sql} AS {name}" for name, sql in _SHARED_COLUMNS.items())
    return contacts.filter(_IS_COMPANY_SQL).selectExpr(
        "contact_id", *shared_columns, "category AS polled_category"
    )


def merge_contacts(pushed: DataFrame, polled: DataFrame) -> DataFrame:
    """Merge contacts from both sources, preferring webhook values because they are fresher."""
    merged = merge_sources("contact_id", {"webhook": pushed, "poller": polled})
    return merged.filter("name_department IS NOT NULL").drop("source")


def erp_customers(polled: DataFrame) -> DataFrame:
    """Parse ERP customer records, keyed by ``kundenummer``."""
    return shred(
        polled.withColumnRenamed("record_id", "kundenummer"),
        "record",
        ERP_CUSTOMER_FIELDS,
    )


def with_preferred_values(joined: DataFrame) -> DataFrame:
    """Coalesce the fields both systems have, preferring the ERP because it sends the invoices."""
    return joined.selectExpr(
        "*",
        "coalesce(erp_name, name_department) AS navn",
        "coalesce(erp_city, crm_city) AS city",
        "coalesce(erp_email, crm_email) AS email",
        "coalesce(erp_phone, crm_phone) AS phone",
        "coalesce(erp_vat_number, orgnr) AS vat_number",
    )


def build_crm_customers(contacts: DataFrame, erp: DataFrame) -> DataFrame:
    """Build one customer per merged contact, joined to its ERP customer on ``kundenummer``."""
    return with_preferred_values(lookup(contacts, erp, "kundenummer"))


def build_all_customers(contacts: DataFrame, erp: DataFrame) -> DataFrame:
    """Return the `build_crm_customers` rows plus ERP-only customers, with a null ``contact_id``."""
    erp_only = erp.join(
        contacts.select("kundenummer").distinct(), "kundenummer", "left_anti"
    )
    combined = lookup(contacts, erp, "kundenummer").unionByName(
        erp_only, allowMissingColumns=True
    )
    return with_preferred_values(combined)


def filter_active_customers(customers: DataFrame) -> DataFrame:
    """Return the CRM customers that have not expired."""
    return customers.filter(
        f"contact_id IS NOT NULL AND NOT contains(coalesce(category, ''), '{EXPIRED_LABEL}')"
    )


def primary_numbers(contacts: DataFrame) -> DataFrame:
    """Map ``contact_id`` to ``kundenummer``, excluding departments that duplicate a main contact.

    A main contact is one without a department. A department is kept only if no main contact has
    the same customer number.
    """
    numbered = contacts.filter("kundenummer IS NOT NULL").selectExpr(
        "contact_id", "kundenummer", "coalesce(department, '') = '' AS is_main"
    )
    main_flags = numbered.groupBy("kundenummer").agg(
        F.bool_or("is_main").alias("has_main")
    )
    primary = lookup(numbered, main_flags, "kundenummer", "inner").filter(
        "is_main OR NOT has_main"
    )
    return primary.select("contact_id", "kundenummer")
