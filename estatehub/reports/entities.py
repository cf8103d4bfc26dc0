"""Standalone jobs that build the shared entities, for inspection or for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.marts import buildings, credit, documents, vendors
from estatehub.marts.users import FULL_NAME_SQL
from estatehub.plans.staged import open_hub
from estatehub.settings import Settings
from estatehub.sources.lookups import ENERGY_THRESHOLDS, VENDOR_CLASSES


def crm_contacts(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return typed CRM contacts from their latest webhook events, excluding deleted contacts."""
    return open_hub(spark, input_dir, settings).live_contacts.select(
        "contact_id",
        "name",
        "name_department",
        "number",
        "orgnr",
        "category",
        "email",
        "street_address",
        "stop",
        "registered",
        "updated",
    )


def crm_users(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return typed CRM users from their latest webhook events, with all three removal flags.

    A missing full name is built from the first and last name when both are present.
    """
    users_df = open_hub(spark, input_dir, settings).pushed_users.drop("interests")
    return users_df.withColumn("full_name", F.expr(FULL_NAME_SQL))


def crm_tickets(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return typed, non-deleted CRM tickets from their latest webhook events, in either casing."""
    return open_hub(spark, input_dir, settings).tickets.drop("messages")


def crm_documents(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return typed CRM documents from their latest webhook events, excluding deleted documents."""
    return open_hub(spark, input_dir, settings).crm_documents


def global_customer(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Merge CRM contacts with ERP customers and persist the result for downstream feeds."""
    return open_hub(spark, input_dir, settings, keep=["customers"]).customers.select(
        "contact_id",
        "kundenummer",
        "name_department",
        "orgnr",
        "category",
        "polled_category",
        "country",
        "updated",
        "department",
        "crm_email",
        "crm_city",
        "navn",
        "city",
        "email",
        "phone",
        "vat_number",
    )


def global_user(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Merge pushed and polled CRM users and persist the result for downstream feeds."""
    return open_hub(spark, input_dir, settings, keep=["users"]).users.select(
        "person_id",
        "source",
        "contact_id",
        "email",
        "user_key",
        "first_name",
        "last_name",
        "full_name",
        "registered",
        "retired",
        "is_deleted",
        "interest_names",
    )


def global_sale(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Merge polled and pushed CRM sales and enrich them with the project name."""
    return open_hub(spark, input_dir, settings).sales


def bureau_companies(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return typed company records parsed from credit bureau payloads of either API version."""
    return open_hub(spark, input_dir, settings).bureau_companies


def sanction_screenings(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return typed sanctions screenings, each with a result of true, false or unknown."""
    return open_hub(spark, input_dir, settings).screenings


def global_credit_profile(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Join every contact to bureau records on org number, then to screenings on DUNS number."""
    hub = open_hub(spark, input_dir, settings)
    return credit.build_credit_profiles(
        hub.live_contacts, hub.bureau_companies, hub.screenings, hub.scratch
    )


def crm_vendor_contacts(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return the CRM contacts that are vendors, with their numbered custom fields decoded."""
    return open_hub(spark, input_dir, settings).vendor_contacts.drop(
        "orgnr", "email", "stop"
    )


def global_vendor(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Join every ERP vendor to all CRM contacts with the same vendor number."""
    hub = open_hub(spark, input_dir, settings)
    return vendors.join_vendor_contacts(hub.erp_vendors, hub.vendor_contacts)


def vendor_desired_state(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return each vendor's desired facilities-system state: active unless a source disables it."""
    hub = open_hub(spark, input_dir, settings, keep=[VENDOR_CLASSES.name])
    return hub.desired_vendors.drop(*vendors.MESSAGE_DETAIL_COLUMNS)


def building_area_totals(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compute the total, rented and vacant area per building."""
    return buildings.compute_area_totals(open_hub(spark, input_dir, settings).areas)


def building_energy_grades(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Return each facility's heating class and its energy grade from the threshold lookup."""
    return open_hub(
        spark, input_dir, settings, keep=[ENERGY_THRESHOLDS.name]
    ).energy_grades


def global_property(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Merge building data from all sources and persist the result for downstream feeds."""
    hub = open_hub(spark, input_dir, settings, keep=["properties"])
    return hub.properties.select(*buildings.PROPERTY_SUMMARY_COLUMNS)


def envelope_documents(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Explode live signing envelopes into one row per document, with its latest signature."""
    return documents.explode_envelope_documents(
        open_hub(spark, input_dir, settings).envelopes
    )


def global_document(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Join CRM documents to their e-signed copies and leases."""
    return open_hub(spark, input_dir, settings).documents.select(
        "document_id",
        "signing_key",
        "envelope_id",
        "name",
        "template",
        "contact_id",
        "owner",
        "signed_at",
        "created_at",
        "updated_at",
        "lease_id",
    )
