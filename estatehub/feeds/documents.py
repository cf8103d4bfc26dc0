"""Signing envelope, signed document and document link feeds for the manager database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions.fields import text
from estatehub.functions.keys import DIGITS_PATTERN, integer_key
from estatehub.functions.times import null_to_epoch
from estatehub.marts.documents import envelope_people
from estatehub.operators.joins import lookup
from estatehub.plans.feed import Feed
from estatehub.plans.following import row_dependency, topic
from estatehub.plans.staged import open_hub
from estatehub.settings import Settings
from estatehub.sinks.destinations import Table

# Prefix of the CRM template names for signed documents.
SIGNED_TEMPLATE = "Signert"

DOCUMENT_LINK_FIELDS = {
    "kundenummer": text("kundeNummer"),
    "link": text("kontraktLenke"),
}

_IS_SIGNED = f"startswith(template, '{SIGNED_TEMPLATE}')"
_LINK_ID = "entity_key || ':crm-document' AS id"


def build_envelope_states(envelopes: DataFrame) -> DataFrame:
    """Return the current status of each non-deleted envelope."""
    created_at = null_to_epoch("created_at").alias("created_at")
    return envelopes.select(
        "envelope_id", "name", "sender_email", "completed", "expired", created_at
    )


def build_envelope_roles(envelopes: DataFrame) -> DataFrame:
    """Return envelope owners and recipients, mapped to the destination's role names."""
    return envelope_people(envelopes).selectExpr(
        "envelope_id",
        "IF(is_owner, 'eier', 'mottaker') AS role",
        "email",
        "person_key",
        "given_name",
        "family_name",
    )


def build_signed_documents(documents: DataFrame, users: DataFrame) -> DataFrame:
    """Return signed documents, falling back to the envelope owner if the author is missing.

    Only property projects are linked by id; other documents get just the sale's project name.
    """
    users_by_email = users.groupBy(F.col("user_key").alias("owner"))
    owners = users_by_email.agg(F.min("person_id").alias("owner_id"))
    is_property_project = "contains(project_type, 'Property')"
    return lookup(documents.filter(_IS_SIGNED), owners, "owner").selectExpr(
        "document_id || ':crm-document' AS id",
        "IF(header != '', header, name) AS file_name",
        "envelope_id",
        "lease_id",
        "contact_id",
        "coalesce(signed_at, created_at) AS signed_at",
        f"IF({is_property_project}, project_name, sale_project_name) AS project",
        f"IF({is_property_project}, project_id, NULL) AS project_id",
        "coalesce(author_id, owner_id, 0) AS created_by",
    )


def build_signed_pdfs(documents: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return signed PDF files, enriched with customer details where the contact is known."""
    pdfs = documents.filter(f"{_IS_SIGNED} AND endswith(lower(name), '.pdf')")
    customers = contacts.select("contact_id", "kundenummer", "name_department")
    return lookup(pdfs, customers, "contact_id").selectExpr(
        "document_id",
        "name AS file_name",
        "created_at",
        "lease_id",
        "contact_id",
        "kundenummer",
        "name_department AS customer_name",
    )


def document_links(webhooks: DataFrame) -> DataFrame:
    """Return links whose key is a positive CRM document id rather than a placeholder."""
    with_document_id = webhooks.withColumn(
        "document_id", integer_key("entity_key", DIGITS_PATTERN)
    )
    return with_document_id.filter("document_id > 0").selectExpr(
        _LINK_ID, "document_id", *DOCUMENT_LINK_FIELDS
    )


_ROLE_KEY = ["envelope_id", "role", "email"]
ENVELOPE_TABLE = Table("manager", "envelopes", ["envelope_id"])
_ENVELOPE_DEPENDENCIES = [row_dependency("entities/envelopes", "envelope_id")]
ENVELOPES = Feed(
    "envelope_feed",
    ["envelope_id"],
    lambda hub: build_envelope_states(hub.envelopes),
    [ENVELOPE_TABLE],
    follows=_ENVELOPE_DEPENDENCIES,
)
ENVELOPE_ROLES = Feed(
    "envelope_people_feed",
    _ROLE_KEY,
    lambda hub: build_envelope_roles(hub.envelopes),
    [Table("manager", "envelope_people", _ROLE_KEY)],
    follows=_ENVELOPE_DEPENDENCIES,
)
SIGNED_DOCUMENTS = Feed(
    "signed_document_feed",
    ["id"],
    lambda hub: build_signed_documents(hub.documents, hub.users),
    [Table("manager", "documents", ["id"])],
)
DOCUMENT_LINKS = Feed(
    "document_link_feed",
    ["id"],
    lambda hub: document_links(hub.webhooks("document_link", DOCUMENT_LINK_FIELDS)),
    [Table("manager", "document_links", ["id"])],
    follows=[topic("document_link", _LINK_ID)],
)


def envelope_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish the status of every signing envelope and propagate deletes."""
    return ENVELOPES.publish(open_hub(spark, input_dir, settings))


def envelope_people_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish the owners and recipients of each signing envelope."""
    return ENVELOPE_ROLES.publish(open_hub(spark, input_dir, settings))


def signed_document_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish signed documents with signing date, project and author."""
    return SIGNED_DOCUMENTS.publish(open_hub(spark, input_dir, settings))


def signed_pdf_catalog(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """List signed PDF files with their customer, for analysis."""
    hub = open_hub(spark, input_dir, settings)
    return build_signed_pdfs(hub.documents, hub.contacts)


def document_link_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish direct links to lease documents."""
    return DOCUMENT_LINKS.publish(open_hub(spark, input_dir, settings))
