"""Signing envelopes, and CRM documents matched with their signed copies and leases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatehub.functions.fields import (
    array,
    elements,
    flag,
    instant,
    integer,
    otherwise,
    text,
    unnest,
)
from estatehub.operators.joins import lookup
from estatehub.operators.ranking import first_per_key
from estatehub.sources.webhooks import TOMBSTONE_FIELD, select_fields_with_key

PARTY_FIELDS = {
    "email": text("email"),
    "uid": text("uid"),
    "given_name": text("givenName"),
    "family_name": text("familyName"),
}
ENVELOPE_DOCUMENT_FIELDS = {
    "uid": text("uid"),
    "name": text("name"),
    "signatures": elements("signatures", each=instant("date")),
}
ENVELOPE_FIELDS = {
    "name": text("greeting"),
    "sender_email": text("sender.email"),
    "owner": text("owner", "owners[0].email"),
    "completed": flag("completed"),
    "expired": flag("expired"),
    "created_at": instant("created"),
    "modified_at": instant("modified"),
    "owners": otherwise(array("owners"), "array()"),
    "recipients": otherwise(array("recipients"), "array()"),
    "documents": array("documents"),
    "is_deleted": TOMBSTONE_FIELD,
}
CRM_DOCUMENT_FIELDS = {
    "name": text("name"),
    "header": text("header"),
    "template": text("documentTemplate.name"),
    "contact_id": integer("contact.contactId"),
    "author_id": integer("associate.personId"),
    "project_id": integer("project.projectId"),
    "project_name": text("project.name"),
    "project_type": text("project.type"),
    "sale_project_name": text("sale.projectName"),
    "created_at": instant("createdDate"),
    "updated_at": instant("updatedDate"),
    "envelope_id": text("customFields.EnvelopeId", "customFields.esign:EnvelopeId"),
    "envelope_document": text(
        "customFields.DocumentId", "customFields.esign:DocumentId"
    ),
    "is_deleted": TOMBSTONE_FIELD,
}
LEASE_FIELDS = {
    "envelope_path": text("signedDocument.envelopeUid"),
    "document_path": text("signedDocument.documentUid"),
}


def _get_active_records(webhooks: DataFrame, key: str) -> DataFrame:
    return (
        select_fields_with_key(webhooks, key)
        .filter("NOT is_deleted")
        .drop("is_deleted")
    )


def get_active_envelopes(webhooks: DataFrame) -> DataFrame:
    """Return parsed signing envelopes, excluding deleted ones."""
    return _get_active_records(webhooks, "envelope_id")


def get_active_crm_documents(webhooks: DataFrame) -> DataFrame:
    """Return parsed CRM documents, excluding deleted ones."""
    return _get_active_records(webhooks, "document_id")


def explode_envelope_documents(envelopes: DataFrame) -> DataFrame:
    """Explode envelopes into one row per document, with its latest signature timestamp.

    ``signing_key`` concatenates the envelope id and document id, extracted from the resource path.
    It is the only join key shared by the e-signing service, the CRM and the leasing system.
    """
    return (
        unnest(envelopes.drop("name"), "documents", ENVELOPE_DOCUMENT_FIELDS)
        .filter("uid != ''")
        .selectExpr(
            "envelope_id",
            "position",
            "uid",
            "replace(replace(uid, '/documents/', ''), '/envelopes/', '') AS signing_key",
            "name",
            "array_max(signatures) AS signed_at",
            "lower(owner) AS owner",
            "created_at",
            "modified_at",
        )
    )


def envelope_people(envelopes: DataFrame) -> DataFrame:
    """Return each envelope's parties, deduplicated by lowercase email and ``is_owner``.

    The e-signing service gives owners no id, so their key is a hash of the email and envelope id.
    """
    party_arrays = envelopes.selectExpr(
        "envelope_id",
        "size(owners) AS owner_count",
        "concat(owners, recipients) AS people",
    )
    parties = (
        unnest(party_arrays, "people", PARTY_FIELDS)
        .filter("email != ''")
        .selectExpr(
            "* EXCEPT (email, uid)",
            "position < owner_count AS is_owner",
            "lower(email) AS email",
            "IF(position < owner_count, NULL, uid) AS uid",
        )
    )
    owner_key_sql = "md5(email || '_' || envelope_id || '_o')"
    return first_per_key(
        parties, ["envelope_id", "is_owner", "email"], "uid", "position"
    ).selectExpr(
        "*",
        f"IF(is_owner, {owner_key_sql}, substring_index(uid, '/', -1)) AS person_key",
    )


def get_lease_per_signing_key(webhooks: DataFrame) -> DataFrame:
    """Return the highest ``lease_id`` among the leases that reference each signed document."""
    signing_key_sql = """
        replace(envelope_path, '/envelopes/', '')
        || replace(document_path, '/api' || envelope_path || '/documents/', '') AS signing_key
    """
    signed_leases = webhooks.filter("document_path != ''")
    return signed_leases.groupBy(F.expr(signing_key_sql)).agg(
        F.max("entity_key").alias("lease_id")
    )


def merge_documents(
    crm_documents: DataFrame, envelope_documents: DataFrame, leases: DataFrame
) -> DataFrame:
    """Left join each CRM document to its e-signed copy and its lease on ``signing_key``."""
    signed_copies = first_per_key(
        envelope_documents, ["signing_key"], "envelope_id", "position"
    ).selectExpr(
        "signing_key",
        "owner",
        "signed_at",
        "struct(envelope_id, name, created_at, modified_at) AS copy",
    )
    keyed = crm_documents.selectExpr(
        "*", "nullif(concat_ws('', envelope_id, envelope_document), '') AS signing_key"
    )
    joined = lookup(
        keyed, signed_copies.join(leases, "signing_key", "full"), "signing_key"
    )
    return joined.selectExpr(
        "* EXCEPT (copy, envelope_id, name, created_at, updated_at)",
        "coalesce(copy.envelope_id, envelope_id) AS envelope_id",
        "coalesce(name, copy.name) AS name",
        "greatest(created_at, copy.created_at) AS created_at",
        "greatest(updated_at, copy.modified_at) AS updated_at",
    )
