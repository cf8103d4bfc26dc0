"""Support tickets, their messages and their categories.

The CRM sends tickets through two channels, one with PascalCase field names and one with camelCase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatehub.functions.fields import (
    array,
    path_case_variants,
    instant,
    integer,
    number,
    shred,
    text,
    unnest,
)
from estatehub.functions.times import null_to_epoch
from estatehub.operators.joins import merge_sources, union_tagged
from estatehub.operators.ranking import first_per_key
from estatehub.sources.webhooks import TOMBSTONE_FIELD, select_fields_with_key

# Messages with this level must never be shown to tenants.
INTERNAL_LEVEL = "Internal"

ATTACHMENT_FIELDS = {
    "attachment_id": integer(*path_case_variants("AttachmentId")),
    "content_type": text(*path_case_variants("ContentType")),
    "name": text(*path_case_variants("Name")),
    "size": number(*path_case_variants("AttSize"), data_type="decimal(38,0)"),
}
EMBEDDED_MESSAGE_FIELDS = {
    "message_id": integer(*path_case_variants("EjMessageId")),
    "level": text(*path_case_variants("Slevel")),
    "html": text(*path_case_variants("HtmlBody")),
    "plain": text(*path_case_variants("Body")),
    "created_at": instant(*path_case_variants("CreatedAt")),
    "person_id": integer(*path_case_variants("CreatedBy.PersonId")),
    "attachments": array(*path_case_variants("Attachments")),
}
TICKET_FIELDS = {
    "title": text(*path_case_variants("Title")),
    "author": text(*path_case_variants("Author")),
    "status": text(*path_case_variants("Status.TicketStatusId")),
    "created_at": instant(*path_case_variants("CreatedAt")),
    "changed_at": instant(*path_case_variants("LastChanged")),
    "closed_at": instant(*path_case_variants("ClosedAt")),
    "contact_id": integer(*path_case_variants("Person.ContactId")),
    "person_id": integer(*path_case_variants("Person.PersonId")),
    "category_id": integer(*path_case_variants("Category.TicketCategoryId")),
    "support_category": text(*path_case_variants("CustomFields.x_kategori")),
    "messages": array(*path_case_variants("TicketMessages")),
    "is_deleted": TOMBSTONE_FIELD,
}
MESSAGE_UPDATE_FIELDS = {
    "ticket_id": integer("ticketId"),
    "level": text("slevel"),
    "html": text("htmlBody"),
    "plain": text("body"),
    "created_at": instant("createdAt"),
    "person_id": integer("personId"),
    "attachments": array("ticketAttachments"),
    "is_deleted": TOMBSTONE_FIELD,
}
CRM_CATEGORY_FIELDS = {"name": text("name"), "parent": integer("parentId")}
PORTAL_CATEGORY_FIELDS = {
    "category_id": integer("SakskategoriId"),
    "system": text("System"),
    "kind": text("Type"),
    "portal_id": integer("Id"),
    "portal_name": text("Navn"),
    "portal_code": text("Kode"),
}


def live_tickets(webhooks: DataFrame) -> DataFrame:
    """Return parsed tickets with their ``messages`` array, excluding deleted tickets."""
    return (
        select_fields_with_key(webhooks, "ticket_id")
        .filter("NOT is_deleted")
        .drop("is_deleted")
    )


def extract_embedded_messages(tickets: DataFrame) -> DataFrame:
    """Explode and deduplicate ticket messages, preferring internal copies to avoid exposing them."""
    exploded = unnest(
        tickets.select("ticket_id", "messages"), "messages", EMBEDDED_MESSAGE_FIELDS
    )
    messages = exploded.filter("message_id IS NOT NULL")
    is_visible = F.expr(f"NOT level <=> '{INTERNAL_LEVEL}'")
    deduplicated = first_per_key(
        messages, ["message_id"], is_visible, "ticket_id", "position"
    )
    return deduplicated.drop("position")


def extract_embedded_message_ids(tickets: DataFrame) -> DataFrame:
    """Return the ``message_id`` of every embedded message, including duplicates."""
    exploded = unnest(tickets.select("messages"), "messages", EMBEDDED_MESSAGE_FIELDS)
    return exploded.select("message_id").dropna()


def parse_message_updates(webhooks: DataFrame) -> DataFrame:
    """Return parsed messages from standalone message webhooks, including tombstones."""
    return select_fields_with_key(webhooks, "message_id")


def get_visible_messages(embedded: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the messages that tenants may see.

    The embedded copy's content takes precedence, but an update can delete the message. A message
    with a null level is treated as internal.
    """
    return (
        merge_sources("message_id", {"embedded": embedded, "pushed": updates})
        .filter(f"level != '{INTERNAL_LEVEL}' AND is_deleted IS NOT TRUE")
        .withColumn("created_at", null_to_epoch("created_at"))
    )


def attachments(messages: DataFrame) -> DataFrame:
    """Explode and deduplicate attachments, keeping the row with the lowest ``message_id``."""
    attachment_arrays = messages.select("message_id", "created_at", "attachments")
    exploded = unnest(attachment_arrays, "attachments", ATTACHMENT_FIELDS).filter(
        "attachment_id IS NOT NULL"
    )
    return first_per_key(exploded, ["attachment_id"], "message_id", "position")


def build_categories(
    property_list: DataFrame, support_list: DataFrame, portal: DataFrame
) -> DataFrame:
    """Union both CRM category lists and left join the matching portal categories."""
    crm_categories = union_tagged(
        "kind",
        {
            "property": shred(property_list, "record", CRM_CATEGORY_FIELDS),
            "support": shred(support_list, "record", CRM_CATEGORY_FIELDS).selectExpr(
                "code", "replace(name, 'option=', '') AS name"
            ),
        },
    ).withColumnRenamed("code", "category_id")
    join_keys = ["kind", "category_id"]
    portal_categories = shred(portal, "record", PORTAL_CATEGORY_FIELDS).filter(
        "system = 'crm'"
    )
    return crm_categories.join(
        first_per_key(portal_categories, join_keys, "code"), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "coalesce(name, portal_name) AS name",
        "coalesce(parent, -1) AS parent",
        "portal_id",
        "portal_code",
        "(name != portal_name) IS TRUE AS renamed",
    )
