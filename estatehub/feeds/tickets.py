"""Tenant portal feeds for tickets and their messages, attachments and categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions.text import basic_plane
from estatehub.marts.tickets import attachments
from estatehub.operators.joins import lookup
from estatehub.plans.feed import Feed
from estatehub.plans.following import (
    ALL_COLUMNS,
    Follows,
    lookup_dependency,
    row_dependency,
)
from estatehub.plans.staged import open_hub
from estatehub.settings import Settings
from estatehub.sinks.destinations import Table, columns

_EXTERNAL_ID = "ticket_id || ':crm-ticket' AS external_id"


def build_portal_tickets(
    tickets: DataFrame,
    contacts: DataFrame,
    pushed_users: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Enrich tickets with customer, author and portal category, keeping unmatched tickets."""
    property_categories = categories.filter("kind = 'property'").select(
        "category_id", "portal_id"
    )
    enriched = lookup(
        tickets, contacts.select("contact_id", "kundenummer"), "contact_id"
    )
    enriched = lookup(enriched, pushed_users.select("person_id", "email"), "person_id")
    return lookup(enriched, property_categories, "category_id").selectExpr(
        _EXTERNAL_ID,
        "title",
        "status",
        "created_at",
        "closed_at",
        "contact_id",
        "kundenummer",
        "coalesce(lower(email), author) AS created_by",
        "coalesce(portal_id, 0) AS category_id",
    )


def build_portal_messages(
    visible_messages: DataFrame, pushed_users: DataFrame
) -> DataFrame:
    """Return visible messages with their author, preferring the HTML body over plain text."""
    return lookup(
        visible_messages, pushed_users.select("person_id", "email"), "person_id"
    ).selectExpr(
        "message_id",
        "ticket_id",
        "IF(html != '', html, plain) AS message",
        "created_at",
        "coalesce(email, string(person_id)) AS created_by",
    )


def build_portal_attachments(visible_messages: DataFrame) -> DataFrame:
    """Return the attachments of visible messages, with file names sanitised for the portal."""
    return attachments(visible_messages).select(
        "attachment_id",
        "message_id",
        "content_type",
        basic_plane("name").alias("file_name"),
        F.expr("try_cast(size AS BIGINT) AS file_size"),
        "created_at",
    )


def build_support_links(tickets: DataFrame, categories: DataFrame) -> DataFrame:
    """Join tickets to the portal's existing support categories on category name."""
    support_categories = categories.filter(
        "kind = 'support' AND portal_id IS NOT NULL"
    ).selectExpr("name AS support_category", "portal_id")
    return tickets.join(support_categories.distinct(), "support_category").select(
        "ticket_id", "portal_id", "created_at"
    )


_CATEGORY_KEY = ["kind", "category_id"]
CATEGORIES = Feed(
    "ticket_categories",
    _CATEGORY_KEY,
    lambda hub: hub.ticket_categories,
    [
        Table(
            "portal", "ticket_categories", _CATEGORY_KEY, columns("* EXCEPT (renamed)")
        )
    ],
)
TICKETS = Feed(
    "ticket_feed",
    ["external_id"],
    lambda hub: build_portal_tickets(
        hub.tickets, hub.contacts, hub.pushed_users, hub.ticket_categories
    ),
    [Table("portal", "tickets", ["external_id"])],
    follows=[
        row_dependency("entities/tickets", _EXTERNAL_ID),
        lookup_dependency(
            "entities/contacts", "tickets", "contact_id", ["kundenummer"], _EXTERNAL_ID
        ),
        lookup_dependency(
            "entities/pushed_users", "tickets", "person_id", ["email"], _EXTERNAL_ID
        ),
    ],
)
MESSAGES = Feed(
    "ticket_message_feed",
    ["message_id"],
    lambda hub: build_portal_messages(hub.ticket_messages, hub.pushed_users),
    [Table("portal", "ticket_messages", ["message_id"])],
    follows=[
        row_dependency("entities/ticket_messages", "message_id"),
        lookup_dependency(
            "entities/pushed_users",
            "ticket_messages",
            "person_id",
            ["email"],
            "message_id",
        ),
    ],
)
ATTACHMENTS = Feed(
    "ticket_attachment_feed",
    ["attachment_id"],
    lambda hub: build_portal_attachments(hub.ticket_messages),
    [Table("portal", "ticket_attachments", ["attachment_id"])],
    follows=[
        Follows(
            "entities/ticket_messages",
            lambda _hub, message_versions: attachments(message_versions).select(
                "attachment_id"
            ),
            ALL_COLUMNS,
        )
    ],
)
SUPPORT_LINKS = Feed(
    "ticket_support_links",
    ["ticket_id", "portal_id"],
    lambda hub: build_support_links(hub.tickets, hub.ticket_categories),
    [Table("portal", "ticket_support_links", ["ticket_id", "portal_id"])],
    follows=[row_dependency("entities/tickets", "ticket_id")],
)


def ticket_categories(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Sync the CRM's two category lists to the portal, flagging renamed categories in the result."""
    return CATEGORIES.publish(open_hub(spark, input_dir, settings))


def ticket_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish tickets to the portal and propagate deletes."""
    return TICKETS.publish(open_hub(spark, input_dir, settings))


def ticket_message_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish ticket messages and remove those that become internal or are deleted."""
    return MESSAGES.publish(open_hub(spark, input_dir, settings))


def ticket_attachment_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish the attachments of visible ticket messages."""
    return ATTACHMENTS.publish(open_hub(spark, input_dir, settings))


def ticket_support_links(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish the mapping of tickets to support categories."""
    return SUPPORT_LINKS.publish(open_hub(spark, input_dir, settings))
