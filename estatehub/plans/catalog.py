"""Registry of all feeds that the hub publishes."""

from __future__ import annotations

from collections.abc import Sequence

from estatehub.feeds import (
    billing,
    buildings,
    customers,
    documents,
    leases,
    meters,
    mirrors,
    sales,
    tickets,
    users,
    vendors,
    workflow,
)
from estatehub.plans.feed import Feed

# Feeds that downstream systems need for daily operations. A refresh publishes these by default.
MAIN_FEEDS = (
    customers.MANAGER_CUSTOMERS,
    customers.PORTAL_CUSTOMERS,
    users.PORTAL_USERS,
    sales.SALES,
    vendors.ASSESSMENTS,
    buildings.BUILDINGS,
    leases.LINES,
    billing.ELECTRONIC_INVOICES,
    meters.ENERGY,
    tickets.TICKETS,
    tickets.MESSAGES,
    documents.SIGNED_DOCUMENTS,
    workflow.TASKS,
)
OTHER_FEEDS = (
    customers.ORG_NUMBERS,
    customers.WAREHOUSE_CUSTOMERS,
    customers.LEASING_CUSTOMERS,
    customers.RENT,
    customers.PORTAL_ACTIVITY,
    users.INTERNAL_USERS,
    users.PERSONS,
    users.MEMBERSHIPS,
    users.LEASING_USERS,
    users.INTERESTS,
    users.ROLES,
    sales.PROJECTS,
    sales.LEGAL_OWNERS,
    sales.LEDGER,
    vendors.CREDIT,
    vendors.WAREHOUSE_VENDORS,
    vendors.TURNOVERS,
    vendors.WRITEBACK,
    buildings.BUILDING_MESSAGES,
    buildings.VACANT_AREAS,
    buildings.RENTAL_OBJECTS,
    buildings.AGREEMENTS,
    leases.CONTRACTS,
    leases.NOTICES,
    leases.GUARANTEES,
    billing.REMINDERS,
    meters.WASTE,
    meters.WATER,
    tickets.CATEGORIES,
    tickets.ATTACHMENTS,
    tickets.SUPPORT_LINKS,
    documents.ENVELOPES,
    documents.ENVELOPE_ROLES,
    documents.DOCUMENT_LINKS,
    workflow.PROCESSES,
    *(mirror.feed for mirror in mirrors.MIRRORS),
)
FEEDS = {feed.name: feed for feed in (*MAIN_FEEDS, *OTHER_FEEDS)}


def select(names: Sequence[str] | None) -> list[Feed]:
    """Return the named feeds, or all feeds if `names` is None."""
    unknown = sorted(set(names or ()) - set(FEEDS))
    if unknown:
        raise ValueError(f"no such feed: {', '.join(unknown)}")
    return [FEEDS[name] for name in dict.fromkeys(FEEDS if names is None else names)]
