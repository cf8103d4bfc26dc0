"""People: CRM users, their interests, and the ERP's employees."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatehub.functions.fields import (
    elements,
    flag,
    instant,
    integer,
    otherwise,
    shred,
    text,
)
from estatehub.functions.keys import DIGITS_PATTERN, integer_key
from estatehub.functions.text import is_email
from estatehub.functions.times import null_to_epoch
from estatehub.operators.joins import lookup, merge_sources
from estatehub.operators.ranking import first_per_key
from estatehub.sources.webhooks import TOMBSTONE_FIELD, select_fields_with_key

# CRM interests that grant access to the managers' dashboard, the tenant portal and lease signing.
DASHBOARD_INTEREST = "Forvalterdashboard"
PORTAL_INTEREST = "kundeportal"
CONTRACT_INTEREST = "kontraktsansvarlig"

PUSHED_USER_FIELDS = {
    "contact_id": integer("contactId"),
    "email": text("email"),
    "first_name": text("firstName"),
    "last_name": text("lastName"),
    "full_name": text("fullName"),
    "phone": text("mobilePhone"),
    "interests": elements("personInterestIds", each=text()),
    "registered": instant("registered"),
    "updated": instant("updated"),
    "retired": otherwise(flag("retired"), "false"),
    "deleted_in_crm": otherwise(flag("deleted"), "false"),
    "is_deleted": TOMBSTONE_FIELD,
}
POLLED_USER_FIELDS = {
    "person": text("personid"),
    "contact_id": integer("contactid"),
    "email": text("email"),
    "first_name": text("firstname"),
    "last_name": text("lastname"),
    "registered": instant("registered"),
}
INTEREST_FIELDS = {
    "person_id": integer("personid"),
    "interest_id": integer("persintid"),
    "name": text("name"),
}

FULL_NAME_SQL = "coalesce(full_name, first_name || ' ' || last_name)"
CONCAT_NAMES_SQL = "trim(concat_ws(' ', first_name, last_name))"

_SHARED_COLUMNS = (
    "nullif(contact_id, 0) AS contact_id",
    "email",
    "first_name",
    "last_name",
    "registered",
)
_PUSHED_COLUMNS = (*_SHARED_COLUMNS, "full_name", "retired", "is_deleted", "interests")


def has_interest(keyword: str) -> str:
    """Return a SQL predicate for whether any pushed interest, lowercased, contains `keyword`."""
    return f"exists(interests, name -> contains(lower(name), '{keyword}')) IS TRUE"


def pushed_users(webhooks: DataFrame) -> DataFrame:
    """Return parsed user webhooks, keeping tombstones so that destinations can lock the login."""
    return select_fields_with_key(webhooks, "person_id")


def interests(polled: DataFrame) -> DataFrame:
    """Parse polled interest records."""
    return shred(polled, "record", INTEREST_FIELDS)


def merge_users(
    pushed: DataFrame,
    polled: DataFrame,
    filter_polled: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Merge both sources into one row per person, preferring the webhook value for each field.

    The CRM pushes id 0 for a person who has no id yet. Such a webhook neither creates a row nor
    overrides a field, but its company is still exposed as ``pushed_contact_id``. `filter_polled`
    can filter polled users by ``person_id``, which is only available after parsing their records.
    """
    from_webhook = pushed.selectExpr(
        "person_id",
        f"IF(person_id > 0, struct({', '.join(_PUSHED_COLUMNS)}), NULL) AS stated",
        "contact_id AS pushed_contact_id",
    ).select("person_id", "stated.*", "pushed_contact_id")
    parsed = shred(polled, "record", POLLED_USER_FIELDS).withColumn(
        "person_id", integer_key("person", DIGITS_PATTERN)
    )
    deduplicated = first_per_key(
        filter_polled(parsed).filter("person_id IS NOT NULL"),
        ["person_id"],
        "record_id",
    )
    from_poll = deduplicated.selectExpr(
        "person_id", *_SHARED_COLUMNS, "false AS retired", "false AS is_deleted"
    )
    sources = {
        "webhook": from_webhook,
        "poller": from_poll.withColumn("is_polled", F.lit(True)),
    }
    merged = (
        merge_sources("person_id", sources)
        .filter("person_id > 0 OR is_polled")
        .withColumn("source", F.expr("IF(person_id > 0, source, 'poller')"))
        .drop("is_polled")
    )
    return merged.withColumns(
        {"user_key": F.lower("email"), "registered": null_to_epoch("registered")}
    )


def with_interest_names(users: DataFrame, polled_interests: DataFrame) -> DataFrame:
    """Add each person's polled interests as a sorted, lowercase, semicolon-separated string."""
    normalized_name_sql = """lower(replace(replace(name, '";', ''), 'NO:"', ''))"""
    # Count duplicates before the shuffle, so each person's group holds only distinct names.
    name_counts = (
        polled_interests.filter("name IS NOT NULL")
        .groupBy("person_id", F.expr(f"{normalized_name_sql} AS name"))
        .agg(F.expr("int(count(*)) AS times"))
    )
    sorted_counts_sql = "sort_array(collect_list(struct(name, times)))"
    expanded_names_sql = f"flatten(transform({sorted_counts_sql}, each -> array_repeat(each.name, each.times)))"
    interest_names = name_counts.groupBy("person_id").agg(
        F.expr(f"array_join({expanded_names_sql}, ';') AS interest_names")
    )
    return users.join(interest_names, "person_id", "left")


def build_internal_users(
    pushed: DataFrame, live_contacts: DataFrame, employees: DataFrame
) -> DataFrame:
    """Build the logins for the managers' tools, keyed by lowercase email.

    Includes ERP employees, each joined to its top-ranked CRM user, and other CRM users whose
    company has the dashboard interest selected. Users sharing an email are ranked non-retired
    first, then by whether their company appears to be set up for the dashboard, then newest first.
    """
    is_dashboard_sql = f"contains(each.name, '{DASHBOARD_INTEREST}')"
    dashboard_contacts = live_contacts.filter(
        f"exists(interests, each -> {is_dashboard_sql})"
    )
    access_flags = dashboard_contacts.selectExpr(
        "contact_id",
        "exists(interests, each -> each.selected) AS looks_set_up",
        f"exists(interests, each -> each.selected AND {is_dashboard_sql}) AS has_dashboard",
    )
    users_with_email = pushed.withColumn("email", F.lower("email")).filter(
        is_email("email", True)
    )
    preferred_users = first_per_key(
        lookup(users_with_email, access_flags, "contact_id"),
        ["email"],
        "retired",
        F.expr("looks_set_up IS NOT TRUE"),
        F.desc("person_id"),
    )
    staff = shred(
        employees, "record", {"email": text("epost"), "erp_name": text("fult_navn")}
    )
    staff = staff.withColumn("email", F.lower("email")).filter(is_email("email", True))
    return (
        first_per_key(staff, ["email"], "record_id")
        .join(preferred_users, "email", "full")
        .withColumn("is_employee", F.expr("record_id IS NOT NULL"))
        .filter("(is_employee OR has_dashboard) AND deleted_in_crm IS NOT TRUE")
        .selectExpr(
            "email",
            "is_employee",
            "coalesce(person_id, 0) AS person_id",
            f"IF(is_employee, erp_name, {FULL_NAME_SQL}) AS name",
            "first_name",
            "last_name",
        )
    )


def leasing_users(pushed: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return users for the leasing system: those with a company, and those to be removed."""
    eligible_users = pushed.filter(is_email("email")).filter(
        "contact_id IS NOT NULL OR retired OR is_deleted"
    )
    return lookup(
        eligible_users, contacts.select("contact_id", "kundenummer"), "contact_id"
    ).selectExpr(
        "person_id",
        "contact_id",
        "kundenummer",
        "lower(email) AS email",
        "coalesce(phone, '') AS phone",
        "retired OR is_deleted AS deleted",
        f"{has_interest(PORTAL_INTEREST)} AS has_portal_interest",
        f"{has_interest(CONTRACT_INTEREST)} AS is_contract_responsible",
        f"{CONCAT_NAMES_SQL} AS name",
        "updated",
    )
