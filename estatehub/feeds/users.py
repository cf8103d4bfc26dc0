"""Person and login feeds for the manager tools, tenant portal, warehouse and leasing system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions.fields import instant, shred, text
from estatehub.functions.keys import first_non_empty
from estatehub.functions.text import basic_plane, is_email
from estatehub.marts.users import (
    CONCAT_NAMES_SQL,
    PORTAL_INTEREST,
    has_interest,
    build_internal_users,
)
from estatehub.operators.joins import lookup, union_tagged
from estatehub.operators.ranking import first_per_key
from estatehub.plans.feed import Feed
from estatehub.plans.following import (
    group_dependency,
    lookup_dependency,
    row_dependency,
)
from estatehub.plans.staged import open_hub
from estatehub.settings import Settings
from estatehub.sinks.destinations import Table, Topic, union_branch_view, columns

# The earliest timestamp that the project app's database accepts.
MIN_TIMESTAMP = "1753-01-01 00:00:00"

USER_ROLE_FIELDS = {
    "user_key": text("BrukerId"),
    "role": text("Rolle"),
    "created": instant("Created"),
    "last_updated": instant("LastUpdated"),
}


def build_portal_logins(users: DataFrame) -> DataFrame:
    """Deduplicate users to one login per email, preferring active users.

    A login is marked as deleted only if every user with that email is retired or deleted.
    """
    users_with_email = users.filter(is_email("user_key")).withColumn(
        "inactive", F.expr("retired OR is_deleted")
    )
    has_polled_interest = f"contains(interest_names, '{PORTAL_INTEREST}') IS TRUE"
    return first_per_key(
        users_with_email, ["user_key"], "inactive", "person_id"
    ).select(
        "user_key",
        "person_id",
        "registered",
        basic_plane("first_name").alias("first_name"),
        basic_plane("last_name").alias("last_name"),
        F.expr("inactive AS is_deleted"),
        F.expr(
            f"{has_polled_interest} OR {has_interest(PORTAL_INTEREST)} AS has_portal_interest"
        ),
    )


def build_contact_persons(users: DataFrame, primary_numbers: DataFrame) -> DataFrame:
    """Return users that have a company and an email, with their customer number.

    The name falls back from the full name to the concatenated name parts, then to the email.
    """
    company_users = users.filter("contact_id IS NOT NULL").filter(is_email("user_key"))
    return lookup(company_users, primary_numbers, "contact_id").select(
        F.expr("person_id || '-' || user_key AS id"),
        "person_id",
        "contact_id",
        F.expr("user_key AS email"),
        first_non_empty("full_name", F.expr(CONCAT_NAMES_SQL), "user_key").alias(
            "name"
        ),
        "kundenummer",
    )


def memberships(users: DataFrame) -> DataFrame:
    """Map logins to companies for the portal and the warehouse.

    The portal gets one row per company and login, including retired users. The warehouse gets one
    row per active user, with the company from the webhook payload.
    """
    valid_users = users.filter("NOT is_deleted").filter(is_email("user_key"))
    portal_memberships = (
        valid_users.filter("contact_id IS NOT NULL")
        .groupBy("contact_id", "user_key")
        .agg(F.min("person_id").alias("person_id"))
    )
    warehouse_memberships = valid_users.filter(
        "NOT retired AND pushed_contact_id IS NOT NULL"
    ).selectExpr("person_id", "pushed_contact_id AS contact_id", "user_key")
    return union_tagged(
        "feed", {"warehouse": warehouse_memberships, "portal": portal_memberships}
    )


def deduplicate_interests(interests: DataFrame, pushed_users: DataFrame) -> DataFrame:
    """Return one row per email and interest, keeping the lowest person id if an email is shared."""
    emails = pushed_users.filter("email IS NOT NULL").select("person_id", "email")
    matched = lookup(
        interests.filter("interest_id IS NOT NULL"), emails, "person_id", "inner"
    )
    return first_per_key(
        matched, ["email", "interest_id"], "person_id", "record_id"
    ).select("email", "interest_id", "person_id", "name")


def user_roles(raw_roles: DataFrame) -> DataFrame:
    """Parse user roles and format their audit timestamps as strings.

    For values before `MIN_TIMESTAMP`, ``created`` is clamped and ``last_updated`` is set to null.
    """
    min_timestamp = F.lit(MIN_TIMESTAMP).cast("timestamp")
    timestamp_format = "yyyy-MM-dd HH:mm:ss"
    last_updated = F.when(F.col("last_updated") >= min_timestamp, F.col("last_updated"))
    return shred(raw_roles, "record", USER_ROLE_FIELDS).select(
        F.col("record_id").alias("role_id"),
        "user_key",
        "role",
        F.date_format(F.greatest("created", min_timestamp), timestamp_format).alias(
            "created"
        ),
        F.date_format(last_updated, timestamp_format).alias("last_updated"),
    )


MANAGER_USERS = Table(
    "manager",
    "users",
    ["id"],
    columns("email AS id", "name", "person_id", "first_name", "last_name"),
)
APP_USERS = Table(
    "projects",
    "users",
    ["id"],
    columns("email AS id", f"IF(is_employee, name, {CONCAT_NAMES_SQL}) name"),
)
INTERNAL_USERS = Feed(
    "internal_user_feed",
    ["email"],
    lambda hub: build_internal_users(
        hub.pushed_users, hub.live_contacts, hub.polled("employee")
    ),
    [MANAGER_USERS, APP_USERS],
    extras=("first_name", "last_name"),
)
PORTAL_USERS = Feed(
    "portal_user_feed",
    ["user_key"],
    lambda hub: build_portal_logins(hub.users),
    [Table("portal", "users", ["user_key"])],
    follows=[group_dependency("entities/users", "user_key")],
)
PERSONS = Feed(
    "person_feed",
    ["id"],
    lambda hub: build_contact_persons(hub.users, hub.primary_numbers),
    [Table("manager", "persons", ["id"])],
)
MEMBERSHIPS = Feed(
    "user_customer_feeds",
    ["feed", "person_id"],
    lambda hub: memberships(hub.users),
    [
        Table(
            "portal",
            "memberships",
            ["contact_id", "user_key"],
            union_branch_view("feed", "portal"),
        ),
        Table(
            "warehouse",
            "memberships",
            ["person_id"],
            union_branch_view("feed", "warehouse"),
        ),
    ],
)
LEASING_USERS = Feed(
    "user_message_feed",
    ["person_id"],
    lambda hub: hub.leasing_users.drop("name", "updated"),
    [Topic("leasing", "users", ["person_id"])],
    follows=[
        row_dependency("entities/pushed_users", "person_id"),
        lookup_dependency(
            "entities/contacts",
            "pushed_users",
            "contact_id",
            ["kundenummer"],
            "person_id",
        ),
    ],
)
INTERESTS = Feed(
    "person_interest_feed",
    ["email", "interest_id"],
    lambda hub: deduplicate_interests(hub.interests, hub.pushed_users),
    [Table("portal", "interests", ["email", "interest_id"])],
)
ROLES = Feed(
    "user_role_feed",
    ["role_id"],
    lambda hub: user_roles(hub.polled("user_role")),
    [Table("projects", "user_roles", ["role_id"])],
)


def internal_user_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish employees and dashboard users to the manager database and the project app."""
    return INTERNAL_USERS.publish(open_hub(spark, input_dir, settings))


def portal_user_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish CRM persons as portal logins, deduplicated by email."""
    return PORTAL_USERS.publish(open_hub(spark, input_dir, settings))


def person_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish contact persons with their company's customer number."""
    return PERSONS.publish(open_hub(spark, input_dir, settings))


def user_customer_feeds(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish the mapping of logins to companies to the portal and the warehouse."""
    return MEMBERSHIPS.publish(open_hub(spark, input_dir, settings))


def user_message_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish CRM users with their customer number and access flags to the leasing system."""
    return LEASING_USERS.publish(open_hub(spark, input_dir, settings))


def person_interest_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish the interests of users who have an email."""
    return INTERESTS.publish(open_hub(spark, input_dir, settings))


def user_role_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish user roles to the project app."""
    return ROLES.publish(open_hub(spark, input_dir, settings))
