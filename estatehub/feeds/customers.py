"""Customer feeds for the manager database, tenant portal, warehouse, leasing system and CRM."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatehub.functions.documents import build_message_body
from estatehub.functions.fields import instant, shred, text
from estatehub.functions.numbers import deterministic_sum
from estatehub.functions.text import basic_plane, cut, empty_to_null, is_blank
from estatehub.functions.times import is_active, month
from estatehub.marts.customers import (
    EXPIRED_LABEL,
    PUSHED_CONTACT_FIELDS,
    build_crm_customers,
    merge_contacts,
    filter_active_customers,
    pushed_contacts,
    prepare_pushed_contacts,
    with_preferred_values,
)
from estatehub.operators.joins import lookup, with_key_in
from estatehub.operators.ranking import first_per_key_with_count, first_per_key
from estatehub.plans.feed import Feed
from estatehub.plans.following import (
    ALL_COLUMNS,
    Follows,
    group_dependency,
    row_dependency,
)
from estatehub.plans.hub import Hub
from estatehub.plans.staged import open_hub
from estatehub.settings import Settings
from estatehub.sinks.destinations import (
    Table,
    Topic,
    collision_report_table,
    drop_columns_view,
)
from estatehub.sources import webhooks
from estatehub.storage.store import Store
from estatehub.storage.tables import CHANGE_COLUMN

# Column length limits in the destination tables.
MAX_EMAIL_LENGTH = 150
MAX_PHONE_LENGTH = 20

# ERP cost group for lease lines that are rent, as opposed to shared costs and taxes.
RENT_COST_GROUP = 1

LEASING_VALUE_COLUMNS = ("kundenummer", "name_department", "orgnr", "phone")

# Destinations prefer the CRM's contact details, although the merged entity prefers the ERP's.
_STREET = "coalesce(erp_street, erp_address) AS street"
_CITY = "coalesce(crm_city, city) AS city"
_EMAIL = "coalesce(crm_email, email)"
_CATEGORIES = "concat_ws('|', category, polled_category)"


def resolve_customer_numbers(
    contacts: DataFrame, erp_customers: DataFrame
) -> DataFrame:
    """Return one row per customer number: its latest contact, falling back to the ERP customer.

    Contacts are deduplicated before the join, so a number shared by many contacts is shuffled once.
    """
    with_number = contacts.filter("kundenummer IS NOT NULL")
    latest_contacts = first_per_key(with_number, ["kundenummer"], F.desc("contact_id"))
    joined = latest_contacts.join(
        erp_customers.filter("kundenummer != ''"), "kundenummer", "full"
    )
    return with_preferred_values(joined).selectExpr(
        "coalesce(string(contact_id), kundenummer) AS id",
        "kundenummer",
        "contact_id",
        "navn",
        _STREET,
        "erp_postcode AS postnummer",
        _CITY,
        f"substring({_EMAIL}, 1, {MAX_EMAIL_LENGTH}) AS email",
        "coalesce(erp_region, country) AS land",
    )


def one_per_id(holders: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the contact if its id collides with an ERP-only number."""
    return first_per_key(holders, ["id"], "contact_id")


def build_manager_customers(contacts: DataFrame, erp_customers: DataFrame) -> DataFrame:
    """Return one row per customer, expired or not, keyed by contact id or else customer number."""
    return one_per_id(resolve_customer_numbers(contacts, erp_customers))


def build_portal_customers(customers: DataFrame) -> DataFrame:
    """Return the latest named, unexpired row per customer number, in the portal's schema."""
    eligible = customers.filter(~is_blank("navn")).filter(
        f"kundenummer IS NOT NULL AND NOT contains({_CATEGORIES}, '{EXPIRED_LABEL}')"
    )
    sanitized = eligible.select(
        "kundenummer",
        "contact_id",
        basic_plane("navn").alias("navn"),
        empty_to_null(basic_plane("erp_address")).alias("adresse"),
        empty_to_null("erp_region").alias("land"),
        empty_to_null(cut(F.expr(_EMAIL), MAX_EMAIL_LENGTH)).alias("epost"),
        empty_to_null(cut(basic_plane("phone"), MAX_PHONE_LENGTH)).alias("telefon"),
    )
    return first_per_key_with_count(sanitized, ["kundenummer"], F.expr("-contact_id"))


def get_latest_per_org_number(customers: DataFrame) -> DataFrame:
    """Return the latest complete, unexpired contact per raw CRM organisation number."""
    eligible = customers.filter(
        "orgnr != '' AND kundenummer != '' AND navn != ''"
        f" AND NOT contains(lower({_CATEGORIES}), '{EXPIRED_LABEL.lower()}')"
    ).select("orgnr", "kundenummer", "navn", "contact_id")
    return first_per_key(eligible, ["orgnr"], F.desc("contact_id"))


def build_warehouse_customers(customers: DataFrame) -> DataFrame:
    """Return every unexpired contact that has a customer number."""
    return (
        filter_active_customers(customers)
        .filter("kundenummer IS NOT NULL")
        .selectExpr(
            "string(contact_id) AS id",
            "kundenummer",
            "navn",
            _STREET,
            _CITY,
            f"{_EMAIL} AS email",
            "erp_group AS kundegruppe",
            "country",
        )
    )


def compute_rent_per_customer(
    customer_numbers: DataFrame,
    contracts: DataFrame,
    contract_lines: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute annual rent and countable area per ``kundenummer``, defaulting to zero.

    Contract lines join on contract number alone, so if two landlords use the same number, each of
    their contracts is assigned the full area.
    """
    contract_areas = (
        contract_lines.filter(is_active("gyldig_til", as_of))
        .filter(
            f"areal_ikke_medregnet = 0 AND leie_kost_gruppe = {RENT_COST_GROUP} AND antall = 0"
        )
        .groupBy(F.col("kontrakt_nummer").alias("kontrakt_id"))
        .agg(deterministic_sum("areal").alias("area"))
    )
    totals = (
        lookup(contracts, contract_areas, "kontrakt_id")
        .groupBy("kundenummer")
        .agg(F.sum("leie").alias("rent"), deterministic_sum("area").alias("area"))
    )
    return customer_numbers.join(totals, "kundenummer", "left").selectExpr(
        "kundenummer",
        "CAST(coalesce(rent, 0) AS DECIMAL(38, 2)) AS annual_rent",
        "round(coalesce(area, 0), 2) AS rented_area",
    )


def build_portal_activity(usage: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return the last portal visit, latest contact and contact count per customer number."""
    usage_fields = {
        "kundenummer": text("kundenummer"),
        "active_at": instant("sist_aktivitet_dato"),
    }
    last_visits = (
        shred(usage, "record", usage_fields)
        .filter("kundenummer != '' AND active_at IS NOT NULL")
        .groupBy("kundenummer")
        .agg(F.max("active_at").alias("last_active"))
    )
    contact_stats = contacts.groupBy("kundenummer").agg(
        F.max("contact_id").alias("contact_id"), F.count("*").alias("contacts")
    )
    return last_visits.join(contact_stats, "kundenummer", "left").fillna(0, "contacts")


def compute_monthly_changes(
    versions: DataFrame,
    polled: DataFrame,
    erp_customers: DataFrame,
    first_month: str | None,
) -> DataFrame:
    """Compute the changes the leasing feed would send at each month end, from `first_month` on.

    A contact's row can change only in a month in which it receives a newer webhook. So instead of
    rebuilding the feed per month, this keeps one version per contact and month, merges them all at
    once and compares consecutive rows. Each window partition holds at most one row per month.
    """
    # Seed the first month with each polled contact, as a version that has no webhook yet.
    initial_versions = polled.selectExpr("contact_id AS entity_key").withColumn(
        "month", F.lit(first_month).cast("string")
    )
    all_versions = versions.withColumn("month", month("received_at")).unionByName(
        initial_versions.filter("month IS NOT NULL"), allowMissingColumns=True
    )
    month_window = Window.partitionBy("entity_key").orderBy("month")
    monthly_versions = (
        first_per_key(all_versions, ["entity_key", "month"], F.desc_nulls_last("seq"))
        .withColumn("newest_so_far", F.max("seq").over(month_window))
        .filter("seq <=> newest_so_far")
        .withColumn("step", F.row_number().over(month_window))
    )
    pushed = prepare_pushed_contacts(pushed_contacts(monthly_versions), "month", "step")
    states = filter_active_customers(
        build_crm_customers(merge_contacts(pushed, polled), erp_customers)
    ).filter("step > 0")
    step_window = Window.partitionBy("contact_id").orderBy("step")
    expected_next = F.struct(F.expr("step + 1 AS step"), *LEASING_VALUE_COLUMNS)
    return (
        states.withColumn("expected", F.lag(expected_next).over(step_window))
        .filter(~F.struct("step", *LEASING_VALUE_COLUMNS).eqNullSafe(F.col("expected")))
        .select(
            "month",
            "contact_id",
            *LEASING_VALUE_COLUMNS,
            build_message_body("contact_id", *LEASING_VALUE_COLUMNS).alias("body"),
        )
    )


def _get_affected_manager_ids(hub: Hub, versions: DataFrame) -> DataFrame:
    """Return the changed contacts' old and new customer numbers and all contact ids using them."""
    changed = versions.filter("kundenummer IS NOT NULL").select(
        "contact_id", "kundenummer"
    )
    matching_contacts = with_key_in(
        hub.contacts, changed.select("kundenummer").distinct()
    )
    affected = changed.union(matching_contacts.select(*changed.columns))
    return affected.selectExpr("explode(array(string(contact_id), kundenummer)) AS id")


MANAGER_TABLE = Table("manager", "customers", ["id"])
MANAGER_CUSTOMERS = Feed(
    "customer_manager_feed",
    ["id"],
    lambda hub: build_manager_customers(hub.contacts, hub.erp_customers),
    [MANAGER_TABLE],
    follows=[Follows("entities/contacts", _get_affected_manager_ids, ALL_COLUMNS)],
)
PORTAL_CUSTOMERS = Feed(
    "customer_portal_feed",
    ["kundenummer"],
    lambda hub: build_portal_customers(hub.customers),
    [
        Table("portal", "customers", ["kundenummer"], drop_columns_view("candidates")),
        collision_report_table("portal_customer", ["kundenummer"]),
    ],
    follows=[group_dependency("entities/contacts", "kundenummer")],
)
ORG_NUMBERS = Feed(
    "customer_orgnumber_feed",
    ["orgnr"],
    lambda hub: get_latest_per_org_number(hub.customers),
    [Table("portal", "org_numbers", ["orgnr"])],
    follows=[group_dependency("entities/contacts", "orgnr")],
)
WAREHOUSE_CUSTOMERS = Feed(
    "customer_warehouse_feed",
    ["id"],
    lambda hub: build_warehouse_customers(hub.customers),
    [Table("warehouse", "customers", ["id"])],
    follows=[row_dependency("entities/contacts", "string(contact_id) AS id")],
)
LEASING_CUSTOMERS = Feed(
    "customer_leasing_feed",
    ["contact_id"],
    lambda hub: filter_active_customers(hub.customers).select(
        "contact_id", *LEASING_VALUE_COLUMNS
    ),
    [Topic("leasing", "customers", ["contact_id"])],
    follows=[row_dependency("entities/contacts", "contact_id")],
)
RENT = Feed(
    "customer_rent_feed",
    ["kundenummer"],
    lambda hub: compute_rent_per_customer(
        hub.polled("customer").selectExpr("record_id AS kundenummer"),
        hub.erp("erp_contracts"),
        hub.erp("erp_contract_lines"),
        hub.settings.as_of,
    ),
    [Topic("crm", "customer_rent", ["kundenummer"])],
)
PORTAL_ACTIVITY = Feed(
    "portal_activity_feed",
    ["kundenummer"],
    lambda hub: build_portal_activity(hub.polled("portal_usage"), hub.contacts),
    [Table("portal", "last_activity", ["kundenummer"])],
    follows=[group_dependency("entities/contacts", "kundenummer")],
)


def customer_manager_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Merge raw webhooks and polls into one row per customer in the manager database."""
    return MANAGER_CUSTOMERS.publish(open_hub(spark, input_dir, settings))


def customer_portal_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish named, unexpired customers to the tenant portal, and report key collisions."""
    return PORTAL_CUSTOMERS.publish(open_hub(spark, input_dir, settings))


def customer_orgnumber_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish one customer per organisation number, for the portal's lookups."""
    return ORG_NUMBERS.publish(open_hub(spark, input_dir, settings))


def customer_warehouse_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Sync unexpired customers that have both a CRM id and a customer number to the warehouse."""
    return WAREHOUSE_CUSTOMERS.publish(open_hub(spark, input_dir, settings))


def customer_leasing_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish unexpired customers that changed since the last run to the leasing system."""
    return LEASING_CUSTOMERS.publish(open_hub(spark, input_dir, settings))


def customer_rent_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish each customer's annual rent, and its rented area on `Settings.as_of`, to the CRM."""
    return RENT.publish(open_hub(spark, input_dir, settings))


def portal_activity_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish each customer's last portal activity timestamp."""
    return PORTAL_ACTIVITY.publish(open_hub(spark, input_dir, settings))


def customer_message_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Replay the webhook log as monthly deliveries of customer messages, starting with a backfill.

    Messages that are not in the topic yet are appended, with their month as ``sequence``.
    """
    hub = Hub(spark, input_dir, settings)
    events = hub.inputs.table("webhook_events")
    first_month = events.select(month(F.min("received_at"))).first()[0]
    versions = webhooks.versions(
        events, hub.settings.webhook_secret, "contact", PUSHED_CONTACT_FIELDS
    )
    history = hub.store.table("feeds/customer_message_feed", ["month", "contact_id"])
    history.sync(
        compute_monthly_changes(
            versions, hub.polled_contacts, hub.erp_customers, first_month
        )
    )

    topic = hub.store.log("topics/leasing/customer_history")
    if "leasing" not in hub.settings.paused:
        messages = history.upserts_since(topic.last_batch() or 0).selectExpr(
            "string(contact_id) AS key",
            "bigint(replace(month, '-')) AS sequence",
            "body AS value",
        )
        sorted_messages = messages.repartition("key").sortWithinPartitions(
            "key", "sequence"
        )
        topic.append(sorted_messages, history.version.number)
    return history.read()


def customer_feed_changes(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    since: str = "2025-10-01T00:00:00Z",
) -> DataFrame:
    """Return the inserts, updates and deletes to the manager customer table since `since`.

    The previous state is written to temporary storage in the destination's layout and diffed there.
    """
    hub = Hub(spark, input_dir, settings)
    previous_events = hub.inputs.table("webhook_events").filter(
        F.col("received_at") < since
    )
    pushed = webhooks.current(
        previous_events, hub.settings.webhook_secret, "contact", PUSHED_CONTACT_FIELDS
    )
    previous_contacts = merge_contacts(
        prepare_pushed_contacts(pushed_contacts(pushed)), hub.polled_contacts
    )
    before = MANAGER_TABLE.state(Store(spark), bucketed=True)
    before.replace(build_manager_customers(previous_contacts, hub.erp_customers))
    after = MANAGER_CUSTOMERS.build(hub)
    return before.difference(after).select(
        "id", F.col(CHANGE_COLUMN).alias("change"), *after.columns[1:]
    )
