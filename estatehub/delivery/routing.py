"""Extract each queued message's key and determine whether it is deliverable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.delivery.subscriptions import (
    SUBSCRIPTIONS,
    Subscription,
    get_subscription_setting,
)
from estatehub.functions import documents, trees
from estatehub.functions.fields import with_column_no_inline
from estatehub.functions.text import is_blank
from estatehub.settings import Settings
from estatehub.workspace import Workspace

# Fields to try after the subscription's own key field, and the placeholder if none is present.
FALLBACK_KEY_FIELDS = ("id", "projectId", "contactId", "kundenummer")
UNKNOWN_KEY = "unknown_key"
UNDELIVERABLE_ROUTES = ("invalid", "no_id")


def _find_key_name(obj: Column, key_fields: Column) -> Column:
    """Return the first key field present in `obj`, with the object's casing, or null if none is."""

    def keep_first_match(acc: Column, name: Column) -> Column:
        return F.coalesce(acc, documents.resolve_field_name(obj, name))

    return F.aggregate(key_fields, F.lit(None).cast("string"), keep_first_match)


def _find_key_member(members: Column, key_fields: Column) -> Column:
    """Return the key's ``path`` and ``value``, searching the root, then each nested ``payload``."""

    def make_state(obj: Column, depth: Column) -> Column:
        return F.struct(obj.alias("level"), depth.alias("depth"))

    def descend(state: Column, _step: Column) -> Column:
        next_state = make_state(
            documents.as_map(state["level"]["payload"]), state["depth"] + 1
        )
        return F.when(
            _find_key_name(state["level"], key_fields).isNull(), next_state
        ).otherwise(state)

    def extract_member(state: Column) -> Column:
        name = _find_key_name(state["level"], key_fields)
        path = F.array_append(F.array_repeat(F.lit("payload"), state["depth"]), name)
        return F.struct(path.alias("path"), state["level"][name].alias("value"))

    # Upper bound on depth: each level needs one "payload" key, literal or with a Unicode escape.
    steps = F.array_repeat(
        F.lit(0), F.regexp_count("body", F.lit(r"payload|\\u00[67]"))
    )
    return F.aggregate(steps, make_state(members, F.lit(0)), descend, extract_member)


def _extract_message_key() -> Column:
    """Return ``key`` as text, using a Python UDF only if parsing may have reformatted the value."""
    value_type = F.schema_of_variant("key.value")
    key_text = documents.as_text("key.value")
    is_lossless = value_type.isin("STRING", "BOOLEAN", "VOID") | (
        (value_type == "BIGINT") & (key_text != "0")
    )
    return (
        F.when(F.col("members").isNull(), None)
        .when(value_type.isNull(), UNKNOWN_KEY)
        .when(value_type == "BOOLEAN", F.initcap(key_text))
        .when(is_lossless, F.coalesce(key_text, F.lit("")))
        .otherwise(
            trees.extract_raw_json(F.when(~is_lossless, F.col("body")), "key.path")
        )
    )


def route_messages(
    messages: DataFrame, subscriptions: Sequence[Subscription] = SUBSCRIPTIONS
) -> DataFrame:
    """Add ``members`` (the parsed body), ``message_key`` and ``route`` columns to each message.

    The route is 'invalid' if the body is not a JSON object, 'deleted' for a tombstone, 'no_id'
    if the id required for the request path is missing, and 'send' otherwise.
    """
    members = F.col("members")
    id_field = get_subscription_setting(subscriptions, "id_field").cast("string")
    preferred_key_field = get_subscription_setting(
        subscriptions, "key_field", default=F.lit(FALLBACK_KEY_FIELDS[0])
    )
    key_fields = F.array(preferred_key_field, *map(F.lit, FALLBACK_KEY_FIELDS))
    entity_id = documents.as_text(
        members[documents.resolve_field_name(members, id_field)]
    )
    route = (
        F.when(members.isNull(), "invalid")
        .when(F.to_json(members["_deleted"]) == "true", "deleted")
        .when(id_field.isNotNull() & is_blank(entity_id), "no_id")
        .otherwise("send")
    )
    parsed_body = F.when(documents.is_object("body"), documents.members("body"))
    return (
        with_column_no_inline(messages, "members", parsed_body)
        .withColumn("key", _find_key_member(members, key_fields))
        .withColumns({"message_key": _extract_message_key(), "route": route})
        .drop("key")
    )


def message_routing(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Deduplicate and route queued messages, writing undeliverable ones to a dead-letter table."""
    workspace = Workspace(spark, input_dir, settings)
    queue_df = workspace.inputs.table("outbound_messages").select(
        "message_id", "subscription", "body"
    )
    routed_df = route_messages(queue_df.distinct()).selectExpr(
        "message_id",
        "subscription",
        "message_key",
        "route",
        f"IF(route IN {UNDELIVERABLE_ROUTES}, body, NULL) AS body",
    )
    stored_df = (
        workspace.store.table("logs/routes", ["message_id"]).replace(routed_df).read()
    )
    dead_letters = workspace.store.table(
        "quarantine/unroutable_messages", ["message_id"]
    )
    dead_letters.sync(stored_df.filter(f"route IN {UNDELIVERABLE_ROUTES}"))
    return stored_df.drop("body")
