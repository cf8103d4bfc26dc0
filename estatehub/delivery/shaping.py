"""Transform flat messages into the request bodies that a destination's API expects.

Messages are kept as maps of variants throughout, so unconfigured properties are preserved.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.delivery.routing import route_messages
from estatehub.delivery.subscriptions import (
    VENDOR_WRITEBACK,
    CustomFieldMapping,
    Subscription,
)
from estatehub.functions.documents import (
    as_text,
    normalize_key_case,
    drop_null_properties,
)
from estatehub.functions.fields import (
    with_column_no_inline,
    raw,
    read,
    records,
    shred,
    text,
)
from estatehub.functions.text import percent_escaped, trimmed
from estatehub.settings import Settings
from estatehub.workspace import Workspace

_CONTAINER_FIELDS = {
    "container": raw(data_type="map<string, variant>"),
    "item_list": raw("items", "array<variant>"),
    "items": records("items", label=text("name"), values=raw("values"), whole=raw()),
}


def _build_map(entries: Mapping[str, Column]) -> Column:
    return F.map_from_arrays(F.lit(list(entries)), F.array(*entries.values()))


def _non_null_properties(properties: Mapping[str, Column]) -> Column:
    """Build a map of the variant `properties`, excluding SQL null and JSON null values."""
    return F.map_filter(
        _build_map(properties), lambda _, v: v.isNotNull() & ~F.is_variant_null(v)
    )


def _normalize_field_names(
    messages: DataFrame, subscription: Subscription
) -> DataFrame:
    """Normalize field names to the subscription's casing so they can be looked up by name."""
    members = normalize_key_case(F.col("members"), subscription.consumed_fields)
    return with_column_no_inline(messages, "members", members)


def _with_patch(messages: DataFrame, field_mapping: CustomFieldMapping) -> DataFrame:
    """Add ``desired`` (non-blank values by name) and ``patch`` (the updated custom fields).

    The patch has one entry per item, and is null if there is no item list or nothing to write. All
    items are sent back, since omitting one could clear it: unnamed items are 'passed' through
    unchanged, and named items are 'written' or 'kept' with only their name and values.
    """

    def build_patch_entry(item: Column, position: Column) -> Column:
        name = trimmed(item["label"])
        value = F.col("desired_in_any_case")[F.lower(name)]
        new_values = F.to_variant_object(F.array(F.struct(value.alias("text"))))
        values = F.when(value.isNull(), item["values"]).otherwise(new_values)
        patched_item = F.to_variant_object(
            _non_null_properties({"name": name.cast("variant"), "values": values})
        )
        action = (
            F.when(name.isNull(), "passed")
            .when(value.isNull(), "kept")
            .otherwise("written")
        )
        entry = F.struct(
            position.alias("position"),
            name.alias("name"),
            action.alias("action"),
            value.alias("text_value"),
            F.when(name.isNull(), item["whole"]).otherwise(patched_item).alias("item"),
        )
        return F.when(item.isNotNull(), entry)

    source_values = {
        name: read(f"members[{source!r}]", text())
        for name, source in field_mapping.sources.items()
    }
    desired_df = messages.select(
        "*",
        F.map_filter(
            _build_map(source_values), lambda _, value: F.trim(value) != ""
        ).alias("desired"),
        F.transform_keys("desired", lambda name, _: F.lower(name)).alias(
            "desired_in_any_case"
        ),
        # Converting to text handles both JSON objects and JSON-encoded strings.
        as_text(F.col("members")[field_mapping.container]).alias("current"),
    )
    is_writable = F.expr("size(desired) > 0 AND item_list IS NOT NULL")
    patch = F.when(
        is_writable, F.array_compact(F.transform("items", build_patch_entry))
    )
    return with_column_no_inline(
        shred(desired_df, "current", _CONTAINER_FIELDS), "patch", patch
    )


def format_requests(messages: DataFrame, subscription: Subscription) -> DataFrame:
    """Add ``path`` and JSON ``request`` columns to one subscription's `route_messages` output."""
    df = _normalize_field_names(messages, subscription)
    members = F.col("members")
    path = F.lit(subscription.path)
    if subscription.id_field:
        path = F.concat(
            path, F.lit("/"), percent_escaped(as_text(members[subscription.id_field]))
        )

    derived_properties = {}
    for name, sources in subscription.nested.items():
        nested_map = _non_null_properties(
            {prop: members[source] for prop, source in sources.items()}
        )
        derived_properties[name] = F.when(
            F.size(nested_map) > 0, F.to_variant_object(nested_map)
        )
    if subscription.named_fields:
        df = _with_patch(df, subscription.named_fields)
        items = F.to_variant_object("patch.item")
        updated_container = F.transform_values(
            "container",
            lambda name, value: F.when(name == "items", items).otherwise(value),
        )
        patched = F.when(
            F.col("patch").isNotNull(), F.to_variant_object(updated_container)
        )
        derived_properties[subscription.named_fields.container] = patched

    body = F.map_filter(
        members, lambda name, _: ~name.isin(subscription.consumed_fields)
    )
    if derived_properties:
        body = F.map_concat(body, _non_null_properties(derived_properties))
    if subscription.wrap_in:
        body = _build_map({subscription.wrap_in: body})
    request = F.to_json(body)
    if subscription.strip_nulls:
        request = drop_null_properties(request)
    return df.select(*messages.columns, path.alias("path"), request.alias("request"))


def _get_vendor_messages(workspace: Workspace) -> DataFrame:
    """Return the deduplicated vendor messages that are routed to 'send'."""
    queue_df = workspace.inputs.table("outbound_messages").select(
        "message_id", "subscription", "body"
    )
    vendor_df = queue_df.filter(
        F.col("subscription") == VENDOR_WRITEBACK.name
    ).distinct()
    return route_messages(vendor_df, [VENDOR_WRITEBACK]).filter("route = 'send'")


def request_shaping(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Build the update request for each vendor message and list the properties it would set."""
    messages = _get_vendor_messages(Workspace(spark, input_dir, settings))

    def get_property_names(path: str) -> Column:
        properties = F.try_variant_get(
            F.parse_json("request"), path, "map<string, variant>"
        )
        return F.coalesce(F.sort_array(F.map_keys(properties)), F.array())

    return format_requests(messages, VENDOR_WRITEBACK).select(
        "message_id",
        "path",
        get_property_names("$.data").alias("properties"),
        get_property_names("$.data.address").alias("address_properties"),
        F.col("request").alias("body"),
    )


def named_field_patch(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Report the patch action per vendor message and custom field, including 'missing' fields.

    Missing fields are never added, because the destination owns the field definitions.
    """
    messages = _get_vendor_messages(Workspace(spark, input_dir, settings))
    patch_entries = F.coalesce("patch", F.array())
    null_col = F.lit(None)

    def is_missing(name: Column) -> Column:
        return ~F.exists(
            patch_entries,
            lambda entry: F.lower(entry["name"]).eqNullSafe(F.lower(name)),
        )

    def build_missing_entry(name: Column) -> Column:
        return F.struct(
            null_col.alias("position"),
            name.alias("name"),
            F.lit("missing").alias("action"),
            null_col.alias("text_value"),
            null_col.alias("item"),
        )

    missing_entries = F.transform(
        F.filter(F.map_keys("desired"), is_missing), build_missing_entry
    )
    return (
        _with_patch(
            _normalize_field_names(messages, VENDOR_WRITEBACK),
            VENDOR_WRITEBACK.named_fields,
        )
        .select("message_id", F.inline(F.concat(patch_entries, missing_entries)))
        .withColumn("item", F.to_json("item"))
    )
