"""Report the changes a vendor write-back would make in the facilities system, and any blockers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.delivery.subscriptions import VENDOR_WRITEBACK
from estatehub.feeds.vendors import WRITEBACK_COLUMNS
from estatehub.functions.fields import records, shred, text
from estatehub.functions.text import is_blank
from estatehub.operators.joins import flag_duplicate_keys, lookup
from estatehub.plans.staged import open_hub
from estatehub.settings import Settings
from estatehub.sources.polls import FACILITY_VENDORS

_CUSTOM_FIELDS = {
    "items": records("items", label=text("name"), value=text("values[0].text"))
}
_STATUS = """
    CASE WHEN vendor_id IS NULL THEN 'unlinked' WHEN is_shared THEN 'ambiguous'
         WHEN is_known IS NULL THEN 'unknown_vendor'
         WHEN size(differing) + size(unwritable) > 0 THEN 'deviating' ELSE 'in_sync' END
"""


def _item(label: str) -> Column:
    """Return the first custom field with the given display name, ignoring case."""
    return F.get(
        F.filter("items", lambda item: F.lower(F.trim(item["label"])) == label.lower()),
        0,
    )


def _flagged_field_names(conditions: dict[str, Column]) -> Column:
    field_names = F.array_compact(
        F.array(*(F.when(conditions[name], name) for name in sorted(conditions)))
    )
    return F.when(F.col("is_shared"), F.array()).otherwise(field_names)


def find_vendor_deviations(companies_df: DataFrame, desired_df: DataFrame) -> DataFrame:
    """Return one row per facilities company, plus one per desired vendor with no matching company.

    Fields are compared in their write-back format, and only when the desired value is not null.
    A custom field missing from the company is ``unwritable``, since an update cannot add one.
    """
    actual_df = shred(companies_df, "user_defined_fields", _CUSTOM_FIELDS).select(
        "company_id",
        F.when(~is_blank("organisation_id"), F.col("organisation_id")).alias(
            "vendor_id"
        ),
        F.struct("name", "is_active").alias("actual"),
        "items",
        F.lit(None).alias("user_defined_fields"),
    )
    flagged_df = flag_duplicate_keys(
        actual_df, ["vendor_id"], "is_shared", among=actual_df
    )
    joined_df = lookup(
        flagged_df, desired_df.withColumn("is_known", F.lit(True)), "vendor_id"
    )
    custom_cols = {
        name: F.col(source)
        for name, source in VENDOR_WRITEBACK.named_fields.sources.items()
    }
    value_pairs = {
        n: (F.when(_item(n).isNotNull(), custom_cols[n]), _item(n)["value"])
        for n in custom_cols
    }
    value_pairs["name"] = F.col("name"), F.col("actual.name")
    value_pairs["is_active"] = F.col("isActive"), F.col("actual.is_active")
    differs = {
        n: desired.isNotNull() & ~desired.eqNullSafe(actual)
        for n, (desired, actual) in value_pairs.items()
    }
    is_missing = {
        name: desired.isNotNull() & _item(name).isNull()
        for name, desired in custom_cols.items()
    }
    compared_df = (
        joined_df.selectExpr(*flagged_df.columns, "is_known", *WRITEBACK_COLUMNS)
        .withColumns(
            {
                "differing": _flagged_field_names(differs),
                "unwritable": _flagged_field_names(is_missing),
            }
        )
        .selectExpr(
            "company_id", "vendor_id", f"{_STATUS} AS status", "differing", "unwritable"
        )
    )
    unmatched_df = desired_df.join(
        actual_df.select("vendor_id").distinct(), "vendor_id", "left_anti"
    )
    return compared_df.union(
        unmatched_df.selectExpr(
            "NULL", "vendor_id", "'not_created'", "array()", "array()"
        )
    )


def vendor_deviation_report(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Compare the facilities system with the desired vendor state, without sending any updates.

    ``status`` is 'in_sync' or 'deviating' for companies the write-back can update. Otherwise it
    gives the reason it cannot: 'not_created', 'unlinked', 'ambiguous' or 'unknown_vendor'.
    """
    hub = open_hub(spark, input_dir, settings, reuse=["desired_vendors"])
    return find_vendor_deviations(
        hub.scratch.keep(hub.snapshot(FACILITY_VENDORS)), hub.desired_vendors
    )
