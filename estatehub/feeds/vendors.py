"""Credit and vendor assessment feeds for the CRM, manager database, warehouse and facilities system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions.fields import number, otherwise, shred
from estatehub.functions.numbers import format_plain_decimal
from estatehub.functions.text import is_blank
from estatehub.marts.vendors import MESSAGE_DETAIL_COLUMNS
from estatehub.operators.ranking import first_per_key_with_count
from estatehub.plans.feed import Feed
from estatehub.plans.staged import open_hub
from estatehub.settings import Settings
from estatehub.sinks.destinations import Table, Topic, columns
from estatehub.sources.polls import FACILITY_VENDORS

ASSESSMENT_COLUMNS = (
    "contact_id",
    "vendor_id",
    "org_key",
    "name",
    "classification",
    "reviewed_at",
    "duns",
    "rating",
    "auditor",
    "equity_ratio",
    "blocked",
    "in_liquidation",
    "intra_group",
    "sanctioned",
)
# Columns of the flat message that the write-back subscription converts into a request.
WRITEBACK_COLUMNS = (
    "company_id AS companyId",
    "name",
    "phone AS phoneNo",
    "email",
    "is_active AS isActive",
    "address_road",
    "address_zipcode",
    "address_city",
    "classification AS klassifisering",
    "org_number AS organisasjonsnummer",
    "location AS lokasjon",
    "comment AS evalueringskommentar",
    "user_defined_fields AS userDefinedFields",
)
TURNOVER_FIELDS = {
    "this_year": otherwise(number("omsetning_belop_i_aar"), "0"),
    "last_year": otherwise(number("omsetning_belop_i_fjor"), "0"),
}


def build_warehouse_vendors(assessments: DataFrame) -> DataFrame:
    """Map assessments of ERP vendors to the warehouse schema.

    Each repeated field is a single-element array, or an empty array if the value is null.
    """
    repeated_fields = {
        "names": "name",
        "classifications": "classification",
        "ratings": "rating",
        "reviewed_ats": "reviewed_at",
        "equity_ratios": format_plain_decimal(F.col("equity_ratio")),
    }
    return assessments.filter("vendor_id IS NOT NULL").select(
        F.expr("string(contact_id) AS id"),
        "vendor_id",
        "duns",
        "blocked",
        "sanctioned",
        *(
            F.array_compact(F.array(column)).alias(name)
            for name, column in repeated_fields.items()
        ),
    )


def turnover(raw_turnover: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return turnover rounded to whole currency units for vendors that have a CRM contact."""
    amounts = shred(
        raw_turnover.withColumnRenamed("record_id", "vendor_id"),
        "record",
        TURNOVER_FIELDS,
    )
    return amounts.join(assessments, "vendor_id").selectExpr(
        "vendor_id",
        "contact_id",
        "try_cast(round(this_year) AS BIGINT) AS turnover_this_year",
        "try_cast(round(last_year) AS BIGINT) AS turnover_last_year",
        "auditor",
        "blocked",
        "in_liquidation",
        "intra_group",
        "one_off = 'ja' AS one_off",
    )


def build_writeback(companies: DataFrame, desired_vendors: DataFrame) -> DataFrame:
    """Return the desired state of each facilities company whose vendor number is unique.

    The feed is update-only: inserts could create duplicates, and ambiguous matches could overwrite
    the wrong company. Existing custom fields are passed through because an update must include
    all of them.
    """
    vendor_companies = companies.filter(~is_blank("organisation_id")).selectExpr(
        "company_id", "organisation_id AS vendor_id", "user_defined_fields"
    )
    unique_companies = first_per_key_with_count(
        vendor_companies, ["vendor_id"], "company_id"
    ).filter("candidates = 1")
    updates = desired_vendors.drop("unknown_class")
    return unique_companies.join(updates, "vendor_id").select(
        "company_id", *updates.columns, "user_defined_fields"
    )


CREDIT = Feed(
    "credit_assessment_feed",
    ["contact_id"],
    lambda hub: hub.credit_assessments,
    [Topic("crm", "credit", ["contact_id"])],
)
ASSESSMENTS = Feed(
    "vendor_assessment",
    ["contact_id"],
    lambda hub: hub.vendor_assessments.select(*ASSESSMENT_COLUMNS),
    [
        Table("manager", "vendors", ["org_key", "contact_id"]),
        Topic("crm", "vendors", ["contact_id"]),
    ],
)
WAREHOUSE_VENDORS = Feed(
    "vendor_warehouse_feed",
    ["id"],
    lambda hub: build_warehouse_vendors(hub.vendor_assessments),
    [Table("warehouse", "vendors", ["id"])],
)
TURNOVERS = Feed(
    "vendor_turnover_feed",
    ["vendor_id"],
    lambda hub: turnover(hub.polled("vendor_turnover"), hub.vendor_assessments),
    [Topic("crm", "vendor_turnover", ["contact_id"])],
)
WRITEBACK_TOPIC = Topic(
    "facilities", "vendors", ["companyId"], columns(*WRITEBACK_COLUMNS)
)
WRITEBACK = Feed(
    "vendor_writeback_feed",
    ["company_id"],
    lambda hub: build_writeback(hub.snapshot(FACILITY_VENDORS), hub.desired_vendors),
    [WRITEBACK_TOPIC],
    extras=MESSAGE_DETAIL_COLUMNS,
)


def credit_assessment_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish the rating, auditor, equity ratio and sanctions status of each matching CRM contact."""
    return CREDIT.publish(open_hub(spark, input_dir, settings))


def vendor_assessment(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish vendor assessments based on CRM classification, credit rating, ERP blocks and sanctions."""
    return ASSESSMENTS.publish(open_hub(spark, input_dir, settings))


def vendor_warehouse_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish vendor assessments to the warehouse."""
    return WAREHOUSE_VENDORS.publish(open_hub(spark, input_dir, settings))


def vendor_turnover_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish each vendor's turnover for the current and previous year to its CRM contact."""
    return TURNOVERS.publish(open_hub(spark, input_dir, settings))


def vendor_writeback_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Write the desired vendor state back to uniquely matched companies in the facilities system."""
    return WRITEBACK.publish(open_hub(spark, input_dir, settings))
