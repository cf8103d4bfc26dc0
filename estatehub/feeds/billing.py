"""Invoice and payment reminder feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions.fields import flag, instant, integer, otherwise, shred, text
from estatehub.functions.keys import joined
from estatehub.functions.times import null_to_epoch
from estatehub.plans.feed import Feed
from estatehub.plans.staged import open_hub
from estatehub.settings import Settings
from estatehub.sinks.destinations import Table, columns

# Only invoices issued after this cutoff are published.
INVOICE_HORIZON = "2008-01-01 00:00:00"

INVOICE_DETAILS = ("faktura_nummer", "kontraktsnummer", "sum_utestaaende_forsinket")
# Columns shared by every destination's invoice table.
INVOICE_COLUMNS = (
    "id",
    "kunde_nummer",
    "faktura_nummer",
    "kontraktsnummer",
    "fakturadato",
    "forfallsdato",
    "belop",
    "paid",
    "sum_utestaaende",
    "sum_utestaaende_forsinket",
)

REMINDER_FIELDS = {
    "kunde_nummer": text("kunde_nummer"),
    "purring_nummer": text("purring_nummer"),
    "status": otherwise(integer("status"), "0"),
    "reminder_type": otherwise(integer("purring_kode"), "0"),
    "due_at": instant("forfallsdato"),
    "invoiced_at": instant("faktura_dato"),
    "pdf_filnavn": text("pdf_filnavn"),
    "fil_finnes": flag("fil_finnes"),
}

# An empty name keeps the portal from linking to a file that is known to be missing.
_PDF_NAME = "IF(NOT fil_finnes, '', pdf_filnavn) AS pdf_name"


def filter_electronic_invoices(invoices: DataFrame) -> DataFrame:
    """Return invoices that were sent electronically. The ERP books payments as negative amounts."""
    common_id = joined("firma_id", "kunde_nummer", "faktura_nummer", separator="-")
    return (
        invoices.filter(
            f"fakturadato > '{INVOICE_HORIZON}' AND faktura_sendt_elektronisk = 1"
        )
        .withColumn("common_id", F.upper(common_id))
        .selectExpr(
            "id",
            "common_id",
            "kunde_nummer",
            "fakturadato",
            "forfallsdato",
            "belop",
            "sum_utestaaende",
            "coalesce(abs(sum_innbetalt), 0) AS paid",
            "bigint(round(sum_utestaaende_forsinket)) AS overdue_rounded",
            _PDF_NAME,
            *INVOICE_DETAILS,
        )
    )


def reminders(polled: DataFrame) -> DataFrame:
    """Return reminders that have a number, with defaults for the portal's required columns."""
    return (
        shred(polled.withColumnRenamed("record_id", "id"), "record", REMINDER_FIELDS)
        .filter("purring_nummer IS NOT NULL")
        .withColumns({name: null_to_epoch(name) for name in ("due_at", "invoiced_at")})
        .selectExpr("* EXCEPT (pdf_filnavn, fil_finnes)", _PDF_NAME)
    )


MANAGER_INVOICES = Table(
    "manager", "invoices", ["id"], columns(*INVOICE_COLUMNS, "overdue_rounded")
)
PORTAL_INVOICES = Table(
    "portal", "invoices", ["id"], columns(*INVOICE_COLUMNS, "pdf_name")
)
ELECTRONIC_INVOICES = Feed(
    "invoice_feed",
    ["id"],
    lambda hub: filter_electronic_invoices(hub.erp("erp_invoices")),
    [MANAGER_INVOICES, PORTAL_INVOICES],
    extras=INVOICE_DETAILS,
)
REMINDERS = Feed(
    "reminder_feed",
    ["id"],
    lambda hub: reminders(hub.polled("reminder")),
    [Table("portal", "reminders", ["id"])],
)


def invoice_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish electronic invoices from the latest warehouse snapshot to managers and tenants."""
    return ELECTRONIC_INVOICES.publish(open_hub(spark, input_dir, settings))


def reminder_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish numbered payment reminders to the tenant portal."""
    return REMINDERS.publish(open_hub(spark, input_dir, settings))
