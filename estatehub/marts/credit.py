"""Credit mart: company ratings, financials and sanctions screenings from the credit bureau."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatehub.functions.fields import (
    elements,
    flag,
    instant,
    integer,
    number,
    records,
    text,
)
from estatehub.functions.text import bare_org_number
from estatehub.functions.times import date_from_parts
from estatehub.operators.joins import skew_safe_left_join, lookup
from estatehub.operators.ranking import first_per_key
from estatehub.session import run_concurrently
from estatehub.storage.folders import Folder

_IDENTIFIERS_PATH = "companyInformation.identifiers"
_REGISTRATION_DATE_PATH = "companyInformation.registrationInformation.registrationDate"
_GENERAL_DATA_PATH = "companyInformation.generalCompanyData"
_AUDITOR_PATH = "management.auditors.currentAuditors[0]"
_STATEMENTS_PATH = "finance.financialStatements"

# Paths from the bureau's current API take precedence over those from its legacy Norwegian API.
BUREAU_RECORD_FIELDS = {
    "orgnr": text(
        f"{_IDENTIFIERS_PATH}.registrationNumber",
        f"{_IDENTIFIERS_PATH}.vatNumber",
        "identifikasjon.orgnr",
    ),
    "duns": text(f"{_IDENTIFIERS_PATH}.dunsNumber", "identifikasjon.dunsnr"),
    "name": text(
        "companyInformation.companyName.registeredName.name", "navnAdresse.navn"
    ),
    "rating": text("risk.creditRatings.currentCreditRating.code", "rating.rating1"),
    "year": integer(f"{_REGISTRATION_DATE_PATH}.year"),
    "month": integer(f"{_REGISTRATION_DATE_PATH}.month"),
    "day": integer(f"{_REGISTRATION_DATE_PATH}.day"),
    "registered_at": instant("grunnfakta.registrertDato"),
    "vat_registered": flag(f"{_GENERAL_DATA_PATH}.registeredInVat"),
    "vat_active": flag(f"{_GENERAL_DATA_PATH}.activeInVat"),
    "auditor": text(f"{_AUDITOR_PATH}.name", f"{_AUDITOR_PATH}.entity.name"),
    "remarks": elements(
        f"{_STATEMENTS_PATH}.auditorsReservations",
        each=text("auditorsReservationDescription"),
    ),
    "key_figures": records(
        f"{_STATEMENTS_PATH}.keyFigures",
        year=integer("closingPeriod.year"),
        ratio=number("equityAssetsRatio", "egenkapitalandel"),
    ),
}
SCREENING_FIELDS = {
    "company_name": text("companyInput.name"),
    "orgnr": text("companyInput.regNo"),
    "duns": text("verifiedCompany.dunsNo"),
    "name_match_level": integer("nameMatchLevel"),
    "company_matches": number("screeningSummary.noOfSanctionMatches"),
    "owner_matches": number("screeningSummary.obmsSummary.withSanctionMatches"),
}


def companies(webhooks_df: DataFrame) -> DataFrame:
    """Return one typed row per bureau record, with the latest year's non-null equity ratio."""
    ranked_figures_sql = "transform(key_figures, (each, i) -> struct(each.year, -i AS earliness, each.ratio))"
    registration_date = F.coalesce(
        date_from_parts("year", "month", "day"), F.to_date("registered_at")
    )
    return webhooks_df.withColumn("registered", registration_date).selectExpr(
        "entity_key AS bureau_key",
        "orgnr",
        "duns",
        "name",
        "rating",
        "registered",
        "CASE WHEN vat_registered OR vat_active THEN 'ja'"
        " WHEN NOT vat_registered THEN 'nei' END AS vat",
        "auditor",
        "IF(array_max(remarks) IS NULL, NULL, array_join(remarks, ', ')) AS auditor_remarks",
        f"array_max(filter({ranked_figures_sql}, each -> each.ratio IS NOT NULL)).ratio AS equity_ratio",
    )


def screenings(webhooks_df: DataFrame) -> DataFrame:
    """Return one typed row per screening. ``sanctioned`` is null if the screening has no result."""
    return webhooks_df.withColumn(
        "org_key", F.lower(bare_org_number("orgnr"))
    ).selectExpr(
        "entity_key AS screening_key",
        "company_name",
        "org_key",
        "duns",
        "name_match_level",
        "IF(company_matches IS NULL, NULL, greatest(company_matches, owner_matches) > 0)"
        " AS sanctioned",
    )


def with_bureau_record(
    df: DataFrame, bureau_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each row to the first `companies` record with the same ``org_key``."""
    keyed_df = bureau_df.filter("orgnr IS NOT NULL").withColumnsRenamed(
        {"orgnr": "org_key", "name": "bureau_name", "registered": "founded"}
    )
    return lookup(
        df, first_per_key(keyed_df, ["org_key"], "bureau_key"), "org_key", how
    )


def with_sanctions_flag(df: DataFrame, screenings_df: DataFrame) -> DataFrame:
    """Add ``sanctioned`` by ``org_key``: true if any screening matched, null if none has a result."""
    flags_df = screenings_df.groupBy(F.col("org_key").alias("screened_as")).agg(
        F.bool_or("sanctioned").alias("sanctioned")
    )
    keyed_df = df.withColumn("screened_as", F.lower("org_key"))
    return lookup(keyed_df, flags_df, "screened_as").drop("screened_as")


def build_credit_profiles(
    contacts_df: DataFrame,
    bureau_df: DataFrame,
    screenings_df: DataFrame,
    scratch: Folder,
) -> DataFrame:
    """Left join contacts to all bureau records by org number, and those to all screenings by DUNS.

    The joins scan each input several times, so the required columns are first materialised in
    `scratch`.
    """
    join_inputs = (
        contacts_df.select("contact_id", bare_org_number("orgnr").alias("org_key")),
        bureau_df.selectExpr("bureau_key", "orgnr AS org_key", "duns", "rating"),
        screenings_df.filter("duns != ''").select(
            "screening_key", "duns", "name_match_level"
        ),
    )
    contact_keys_df, ratings_df, matches_df = run_concurrently(
        scratch.spark, (partial(scratch.keep, df) for df in join_inputs)
    )
    return skew_safe_left_join(
        contact_keys_df, skew_safe_left_join(ratings_df, matches_df, "duns"), "org_key"
    ).select(
        "contact_id",
        "bureau_key",
        "screening_key",
        "org_key",
        "duns",
        "rating",
        "name_match_level",
    )


def assessments(
    contacts_df: DataFrame, bureau_df: DataFrame, screenings_df: DataFrame
) -> DataFrame:
    """Return one credit assessment per contact that has a bureau record with a DUNS number."""
    keyed_df = contacts_df.filter("contact_id > 0").select(
        "contact_id", "orgnr", bare_org_number("orgnr").alias("org_key")
    )
    rated_df = with_bureau_record(
        keyed_df, bureau_df.filter("duns IS NOT NULL"), "inner"
    )
    return with_sanctions_flag(rated_df, screenings_df).selectExpr(
        "contact_id",
        "orgnr",
        "duns",
        "rating",
        "vat",
        "auditor",
        "auditor_remarks",
        "equity_ratio",
        "sanctioned",
        # The bureau does not report liquidation, but the CRM requires a value for this field.
        "false AS in_liquidation",
    )
