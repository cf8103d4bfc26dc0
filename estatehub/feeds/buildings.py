"""Feeds for buildings, drawings, vacant areas, rental objects and service agreements."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions.fields import instant, shred, text
from estatehub.functions.keys import joined
from estatehub.functions.numbers import format_plain_decimal
from estatehub.functions.text import digits
from estatehub.functions.times import is_active
from estatehub.marts.buildings import MISSING_ID
from estatehub.operators.joins import lookup
from estatehub.operators.ranking import first_per_key
from estatehub.plans.feed import Feed
from estatehub.plans.hub import Hub
from estatehub.plans.staged import open_hub
from estatehub.settings import Settings
from estatehub.sinks.destinations import (
    Table,
    Topic,
    columns,
    filter_view,
    drop_columns_view,
)
from estatehub.sources.polls import SERVICE_AGREEMENTS

# Building types that the leasing system handles: retail and office.
LEASED_TYPES = ("Handel", "Kontor")
# ERP area types that are never offered for lease.
NON_LEASABLE_AREA_TYPES = ("EFA", "BFA", "MFA", "NRA")
# The discipline value that marks a drawing as a lease attachment.
CONTRACT_DRAWING = "Kontraktsvedlegg"
# The search index accepts only buildings with a full-length id.
MIN_SEARCH_ID_LENGTH = 6

DRAWING_FIELDS = {
    "name": text("Navn"),
    "path": text("BucketFilnavn"),
    "facility_id": text("byggNavnId"),
    "discipline": text("Fag"),
}
RENTAL_OBJECT_FIELDS = {
    "navn": text("navn"),
    "bygg": text("bygg"),
    "gyldig_til": instant("gyldig_til"),
}


def build_building_rows(properties: DataFrame, regions: DataFrame) -> DataFrame:
    """Return each building with its region, areas and energy data. Null amounts default to zero."""
    filled = properties.fillna(0, ["energy_use", "total_area", "vacant_area"])
    with_company = filled.withColumnRenamed("department_company", "company")
    return lookup(with_company, regions, "company").select(
        "building_id",
        F.expr("coalesce(department_name, building_name, facility_name) AS name"),
        F.expr("coalesce(facility_address, building_address) AS address"),
        F.expr("lower(manager_email) AS manager_email"),
        "region",
        "energy_use",
        "energy_grade",
        "heating_class",
        digits("complex").try_cast("int").alias("complex_number"),
        "total_area",
        "vacant_area",
        format_plain_decimal(F.round("total_area", 2)).alias("area_text"),
        F.expr("has_department AS in_portal"),
    )


def build_building_messages(properties: DataFrame) -> DataFrame:
    """Build the building messages for the leasing system and the search index in a single pass."""
    search_name = "coalesce(building_name, parcel_name, facility_name)"
    stack_expr = f"""
        stack(
            2,
            'leasing',
            building_company != '' AND coalesce(building_type, department_type) IN {LEASED_TYPES},
            owner_name,
            coalesce(facility_address, building_address),
            owner_address || ', ' || owner_postcode || ' ' || owner_city,
            'search',
            length(building_id) >= {MIN_SEARCH_ID_LENGTH} AND {search_name} IS NOT NULL,
            {search_name},
            coalesce(building_address, facility_address),
            NULL
        ) AS (feed, wanted, name, address, postal_address)
    """
    return (
        properties.selectExpr(
            "building_id", "coalesce(energy_use, 0) AS energy_use", stack_expr
        )
        .filter("wanted")
        .select(
            "feed", "building_id", "name", "address", "postal_address", "energy_use"
        )
    )


def drawings(polled: DataFrame, properties: DataFrame) -> DataFrame:
    """Return lease drawings of retail and office facilities, with the buildings each one covers.

    A facility's buildings come from a single list in its record, which bounds the array size.
    """
    type_exprs = ", ".join(
        f"max(IF(department_type = '{t}', '{t}', NULL))" for t in LEASED_TYPES
    )
    facility_buildings = (
        properties.filter("facility_id IS NOT NULL")
        .groupBy("facility_id")
        .agg(
            F.expr("sort_array(collect_list(building_id)) AS building_ids"),
            F.expr(f"concat_ws(',', {type_exprs}) AS building_type"),
        )
        .filter("building_type != ''")
    )
    lease_drawings = shred(polled, "record", DRAWING_FIELDS).filter(
        f"discipline = '{CONTRACT_DRAWING}'"
    )
    return lookup(
        lease_drawings, facility_buildings, "facility_id", "inner"
    ).selectExpr(
        "record_id AS drawing_id", "name", "path", "building_ids", "building_type"
    )


def vacant_areas(areas: DataFrame) -> DataFrame:
    """Return leasable areas without a contract, using the parcel id if there is no building id."""
    key = joined(
        "grunn_id",
        "sone_id",
        "leieobjekt_id",
        "areal_type",
        "kontrakt_id",
        separator="-",
    )
    vacant = areas.filter(
        f"kontrakt_id = '{MISSING_ID}' AND areal_type NOT IN {NON_LEASABLE_AREA_TYPES}"
    )
    return first_per_key(vacant.withColumn("id", key), ["id"], "record_id").selectExpr(
        "id",
        f"upper(IF(bygg_id = '{MISSING_ID}', grunn_id, bygg_id)) AS building_id",
        "areal_type",
        "vacant_area",
        "market_price",
        "physical_area",
    )


def flag_active_rental_objects(polled: DataFrame, as_of: date) -> DataFrame:
    """Parse rental objects and flag those that are active on `as_of`."""
    parsed = shred(
        polled.withColumnRenamed("record_id", "id"), "record", RENTAL_OBJECT_FIELDS
    )
    return parsed.withColumn("is_active", is_active("gyldig_til", as_of))


def _get_active_rental_objects(hub: Hub) -> DataFrame:
    flagged = flag_active_rental_objects(
        hub.polled("rental_object"), hub.settings.as_of
    )
    return hub.kept("rental_objects", flagged).filter("is_active").drop("is_active")


def service_agreements(staged: DataFrame) -> DataFrame:
    """Return agreements with a complete key. The free-text price is null unless a plain number."""
    amount = r"regexp_substr(trim(pris), r'^-?[0-9]+(?:[.,][0-9]+)?\z')"
    return staged.filter("byggid IS NOT NULL AND id IS NOT NULL").selectExpr(
        "record_id AS unique_id",
        "byggid",
        "navn",
        "firma",
        f"try_cast(replace({amount}, ',', '.') AS DECIMAL(18, 2)) AS price",
        "CAST(startdato AS TIMESTAMP_NTZ) AS starts",
        "CAST(utlopsdato AS TIMESTAMP_NTZ) AS ends",
    )


_BUILDING_KEY = ["building_id"]
BUILDINGS = Feed(
    "building_table_feed",
    _BUILDING_KEY,
    lambda hub: build_building_rows(hub.properties, hub.company_regions),
    [
        Table("manager", "buildings", _BUILDING_KEY, drop_columns_view("in_portal")),
        Table(
            "portal",
            "buildings",
            _BUILDING_KEY,
            filter_view("in_portal", "* EXCEPT (in_portal, area_text)"),
        ),
        Table(
            "environment",
            "buildings",
            _BUILDING_KEY,
            filter_view("in_portal", "* EXCEPT (in_portal)"),
        ),
        Table(
            "warehouse",
            "building_energy",
            _BUILDING_KEY,
            columns(
                "building_id", "name", "energy_use", "energy_grade", "heating_class"
            ),
        ),
        Table(
            "warehouse",
            "energy_certificates",
            _BUILDING_KEY,
            columns("building_id", "name", "energy_use", "energy_grade"),
        ),
    ],
)
BUILDING_MESSAGES = Feed(
    "building_message_feeds",
    ["feed", "building_id"],
    lambda hub: build_building_messages(hub.properties),
    [
        Topic(name, "buildings", _BUILDING_KEY, filter_view(f"feed = '{name}'"))
        for name in ("leasing", "search")
    ],
)
VACANT_AREAS = Feed(
    "vacant_area_feed",
    ["id"],
    lambda hub: vacant_areas(hub.areas),
    [Table("manager", "vacant_areas", ["id"])],
)
RENTAL_OBJECTS = Feed(
    "rental_object_feed",
    ["id"],
    _get_active_rental_objects,
    [Table("manager", "rental_objects", ["id"])],
)
AGREEMENTS = Feed(
    "service_agreement_feed",
    ["unique_id"],
    lambda hub: service_agreements(hub.snapshot(SERVICE_AGREEMENTS)),
    [
        Table("warehouse", "service_agreements", ["unique_id"]),
        Topic(
            "search", "service_agreements", ["unique_id"], columns("* EXCEPT (price)")
        ),
    ],
)


def building_table_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish buildings to the manager, portal, environment and warehouse tables."""
    return BUILDINGS.publish(open_hub(spark, input_dir, settings))


def building_message_feeds(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish buildings to the leasing system and the search index."""
    return BUILDING_MESSAGES.publish(open_hub(spark, input_dir, settings))


def building_drawings(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """List lease drawings with their buildings, for the leasing system to read."""
    hub = open_hub(spark, input_dir, settings)
    return drawings(hub.polled("drawing"), hub.properties)


def vacant_area_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish vacant leasable areas and delete those that have since been leased."""
    return VACANT_AREAS.publish(open_hub(spark, input_dir, settings))


def rental_object_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Store rental objects with their status on `Settings.as_of`, and publish the active ones."""
    return RENTAL_OBJECTS.publish(
        open_hub(spark, input_dir, settings, keep=["rental_objects"])
    )


def service_agreement_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish service agreements to the warehouse, and without their price to the search index."""
    return AGREEMENTS.publish(open_hub(spark, input_dir, settings))
