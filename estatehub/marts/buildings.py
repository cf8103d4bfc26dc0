"""Buildings mart: ERP departments, buildings, parcels and areas, plus facilities records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatehub.functions.fields import integer, number, shred, text
from estatehub.functions.numbers import band, deterministic_sum
from estatehub.functions.text import label_by_keyword
from estatehub.operators.joins import lookup
from estatehub.operators.ranking import first_per_key

# The ERP's placeholder for a missing contract or building id.
MISSING_ID = "-"

# Maps keywords in a facility's free-text category to energy label categories. First match wins.
ENERGY_CATEGORIES = {
    "kontor": "Kontorbygning",
    "forret": "Forretningsbygning",
    "hotell": "Hotellbygning",
    "industri": "Lett industribygning, verksted",
    "skole": "Skolebygning",
    "barne": "Barnehage",
    "kultur": "Kulturbygning",
    "univ": "Universitets- og høgskolebygning",
}
WORST_GRADE = "G"
# Upper bounds on the fossil share, in percent, for heating classes 1 to 4.
HEATING_CLASS_LIMITS = (30, 47.5, 65, 82.5)

AREA = {
    "grunn_id": text("grunn_id"),
    "sone_id": text("sone_id"),
    "leieobjekt_id": text("leieobjekt_id"),
    "areal_type": text("areal_type"),
    "kontrakt_id": text("kontrakt_id"),
    "bygg_id": text("bygg_id"),
    "physical_area": number("fysisk_areal"),
    "vacant_area": number("ledig_areal"),
    "market_price": number("markedspris_ledig_areal"),
}
FACILITY_FIELDS = {
    "eiendnr": text("eiendnr"),
    "facility_name": text("byggNavn"),
    "facility_address": text("adresse"),
    "kind": text("bygningskategori"),
    "scale": integer("energiskalaid"),
    "energy_use": number("energiforbruk"),
    "fossil_share": number("andelfossilt"),
    "complex": text("kompleksnr"),
    "parcel_number": text("GnrBnr"),
}
DEPARTMENT_FIELDS = {
    "department_name": text("bygg"),
    "department_type": text("byggtype"),
    "department_company": text("firma_id"),
}
BUILDING_FIELDS = {
    "building_name": text("bygg_navn"),
    "building_address": text("adresse"),
    "building_type": text("bygg_type"),
    "building_company": text("firma_id"),
    "manager_email": text("forvalter_epost"),
}
OWNER_FIELDS = {
    "owned": text("bygg_id"),
    "owner_name": text("firma_navn"),
    "owner_orgnr": text("orgnummer"),
    "owner_address": text("firma_adresse"),
    "owner_postcode": text("firma_postnummer"),
    "owner_city": text("firma_sted"),
}
ERP_SOURCES = {
    "department": DEPARTMENT_FIELDS,
    "building": BUILDING_FIELDS,
    "parcel": {"parcel_name": text("navn")},
    "building_owner": OWNER_FIELDS,
}
IMAGE_FIELDS = {"pictured": text("byggNavnId"), "image_link": text("bildearkivLink")}

AREA_MEASURES = {
    "total_area": "physical_area",
    "rented_area": f"IF(kontrakt_id != '{MISSING_ID}', physical_area, 0)",
    "vacant_area": "coalesce(vacant_area, 0)",
    "vacant_market_price": "coalesce(market_price, 0)",
}
# The columns of `properties` exposed in the summary. The rest are specific to individual feeds.
PROPERTY_SUMMARY_COLUMNS = (
    "building_id",
    "has_department",
    "department_name",
    "building_name",
    "parcel_name",
    "owner_id",
    "owner_name",
    "owner_orgnr",
    "facility_id",
    "image_link",
    "total_area",
    "vacant_area",
    "energy_grade",
    "heating_class",
)


def areas(raw_df: DataFrame) -> DataFrame:
    """Parse lettable area records into typed columns."""
    return shred(raw_df, "record", AREA)


def facilities(raw_df: DataFrame) -> DataFrame:
    """Parse facility records into typed columns. ``eiendnr`` lists the buildings each covers."""
    return shred(
        raw_df.withColumnRenamed("record_id", "facility_id"), "record", FACILITY_FIELDS
    )


def compute_area_totals(areas_df: DataFrame) -> DataFrame:
    """Sum the total, rented and vacant area and the vacant area's market price per building."""
    agg_exprs = (
        deterministic_sum(sql).alias(name) for name, sql in AREA_MEASURES.items()
    )
    return areas_df.filter("bygg_id IS NOT NULL").groupBy("bygg_id").agg(*agg_exprs)


def energy_grades(facilities_df: DataFrame, thresholds_df: DataFrame) -> DataFrame:
    """Compute each measured facility's energy grade and heating class. Zero means not measured.

    The grade comes from the lowest threshold at or above the energy use, for the facility's
    scale and category. Facilities that cover the same buildings share their best grade.
    """
    measured_df = facilities_df.filter(
        "eiendnr IS NOT NULL AND (energy_use > 0 OR fossil_share > 0)"
    ).withColumn("category", label_by_keyword("kind", ENERGY_CATEGORIES))
    eligible_grades_df = (
        measured_df.filter("energy_use > 0")
        .join(thresholds_df, ["scale", "category"])
        .filter("threshold >= energy_use")
        .select("eiendnr", "threshold", "grade")
    )
    best_grades_df = first_per_key(
        eligible_grades_df, ["eiendnr"], "threshold", "grade"
    )
    return lookup(measured_df, best_grades_df, "eiendnr").select(
        "facility_id",
        "eiendnr",
        "energy_use",
        "category",
        F.expr(
            f"IF(energy_use != 0, coalesce(grade, '{WORST_GRADE}'), NULL) AS energy_grade"
        ),
        band(F.expr("nullif(fossil_share, 0)"), HEATING_CLASS_LIMITS).alias(
            "heating_class"
        ),
    )


def build_erp_properties(records_df: DataFrame) -> DataFrame:
    """Return one row per polled department or building, with its parcel and first building owner.

    Only buildings get an owner. All `ERP_SOURCES` land in one table and share the building id,
    so a single scan and aggregation replace three joins.
    """
    all_fields = {
        name: field for source in ERP_SOURCES.values() for name, field in source.items()
    }
    building_id = F.expr(
        "IF(entity = 'building_owner', owned, record_id) AS building_id"
    )
    first_record_exprs = (
        F.expr(
            f"min(struct(record_id, {', '.join(names)})) FILTER (WHERE entity = '{s}') AS {s}"
        )
        for s, names in ERP_SOURCES.items()
    )
    return (
        shred(records_df, "record", all_fields)
        .groupBy(building_id)
        .agg(*first_record_exprs)
        .filter("department IS NOT NULL OR building IS NOT NULL")
        .withColumn(
            "building_owner", F.expr("IF(building IS NULL, NULL, building_owner)")
        )
        .selectExpr(
            "building_id",
            "department IS NOT NULL AS has_department",
            "building_owner.record_id AS owner_id",
            *(
                f"{source}.{name}"
                for source, names in ERP_SOURCES.items()
                for name in names
            ),
        )
        .drop("owned")
    )


def get_facility_per_building(
    facilities_df: DataFrame, images_df: DataFrame
) -> DataFrame:
    """Return the first facility that lists each building, with that facility's last valid image.

    Exploding the building list turns a membership test into an equi-join. Links ending in '/'
    point to empty archive folders rather than images, so they are excluded.
    """
    valid_images_df = shred(images_df, "record", IMAGE_FIELDS).filter(
        "NOT endswith(image_link, '/')"
    )
    normalised_images_df = valid_images_df.withColumn("pictured", F.lower("pictured"))
    last_images_df = first_per_key(
        normalised_images_df, ["pictured"], F.desc("record_id")
    ).drop("record_id")
    exploded_df = facilities_df.selectExpr(
        "*", "explode(split(eiendnr, ',')) AS listed"
    ).selectExpr(
        "* EXCEPT (eiendnr, listed)",
        "trim(listed) AS building_id",
        "lower(facility_id) AS pictured",
    )
    first_facility_df = first_per_key(exploded_df, ["building_id"], "facility_id")
    return lookup(first_facility_df, last_images_df, "pictured").drop("pictured")


def properties(
    erp_df: DataFrame,
    building_facilities_df: DataFrame,
    totals_df: DataFrame,
    grades_df: DataFrame,
) -> DataFrame:
    """Join all building attributes. Each side has one row per building, so no join fans out.

    An energy grade applies to a whole facility, so a building only inherits it from a facility
    that covers no other building.
    """
    building_grades_df = first_per_key(
        grades_df, ["eiendnr"], "facility_id"
    ).selectExpr("eiendnr AS building_id", "energy_grade", "heating_class")
    return (
        erp_df.join(building_facilities_df, "building_id", "left")
        .join(
            totals_df.withColumnRenamed("bygg_id", "building_id"), "building_id", "left"
        )
        .join(building_grades_df, "building_id", "left")
    )


def company_regions(companies_df: DataFrame) -> DataFrame:
    """Return the ``region`` of each landlord ``company`` in the code list."""
    keyed_df = companies_df.withColumnRenamed("code", "company")
    return shred(keyed_df, "record", {"region": text("region")})
