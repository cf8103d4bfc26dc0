"""Monthly energy, waste and water totals for the environment profile.

The source has no primary key and resends corrected months. Each series therefore derives a
composite key and keeps only the latest reading per key; amounts are never summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions.keys import joined
from estatehub.operators.joins import union_tagged
from estatehub.operators.ranking import first_per_key_with_count, first_per_key
from estatehub.plans.feed import Feed
from estatehub.plans.staged import open_hub
from estatehub.settings import Settings
from estatehub.sinks.destinations import (
    Table,
    union_branch_view,
    collision_report_table,
    drop_columns_view,
)

SERIES_KEY_COLUMNS = {
    "energy": ("building_id", "meter_id", "mnd", "reading_type", "unit"),
    "adjusted_energy": ("building_id", "reading_type", "unit", "mnd"),
    "customer_energy": (
        "building_id",
        "reading_type",
        "unit",
        "mnd",
        "customer_number",
    ),
    "waste": ("building_id", "meter_id", "mnd", "reading_type", "unit"),
    "water": ("building_id", "mnd"),
}
ENERGY_SERIES = ("energy", "adjusted_energy", "customer_energy")
# Source system values: the unit of temperature readings, the label for waste without a type, and
# the prefix of labels that have no waste code.
TEMPERATURE_UNIT = "C"
UNTYPED_WASTE = "(No chapter)"
UNCODED_WASTE = "(Ingen"
WASTE_CODE_LENGTH = 4

# Per-series filters, applied before deduplication.
_SERIES_FILTERS = {
    "waste": f"reading_type != '{UNTYPED_WASTE}'",
    "water": "building_id IS NOT NULL",
}
_WATER_SOURCE = [
    f"coalesce({name}, '')" for name in ("meter_id", "reading_type", "unit")
]


def _with_reading_id(readings: DataFrame, *series: str) -> DataFrame:
    id_exprs = (
        F.when(F.col("series") == s, joined(*SERIES_KEY_COLUMNS[s], separator="-"))
        for s in series
    )
    return readings.filter(F.col("series").isin(*series)).withColumn(
        "id", F.coalesce(*id_exprs)
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    return first_per_key(readings, ["id", "series"], F.desc("seq")).filter(
        "building_id IS NOT NULL"
    )


def energy(readings: DataFrame) -> DataFrame:
    """Return the latest readings of the three energy series, excluding temperatures and null units."""
    return (
        _deduplicate_readings(_with_reading_id(readings, *ENERGY_SERIES))
        .filter(f"unit != '{TEMPERATURE_UNIT}'")
        .selectExpr("series", "id", "* EXCEPT (series, id, seq)")
    )


def waste(readings: DataFrame) -> DataFrame:
    """Deduplicate waste readings and split labels like ``1111 Matavfall`` into code and description."""
    valid_readings = readings.filter(_SERIES_FILTERS["waste"])
    is_uncoded = f"startswith(reading_type, '{UNCODED_WASTE}')"
    return _deduplicate_readings(_with_reading_id(valid_readings, "waste")).selectExpr(
        "id",
        "building_id",
        "mnd",
        f"IF({is_uncoded}, reading_type, left(reading_type, {WASTE_CODE_LENGTH})) AS type_code",
        f"substring(reading_type, IF({is_uncoded}, 1, {WASTE_CODE_LENGTH + 2})) AS description",
        "amount",
    )


def water(readings: DataFrame) -> DataFrame:
    """Return the latest water reading per building and month.

    The destination key does not include the meter, so ``candidates`` counts the distinct
    combinations of meter, reading type and unit that collide on each key.
    """
    keyed_readings = _with_reading_id(
        readings.filter(_SERIES_FILTERS["water"]), "water"
    )
    latest_per_source = first_per_key(
        keyed_readings, ["id", *map(F.expr, _WATER_SOURCE)], F.desc("seq")
    )
    return first_per_key_with_count(
        latest_per_source, ["id"], F.bitwise_not("seq")
    ).select(
        "id",
        "building_id",
        "meter_id",
        "mnd",
        "reading_type",
        "unit",
        "amount",
        "candidates",
    )


def get_candidate_readings(readings: DataFrame) -> DataFrame:
    """Apply the per-series filters and add the ``id`` and ``source`` deduplication keys.

    A later reading supersedes earlier ones with the same ``series``, ``id`` and ``source``.
    """
    when_clauses = " ".join(
        f"WHEN '{series}' THEN {condition}"
        for series, condition in _SERIES_FILTERS.items()
    )
    source = F.expr(
        f"IF(series = 'water', to_json(array({', '.join(_WATER_SOURCE)})), '')"
    )
    valid_readings = readings.filter(f"CASE series {when_clauses} ELSE true END")
    return _with_reading_id(valid_readings, *SERIES_KEY_COLUMNS).withColumn(
        "source", source
    )


def build_all_series(candidate_readings: DataFrame) -> DataFrame:
    """Union all meter feeds built from `get_candidate_readings` output; missing columns are null."""
    readings = candidate_readings.drop("id", "source")
    waste_and_water = union_tagged(
        "series", {"waste": waste(readings), "water": water(readings)}
    )
    return energy(readings).unionByName(waste_and_water, allowMissingColumns=True)


ENERGY = Feed(
    "energy_consumption_feeds",
    ["series", "id"],
    lambda hub: energy(hub.inputs.table("meter_readings")),
    [
        Table("environment", name, ["id"], union_branch_view("series", name))
        for name in ENERGY_SERIES
    ],
)
WASTE = Feed(
    "waste_consumption_feed",
    ["id"],
    lambda hub: waste(hub.inputs.table("meter_readings")),
    [Table("environment", "waste", ["id"])],
)
WATER = Feed(
    "water_consumption_feed",
    ["id"],
    lambda hub: water(hub.inputs.table("meter_readings")),
    [
        Table("environment", "water", ["id"], drop_columns_view("candidates")),
        collision_report_table("water", ["id"]),
    ],
)


def energy_consumption_feeds(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish monthly energy consumption: per meter, per customer and weather-adjusted."""
    return ENERGY.publish(open_hub(spark, input_dir, settings))


def waste_consumption_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish monthly waste by type."""
    return WASTE.publish(open_hub(spark, input_dir, settings))


def water_consumption_feed(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Publish monthly water consumption per building and report key collisions between meters."""
    return WATER.publish(open_hub(spark, input_dir, settings))
