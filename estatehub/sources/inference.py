"""Schema inference for polled sources that have no staging table yet."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from estatehub.functions.fields import raw, shred
from estatehub.settings import Settings
from estatehub.storage.store import Store
from estatehub.workspace import Workspace

_SPARK_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}


def inferred_columns(polled_entities: DataFrame) -> DataFrame:
    """Return the type, non-null count and type conflict count per entity and top-level field.

    The type comes from the first non-null value by record id. Nested values are treated as strings.
    """
    value_types = (
        shred(
            polled_entities,
            "record",
            {"members": raw(data_type="map<string, variant>")},
        )
        .selectExpr(
            "entity", "record_id", "explode_outer(members) AS (column_name, value)"
        )
        .filter("column_name IS NOT NULL")
        .withColumn("kind", F.schema_of_variant("value"))
    )
    column_type = """
        CASE WHEN kind IS NULL OR kind = 'VOID' THEN NULL
             WHEN kind = 'BIGINT' THEN 'bigint'
             WHEN kind = 'BOOLEAN' THEN 'boolean'
             WHEN kind = 'DOUBLE' OR startswith(kind, 'DECIMAL') THEN 'double'
             ELSE 'string' END AS type
    """
    type_counts = value_types.groupBy("entity", "column_name", F.expr(column_type)).agg(
        F.expr("count(*) AS records"), F.expr("min(record_id) AS first_id")
    )
    non_null_filter = "FILTER (WHERE type IS NOT NULL)"
    return (
        type_counts.groupBy("entity", "column_name")
        .agg(
            F.expr(
                f"min_by(struct(type, records), first_id) {non_null_filter} AS decided"
            ),
            F.expr(f"coalesce(sum(records) {non_null_filter}, 0) AS filled"),
        )
        .selectExpr(
            "entity",
            "column_name",
            "coalesce(decided.type, 'string') AS column_type",
            "filled",
            "filled - coalesce(decided.records, 0) AS conflicts",
        )
    )


def _build_struct_fields(columns: Sequence[tuple[str, str]]) -> list[StructField]:
    """Build a field per (name, type) pair, storing the original name as ``source_name`` metadata.

    Spark column names are case-insensitive, so colliding names after the first get a numeric suffix.
    """
    source_names = {name.lower() for name, _ in columns}
    used_names = set()
    fields = []
    for name, type_name in columns:
        suffixed = (
            f"{name}_{n}"
            for n in itertools.count(2)
            if f"{name}_{n}".lower() not in source_names
        )
        unique_name = next(
            n for n in itertools.chain([name], suffixed) if n.lower() not in used_names
        )
        used_names.add(unique_name.lower())
        fields.append(
            StructField(
                unique_name, _SPARK_TYPES[type_name], metadata={"source_name": name}
            )
        )
    return fields


def create_missing_tables(store: Store, columns: DataFrame) -> None:
    """Create an empty table under ``staging/inferred`` for each entity that has none."""
    sorted_columns = F.expr(
        "sort_array(collect_list(struct(column_name, column_type)))"
    )
    for entity, fields in (
        columns.groupBy("entity").agg(sorted_columns).toLocalIterator()
    ):
        schema = StructType(_build_struct_fields(fields))
        store.table(f"staging/inferred/table={quote(entity, safe='')}").create(schema)


def infer_poll_schema(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Infer the schema of every polled entity and create any missing tables."""
    run = Workspace(spark, input_dir, settings)
    columns = inferred_columns(run.inputs.table("polled_entities"))
    catalog = run.store.table("state/inferred_columns").replace(columns).read()
    create_missing_tables(run.store, catalog)
    return catalog
