"""Read full snapshots of relational tables and land them as numbered poll runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, StructType, TimestampType

from estatehub.settings import Database
from estatehub.storage.folders import Folder


def read_snapshot(
    spark: SparkSession,
    database: Database,
    table: str,
    where: str | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Read all rows of a table that match `where`, which Spark pushes down to the database.

    If `split_by` names an integer column, the read is range-partitioned over parallel connections.
    """
    properties = dict(database.properties)
    rows = spark.read.jdbc(database.url, table, properties=properties)
    if split_by:
        bounds_sql = f"(SELECT MIN({split_by}) AS low, MAX({split_by}) AS high FROM {table}) bounds"
        low, high = spark.read.jdbc(
            database.url, bounds_sql, properties=properties
        ).first()
        if low is not None:
            partition_args = (split_by, low, high, database.connections)
            rows = spark.read.jdbc(
                database.url, table, *partition_args, properties=properties
            )
    return rows.filter(where) if where else rows


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast rows to a staging table's schema.

    Column names match case-insensitively, extra columns are dropped and missing ones are null.
    Values that fail to cast and timestamps in year 1 become null. Casts to integer types truncate
    toward zero.
    """
    source_fields = {
        field.name.lower(): field for field in reversed(rows.schema.fields)
    }
    if not any(field.name.lower() in source_fields for field in schema):
        raise ValueError(f"none of {rows.columns} is a column of the table")

    def cast_column(name: str, target_type: DataType) -> Column:
        source = source_fields.get(name.lower())
        if source is None:
            return F.lit(None).cast(target_type)
        return _normalize_value(F.col(f"`{source.name}`"), source.dataType, target_type)

    return rows.select(
        *(cast_column(field.name, field.dataType).alias(field.name) for field in schema)
    )


def _normalize_value(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    if isinstance(target_type, TimestampType | DateType):
        if isinstance(source_type, StringType):
            value = F.regexp_replace(value, "^~t", "")
        timestamp = value.try_cast("timestamp")
        return F.when(F.year(timestamp) > 1, timestamp).cast(target_type)
    return value.try_cast(target_type)


def land_snapshot(rows: DataFrame, landing_dir: str) -> int:
    """Write a snapshot to a landing folder as the next ``run_no``, and return that number.

    The run becomes visible only once complete, since rows missing from a partial snapshot would be
    treated as deletes. ``seq`` records the row order.
    """
    landing = Folder(rows.sparkSession, landing_dir)
    run_no = (landing.last_number() or 0) + 1
    temp_dir = landing.new_child("_draft")
    rows.drop("run_no").withColumn(
        "seq", F.monotonically_increasing_id()
    ).write.parquet(temp_dir.path)
    temp_dir.move_to(landing / f"run_no={run_no:09}")
    return run_no
