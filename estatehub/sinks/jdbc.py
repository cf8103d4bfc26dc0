"""Atomically apply upserts and deletes to a relational table over JDBC.

Executors load the changes into a staging table over a few connections. A single database
transaction then deletes, updates and inserts, so a retried task cannot leave a partial write.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from estatehub.settings import Database
from estatehub.storage.tables import CHANGE_COLUMN


def merge(
    database: Database, target_table: str, changes_df: DataFrame, key: Sequence[str]
) -> None:
    """Apply the output of `KeyedTable.changes_since` to an existing table.

    The merge is idempotent. Target columns missing from `changes_df` keep their values.
    """
    spark = changes_df.sparkSession
    staging_table = f"hub_changes_{uuid.uuid4().hex[:16]}"
    staging_df = changes_df.selectExpr(
        f"* EXCEPT ({CHANGE_COLUMN})", f"int({CHANGE_COLUMN} = 'delete') AS hub_delete"
    )
    string_keys = [
        name for name in key if isinstance(staging_df.schema[name].dataType, StringType)
    ]
    writer = staging_df.repartition(database.connections, *key).write
    if string_keys:
        # Some databases map strings to a LOB type, which they can neither compare nor index.
        max_lengths = staging_df.selectExpr(
            *(f"max(octet_length(`{name}`))" for name in string_keys)
        ).first()
        column_types = ", ".join(
            f"`{name}` VARCHAR({n or 1})" for name, n in zip(string_keys, max_lengths)
        )
        writer = writer.option("createTableColumnTypes", column_types)
    quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
        database.url
    ).quoteIdentifier
    try:
        writer.jdbc(database.url, staging_table, properties=dict(database.properties))
        # If a retried task loaded duplicate rows, the unique index fails before the target changes.
        index_sql = f"CREATE UNIQUE INDEX {staging_table}_key ON {staging_table} ({', '.join(map(quote, key))})"
        execute(spark, database, index_sql)
        execute(
            spark,
            database,
            *_build_merge_statements(
                target_table, staging_table, staging_df.columns[:-1], key, quote
            ),
        )
    finally:
        with suppress(Py4JJavaError):
            execute(spark, database, f"DROP TABLE {staging_table}")


def _build_merge_statements(
    target_table: str,
    staging_table: str,
    columns: Sequence[str],
    key: Sequence[str],
    quote: Callable[[str], str],
) -> list[str]:
    """Build DELETE, UPDATE and INSERT statements, since not every database supports MERGE."""
    join_condition = " AND ".join(
        f"w.{quote(name)} = {target_table}.{quote(name)}" for name in key
    )
    match_clause = f"FROM {staging_table} w WHERE {join_condition}"
    is_delete = f"w.{quote('hub_delete')}"
    column_list = ", ".join(map(quote, columns))
    value_columns = [quote(name) for name in columns if name not in key]
    assignments = ", ".join(
        f"{name} = (SELECT w.{name} {match_clause})" for name in value_columns
    )
    return [
        f"DELETE FROM {target_table} WHERE EXISTS (SELECT 1 {match_clause} AND {is_delete} = 1)",
        *(
            [
                f"UPDATE {target_table} SET {assignments} WHERE EXISTS (SELECT 1 {match_clause})"
            ]
            if value_columns
            else []
        ),
        f"INSERT INTO {target_table} ({column_list}) SELECT {column_list} FROM {staging_table} w WHERE {is_delete} = 0"
        f" AND NOT EXISTS (SELECT 1 FROM {target_table} WHERE {join_condition})",
    ]


def execute(spark: SparkSession, database: Database, *statements: str) -> None:
    """Run SQL statements in a single transaction."""
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        connection.setAutoCommit(False)
        for sql in statements:
            connection.createStatement().executeUpdate(sql)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()
