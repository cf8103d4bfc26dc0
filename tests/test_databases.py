"""Test JDBC sources and sinks against the in-memory Derby database bundled with Spark."""

import uuid

import pytest
from pyspark.sql.types import StructType

from estatehub.feeds.leases import contract_feed_takeover, guarantee_feed
from estatehub.settings import Database
from estatehub.sinks.jdbc import execute
from estatehub.sources import jdbc
from estatehub.sources.configured import SourceTable, configured_poll_sync
from estatehub.sources.inputs import SCHEMAS
from estatehub.sources.polls import warehouse_poll_sync
from tests.support import frame, utc, values


@pytest.fixture
def database():
    return Database(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=2)


def guarantee(amount):
    return {
        "garanti_id": 1,
        "kontrakt_id": "K1",
        "firma_id": "u1",
        "garantibelop": amount,
    }


def test_feed_sync_is_atomic_and_preserves_unmanaged_rows_and_columns(
    site, spark, database
):
    execute(
        spark,
        database,
        'CREATE TABLE guarantees ("id" VARCHAR(9) PRIMARY KEY, "contract_id" VARCHAR(9),'
        ' "amount" DOUBLE CONSTRAINT positive CHECK ("amount" > 0), "note" VARCHAR(9))',
        "INSERT INTO guarantees VALUES ('a', 'old', 9, 'theirs'), ('z', 'old', 9, 'theirs')",
    )
    settings = site.settings(databases={"portal": database})

    def read_target_rows():
        return values(
            jdbc.read_snapshot(spark, database, "guarantees"), "id", "amount", "note"
        )

    site.poll("guarantee", {"a": guarantee(1), "b": guarantee(2)})
    site.run(guarantee_feed, settings)
    after_first_run = [("a", 1, "theirs"), ("b", 2, None), ("z", 9, "theirs")]
    assert read_target_rows() == after_first_run

    site.new_input()
    site.poll("guarantee", {"a": guarantee(None), "c": guarantee(-3)})
    with pytest.raises(Exception, match="POSITIVE"):
        site.run(guarantee_feed, settings)
    assert read_target_rows() == after_first_run

    execute(spark, database, "ALTER TABLE guarantees DROP CONSTRAINT positive")
    site.run(guarantee_feed, settings)
    assert read_target_rows() == [
        ("a", None, "theirs"),
        ("c", -3, None),
        ("z", 9, "theirs"),
    ]


def test_takeover_upserts_only_managed_columns(site, spark, database):
    execute(
        spark,
        database,
        'CREATE TABLE inherited_contracts ("record_id" VARCHAR(600), "kundenummer" VARCHAR(9),'
        ' "kontrakt_navn" VARCHAR(9), "leie" DECIMAL(18, 2), "byggnummer" VARCHAR(9))',
        "INSERT INTO inherited_contracts VALUES ('a', 'old', 'old', 1, 'theirs')",
    )
    long_key = "k" * 500
    site.land(
        "erp_contracts",
        *({"record_id": key, "kundenummer": "7"} for key in ("a", long_key)),
    )
    site.run(contract_feed_takeover, site.settings(databases={"portal": database}))
    target_df = jdbc.read_snapshot(spark, database, "inherited_contracts")
    assert values(target_df) == [
        ("a", "7", None, 0, "theirs"),
        (long_key, "7", None, 0, None),
    ]
    assert (
        "inherited"
        not in site.stored("destinations/portal/inherited_contracts").columns
    )


def test_polls_configured_table_directly_over_jdbc(site, spark, database):
    execute(
        spark,
        database,
        "CREATE TABLE units (n INT, area DOUBLE, extra INT)",
        "INSERT INTO units VALUES (1, 7.9, 0), (2, -1, 0)",
    )
    table = SourceTable(
        "units", "units", "n", "area > 0", "n long, area int", database="erp"
    )
    site.run(
        configured_poll_sync, site.settings(databases={"erp": database}), tables=[table]
    )
    assert values(site.stored("staging/configured/units"), "row_key", "area") == [
        ("1", 7)
    ]


def test_poll_sync_applies_each_landed_snapshot_as_a_run(site, spark, database):
    execute(
        spark,
        database,
        "CREATE TABLE invoices (n INT, id VARCHAR(9), belop DOUBLE)",
        "INSERT INTO invoices VALUES (1, 'a', 1.005), (2, 'b', 2), (NULL, 'c', 3), (9, 'd', -1)",
    )

    def poll_and_sync():
        snapshot_df = jdbc.read_snapshot(
            spark, database, "invoices", where="belop > 0", split_by="n"
        )
        assert snapshot_df.rdd.getNumPartitions() == 2
        conformed_df = jdbc.conform_to_schema(
            snapshot_df, StructType.fromDDL(SCHEMAS["erp_invoices"])
        )
        jdbc.land_snapshot(conformed_df, str(site.input_dir / "erp_invoices.parquet"))
        return values(site.run(warehouse_poll_sync), "id", "run_no", "since_run")

    assert poll_and_sync() == [("a", 1, 1), ("b", 1, 1), ("c", 1, 1)]
    execute(spark, database, "DELETE FROM invoices WHERE id = 'b'")
    assert poll_and_sync() == [("a", 2, 1), ("c", 2, 1)]


def test_conform_to_schema_casts_and_normalizes_values(spark):
    df = frame(
        spark,
        "AT string, N double, extra int",
        ("~t2025-01-01T01:00:00+01:00", -2.9, 1),
        ("0001-01-01T00:00:00", None, 1),
        ("never", 1e30, 1),
    )
    conformed_df = jdbc.conform_to_schema(
        df, StructType.fromDDL("at timestamp, n int, missing string")
    )
    assert values(conformed_df) == [
        (None, None, None),
        (None, None, None),
        (utc("2025-01-01"), -2, None),
    ]
    with pytest.raises(ValueError, match="none of"):
        jdbc.conform_to_schema(df, StructType.fromDDL("other int"))
