"""Test syncing tables from full snapshots. The malformed pages are synthetic test data."""

import dataclasses
import itertools
import random

import pytest
from pyspark.sql import functions as F

from estatehub.functions.keys import first_non_empty
from estatehub.sources import configured, polls, snapshots
from estatehub.sources.inference import infer_poll_schema
from estatehub.storage.tables import KeyedTable
from estatehub.workspace import Workspace
from tests.support import crash_before, values

SEQ = itertools.count()


def land_invoices(site, run_no, ids):
    site.land(
        "erp_invoices",
        *({"seq": next(SEQ), "run_no": run_no, "id": key} for key in ids),
    )


def apply_runs_sequentially(runs):
    """Apply the runs in order and return the expected table, as {id: since_run}, and report."""
    table, report = {}, []
    for run_no, ids in runs.items():
        valid_ids = set(filter(None, ids))
        before, table = (
            table,
            {key: table.get(key, run_no) for key in valid_ids} or table,
        )
        changes = (
            valid_ids - set(before),
            valid_ids & set(before),
            set(before) - set(table),
        )
        errors = sum(not key for key in ids)
        report.append(
            (run_no, len(ids), errors, *map(len, changes), bool(valid_ids), len(table))
        )
    return table, report


@pytest.mark.parametrize("sync_after", [(), (0, 6, 9)], ids=["at once", "in steps"])
def test_sync_matches_applying_runs_sequentially(site, sync_after):
    rng = random.Random(11)
    runs = {3 * n: rng.choices([None, "", *"abcdefgh"], k=12) for n in range(7)}
    runs[0] = runs[9] = runs[18] = [None, ""]
    for run_no, ids in runs.items():
        land_invoices(site, run_no, ids)
        if run_no in sync_after:
            site.run(polls.warehouse_poll_sync)
    table, report = apply_runs_sequentially(runs)
    for _ in range(2):
        assert (
            dict(values(site.run(polls.warehouse_poll_sync), "id", "since_run"))
            == table
        )
    assert values(site.stored("logs/polls/invoices").drop("held_back")) == report
    assert values(site.run(polls.warehouse_poll_report)) == report
    quarantined_df = site.stored("quarantine/invoices")
    assert quarantined_df.count() == sum(row[2] for row in report)


def test_crash_before_commit_leaves_table_unchanged(site, monkeypatch):
    land_invoices(site, 1, "ab")
    site.run(polls.warehouse_poll_sync)
    land_invoices(site, 2, ["b", "c", None])
    with crash_before(monkeypatch, KeyedTable, "commit_content"):
        site.run(polls.warehouse_poll_sync)
    assert values(site.stored("staging/invoices"), "id") == ["a", "b"]
    assert values(site.run(polls.warehouse_poll_sync), "id") == ["b", "c"]
    assert site.stored("quarantine/invoices").count() == 1


def test_partial_poll_with_new_column_preserves_existing_rows(site, spark):
    land_invoices(site, 1, "ab")
    site.run(polls.warehouse_poll_sync)
    land_invoices(site, 2, "b")
    evolved_poll = dataclasses.replace(
        polls.INVOICES,
        parse=lambda raw_df: polls.INVOICES.parse(raw_df).selectExpr(
            "*", "'new' AS extra"
        ),
        full_snapshots=False,
    )
    df = snapshots.sync(
        Workspace(spark, str(site.input_dir), site.settings()), evolved_poll
    )
    assert values(df, "id", "run_no", "extra") == [("a", 1, None), ("b", 2, "new")]


def test_filtered_poll_writes_to_separate_table(site):
    land_invoices(site, 1, "abx")
    site.run(polls.warehouse_poll_sync)
    assert values(site.run(polls.warehouse_poll_sync, where="id != 'x'"), "id") == [
        "a",
        "b",
    ]
    assert values(site.stored("staging/invoices"), "id") == ["a", "b", "x"]


LANDING_FUNCTIONS = {
    "invoices": land_invoices,
    "service_agreements": lambda site, run_no, key: site.respond(
        "service_agreements", run_no, [{"byggId": key}]
    ),
    "facility_vendors": lambda site, run_no, key: site.respond(
        "facility_vendors", run_no, {"items": [{"data": {"companyId": key}}]}
    ),
    "task_definitions": lambda site, run_no, key: site.respond(
        "process_definitions", run_no, [{"id": key, "tasks": [{}]}]
    ),
}


@pytest.mark.parametrize("table", LANDING_FUNCTIONS)
def test_run_split_across_batches_is_fully_applied(site, table):
    for batch in ([(1, "a"), (1, "b"), (1, "c"), (2, "a")], [(2, "b")]):
        for run_no, key in batch:
            LANDING_FUNCTIONS[table](site, run_no, key)
        df = site.run(polls.warehouse_poll_sync, table=table)
    assert values(df, f"left({polls.POLLS[table].key}, 1)", "since_run") == [
        ("a", 1),
        ("b", 1),
    ]


def test_configured_sync_applies_per_table_rules_and_isolates_failures(site):
    tables = [
        configured.SourceTable("mirror", "erp_invoices", "upper(id)"),
        configured.SourceTable(
            "archive", "erp_invoices", "id", "id != 'c'", deletes=False
        ),
    ]
    land_invoices(site, 1, ["a", "b", None])
    invalid_table = configured.SourceTable("broken", "erp_invoices", "no_such_column")
    with pytest.raises(ExceptionGroup):
        site.run(configured.configured_poll_sync, tables=[invalid_table, *tables])
    assert sorted(site.report("configured_polls")) == [
        "archive;2;0;0;",
        "broken;;;;AnalysisException",
        "mirror;2;1;0;",
    ]
    land_invoices(site, 2, "bc")
    for report in (
        ["archive;1;0;0;", "mirror;2;1;1;"],
        ["archive;0;0;0;", "mirror;0;1;0;"],
    ):
        df = site.run(configured.configured_poll_sync, tables=tables)
        assert values(df, "row_key") == ["B", "C", "a", "b"]
        assert sorted(site.report("configured_polls")) == report
    assert site.stored("quarantine/configured/mirror").count() == 1


def test_array_responses_are_conformed_and_truncated_page_invalidates_run(site):
    site.respond("service_agreements", 1, [{"byggId": "gone", "id": 1}])
    site.respond(
        "service_agreements",
        2,
        [{"byggId": "B", "id": 7, "navn": "early"}, '{"id": 8}', {"id": "unknown"}],
        [
            {"BYGGID": "B", "ID": "7.9", "NAVN": "late", "navn": "ignored"},
            {"navn": "keyless"},
        ],
    )
    site.respond("service_agreements", 3, [{"byggId": "void", "id": 1}], '[{"id": 2')
    site.respond("service_agreements", 4, [])
    actual = values(site.run(polls.rest_poll_sync), "record_id", "navn", "run_no")
    assert actual == [("B_7", "late", 2), ("_", "keyless", 2)]
    assert values(site.stored("quarantine/service_agreements"), "problem", "raw") == [
        ("bad_value", '{"id":"unknown"}'),
        ("unreadable_page", '[{"id": 2'),
    ]


def test_paginated_run_with_errors_upserts_but_skips_deletes(site):
    def make_page(*ids):
        return {
            "items": [{"data": "none"}, *({"data": {"companyId": key}} for key in ids)]
        }

    site.respond("facility_vendors", 1, make_page("old"))
    site.respond("facility_vendors", 2, make_page("a"), make_page("b"))
    site.respond("facility_vendors", 3, make_page("c", ""))
    assert values(site.run(polls.paged_poll_sync), "company_id") == ["a", "b", "c"]
    log = values(
        site.stored("logs/polls/facility_vendors"), "run_no", "deleted", "held_back"
    )
    assert log == [(1, 0, None), (2, 1, None), (3, 0, "row_errors")]


def test_child_poll_handles_parent_with_many_children(site):
    tasks = [{"id": n} for n in range(30_000)]
    site.respond(
        "process_definitions", 1, [{"id": "p", "tasks": tasks}, {"tasks": "none"}]
    )
    assert site.run(polls.child_poll_sync).count() == len(tasks)


def test_schema_inference_creates_missing_tables_and_preserves_existing_ones(site):
    site.poll(
        "thing",
        {"10": {"n": 1, "N": 2, "v": None}, "9": {"n": 1.5, "on": True}, "x": "[1]"},
    )
    assert values(site.run(infer_poll_schema).drop("entity")) == [
        ("N", "bigint", 1, 0),
        ("n", "bigint", 2, 1),
        ("on", "boolean", 1, 0),
        ("v", "string", 0, 0),
    ]
    site.poll("thing", {"0": {"n": "text", "later": 1}})
    site.run(infer_poll_schema)
    df = site.stored("staging/inferred/table=thing")
    assert dict(df.dtypes) == {
        "N": "bigint",
        "n_2": "bigint",
        "on": "boolean",
        "v": "string",
    }
    assert df.schema["n_2"].metadata == {"source_name": "n"}


def test_schema_inference_handles_wide_entities(site):
    site.poll("wide", {1: {f"c{n}": n for n in range(2000)}})
    site.run(infer_poll_schema)
    assert len(site.stored("staging/inferred/table=wide").columns) == 2000


def test_key_collisions_are_detected_per_run_and_ignore_nulls(site):
    land_invoices(site, 1, ["a", "A", "", None])
    land_invoices(site, 2, ["a"])
    df = site.run(
        polls.derive_row_keys, rules={"folded": first_non_empty(F.lower("id"))}
    )
    assert values(df.drop("seq")) == [
        *[(1, None, False)] * 2,
        *[(1, "a", True)] * 2,
        (2, "a", False),
    ]
