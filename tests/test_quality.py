"""Test data quality constraints and golden file checks."""

import json

from estatehub import specification
from estatehub.cli import main
from estatehub.feeds import billing
from estatehub.plans import catalog
from estatehub.quality import constraints, golden
from tests.brute_force import as_sent
from tests.support import run_reference_sql, values


def test_every_constraint_reports_status_and_nulls_violate_only_not_null(site):
    numbers = {"a": "1", "b": "1", "c": "2", "d": None, "e": None}
    site.land(
        "erp_contracts",
        *({"record_id": k, "kundenummer": v} for k, v in numbers.items()),
    )
    site.poll("customer", {"1": {}})
    column_spec = ("erp_contracts", "record_id", "kundenummer")
    rules = [
        constraints.NotNull("filled", *column_spec),
        constraints.Unique("once", *column_spec),
        constraints.AcceptedValues("known", *column_spec, ["1", "2"]),
        constraints.Relationship(
            "exists", *column_spec, "erp_customers", "kundenummer"
        ),
    ]
    assert values(site.run(constraints.constraint_checks, rules=rules)) == [
        ("exists", "c", "2"),
        ("filled", "d", None),
        ("filled", "e", None),
        ("once", "a", "1"),
        ("once", "b", "1"),
    ]
    results = sorted(site.report("constraints"))
    assert results == ["exists;1;fail", "filled;2;fail", "known;0;pass", "once;2;fail"]


def test_golden_check_passes_only_when_file_exists_is_non_empty_and_matches(site):
    site.list_codes("company", {"U1": {"navn": "Utleie AS"}})
    site.list_codes("ticket_status", {"1": {"name": "Ny"}, "2": {"name": "Løst"}})
    expected = {
        "company": [{"#id": "U1", "id": "U1", "NAVN": "Utleie AS"}],
        "ticket_status": [{"#id": "1", "id": "1", "name": "Gammel"}],
        "target": [],
    }
    (site.input_dir / "expected").mkdir()
    for feed, rows in expected.items():
        (site.input_dir / "expected" / f"{feed}.jsonl").write_text(
            "\n".join(map(json.dumps, rows))
        )
    result_df = site.run(golden.golden_output_check, feeds=[*expected, "cost_category"])
    assert values(result_df, "feed", "status", "actual_only", "field_diffs") == [
        ("company", "PASS", 0, 0),
        ("cost_category", "MISSING", 0, 0),
        ("target", "EMPTY", 0, 0),
        ("ticket_status", "FAIL", 1, 1),
    ]
    assert site.report("golden/differences") == ["ticket_status;1;name;value;Ny;Gammel"]


def test_feeds_match_reference_golden_files_until_business_rule_changes(
    spark, data_dir, tmp_path, monkeypatch
):
    def get_statuses(*feeds):
        result_df = golden.golden_output_check(
            spark, str(sample_dir), None, str(tmp_path), feeds
        )
        return dict(values(result_df, "feed", "status"))

    sample_dir = data_dir / "sf0.001"
    expected_statuses = {}
    for name in filter(specification.has, catalog.FEEDS):
        rows = run_reference_sql(name, sample_dir).to_pylist()
        for row in rows:
            key_parts = (row[column] for column in catalog.FEEDS[name].key)
            row["#id"] = ":".join(
                "" if part is None else str(part) for part in key_parts
            )
        lines = (json.dumps(row, default=as_sent) for row in rows)
        (tmp_path / f"{name}.jsonl").write_text("\n".join(lines))
        expected_statuses[name] = "PASS" if rows else "EMPTY"
    assert get_statuses(*expected_statuses) == expected_statuses
    monkeypatch.setattr(billing, "INVOICE_HORIZON", "2025-06-01 00:00:00")
    assert get_statuses("invoice_feed") == {"invoice_feed": "FAIL"}


def test_golden_check_applies_tolerance_to_floats_but_not_ids(site):
    site.poll("sale", {1: {"contactId": 50_000_001, "amount": 0.30000001}})
    row = {"contact_id": 50_000_001, "amount": 0.3}
    expected = [
        row
        | {"#id": "manager:1", "feed": "manager", "id": "1", "contact_id": 50_000_002},
        row | {"#id": "portal:1:crm-sale", "feed": "portal", "id": "1:crm-sale"},
    ]
    (site.input_dir / "sale_feeds.jsonl").write_text(
        "\n".join(map(json.dumps, expected))
    )
    site.run(
        golden.golden_output_check,
        expected_dir=str(site.input_dir),
        feeds=["sale_feeds"],
    )
    assert site.report("golden/differences") == [
        "sale_feeds;manager:1;contact_id;value;50000001;50000002"
    ]


def test_golden_command_drafts_files_and_fails_when_output_changes(
    spark, data_dir, tmp_path
):
    def run_golden(scale, *extra_args):
        options = ["--input", str(data_dir / scale), "--expected", str(tmp_path)]
        return main(["golden", *options, "--feed", "contract_feed", *extra_args])

    assert run_golden("sf0.001") == 1
    assert run_golden("sf0.001", "--draft") == 0
    assert run_golden("sf0.001") == 0
    assert run_golden("sf0.01") == 1
