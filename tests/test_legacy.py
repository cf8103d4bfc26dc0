"""Tests for backfilling from the legacy hub's export and checking parity against it."""

import itertools
from decimal import Decimal

import pytest

from estatehub.feeds.leases import contract_feed_takeover
from estatehub.functions.fields import number, text
from estatehub.plans.refresh import hub_refresh
from estatehub.quality import migration
from estatehub.quality.feeds import FeedComparison, feed_parity
from estatehub.sources import cutover, legacy
from estatehub.workspace import Workspace
from tests.support import as_json, utc, values

UPDATE_NO = itertools.count()


def version(dataset, entity_id, entity, at="2024-01-01", deleted=False):
    return {
        "update_no": next(UPDATE_NO),
        "exported_at": utc("2025-01-01"),
        "dataset": dataset,
        "entity_id": entity_id,
        "version_at": at and utc(at),
        "deleted": deleted,
        "entity": as_json(entity),
    }


def test_backfill_applies_filter_renames_computed_columns_and_key_in_order(site):
    site.land(
        "legacy_entities",
        version("unit", "1", {"s:code": "a", "s:AREA": "~f2.5", "s:spare": 1}),
        version("unit", "1", {"s:code": "tied but later"}),
        version("unit", "1", {"s:code": "undated"}, at=None),
        version("unit", "1", {}, at="2024-06-01", deleted=True),
        version("unit", "2", {"s:code": "b", "s:area": 0}),
    )
    backfill = legacy.Backfill(
        "unit",
        {"code": text(), "area": number()},
        where="area > 0",
        renames={"area": "m2"},
        computed={"label": "upper(code) || m2"},
        key="'unit-' || label",
    )
    result_df = legacy.run_backfill(site.run(Workspace), backfill, "units")
    assert values(result_df) == [("unit-A2.5", "a", 2.5, "A2.5")]
    assert site.report("dropped_fields/units") == ["spare;1"]


def test_rekeyed_dataset_keeps_last_entity_per_key(site):
    cities = {"a": "Vik", "b": "Nes"}
    entities = (
        version("customer", k, {"s:kundenummer": 7, "s:by": v})
        for k, v in cities.items()
    )
    site.land("legacy_entities", *entities, version("customer", "c", {}))
    site.run(legacy.legacy_backfill_flat, dataset="customer", target="old_customers")
    assert values(site.stored("staging/old_customers"), "record_id", "city") == [
        ("7", "Nes")
    ]


def test_backfill_aborts_on_missing_key_and_webhooks_take_precedence(site):
    tickets = (
        version("ticket", f"t{n}", {"s:TicketId": n, "s:Title": "old"}) for n in (1, 2)
    )
    site.land("legacy_entities", *tickets)
    site.run(legacy.legacy_backfill_payloads)
    site.land("legacy_entities", *(version("ticket", f"x{n}", {}) for n in range(5)))
    result_df = site.run(legacy.legacy_backfill_payloads)
    assert values(result_df) == [("ticket", None, "aborted", 5, None, None)]
    assert values(site.stored("quarantine/legacy_payloads"), "sample_ids") == [
        ["x0", "x1", "x2"]
    ]

    site.push("ticket", {2: {"Title": "new"}})
    site.run(hub_refresh, feeds=["ticket_feed"])
    delivered = values(
        site.stored("destinations/portal/tickets"), "external_id", "title"
    )
    assert delivered == [("1:crm-ticket", "old"), ("2:crm-ticket", "new")]


def test_parity_detects_value_differences_and_ignores_formatting(site):
    lease = {
        "kontrakt_navn": "Gård",
        "leie": Decimal("100.00"),
        "gyldig_til": utc("2030-01-01"),
    }
    equivalent = {
        "s:Kontrakt_Navn": "Ga\u030ard",
        "s:leie": "~f100.00001",
        "s:gyldig_til": "~t2030-01-01T01:00:00.9+01:00",
        "s:created": "whenever",
        "_hash": "f00",
    }
    lease["felleskost"], equivalent["s:felleskost"] = Decimal(5), "5.00"
    drifted = equivalent | {
        "s:leie": "~f100.01",
        "s:gyldig_til": None,
        "s:byggnummer": "",
    }
    site.land(
        "erp_contracts", lease | {"record_id": "same"}, lease | {"record_id": "drift"}
    )
    site.poll("customer", {"a": {"navn": "x"}})
    site.poll("guarantee", {"g": {}})
    site.land(
        "legacy_entities",
        version("contract", "same", equivalent),
        version("contract", "drift", drifted),
        version("customer", "A", {"s:navn": "x"}),
    )
    assert values(site.run(migration.value_parity), "id", "field", "kind") == [
        ("drift", "byggnummer", "hub_null"),
        ("drift", "gyldig_til", "legacy_null"),
        ("drift", "leie", "value"),
    ]
    assert values(site.run(migration.parity_report), "dataset", "status") == [
        ("contract", "DIFFERENCES"),
        ("customer", "ID_MISMATCH"),
        ("guarantee", "LEGACY_EMPTY"),
        ("reminder", "HUB_EMPTY"),
    ]
    assert site.report("parity/summary")[0] == "contract;2;2;2;0;0;1;3;DIFFERENCES"
    assert len(site.report("parity/differences")) == 3
    unmatched = sorted(site.report("parity/unmatched_ids"))
    assert unmatched[:2] == ["customer;A;legacy_only", "customer;a;hub_only"]


def test_duplicate_keys_are_reported_instead_of_compared(site):
    site.land(
        "erp_contracts", *({"record_id": key, "kontrakt_id": "K1"} for key in "ab")
    )
    site.land("legacy_entities", version("contract", "K1", {"s:leie": 5}))
    site.poll("reminder", {key: {"Nr": 7} for key in "ab"})
    keys = {"contract": ["kontrakt_id"], "reminder": ["nr"]}
    assert values(site.run(migration.value_parity, keys=keys)) == []
    assert sorted(site.report("parity/repeated_keys")) == [
        "contract;K1;2;1",
        "reminder;7;2;0",
    ]


@pytest.mark.parametrize("depth", [2000, 30_000])
def test_extracts_leaf_values_from_deeply_nested_entities(site, depth):
    nested_json = '{"s:a": [' * depth + '"~f1.5"' + "]}" * depth
    site.land(
        "legacy_entities",
        version("deep", "1", nested_json),
        version("deep", "2", nested_json[:-1]),
    )
    leaves_df = site.run(legacy.legacy_clean_values)
    assert values(leaves_df, "entity_id", "path", "number_value") == [
        ("1", "/a/0" * depth, 1.5)
    ]


def test_feed_parity_joins_on_configured_key_and_reports_skipped_feeds(site):
    site.poll(
        "user_role", {1: {"BrukerId": "a", "Rolle": "x"}, 2: {"BrukerId": "b"}, 3: {}}
    )
    site.land("legacy_entities", version("role", "r", {"s:BRUKER": "a", "s:role": "y"}))
    comparisons = [
        FeedComparison("invoice_feed", "invoice", ["id"]),
        FeedComparison("contract_feed", "role", ["nope"]),
        FeedComparison(
            "user_role_feed", "role", ["user_key"], {"user_key": "bruker"}, ["created"]
        ),
    ]
    assert values(site.run(feed_parity, comparisons=comparisons).drop("feed")) == [
        ("a", "role", "value"),
        ("a", "role_id", "legacy_null"),
        ("b", None, "hub_only"),
    ]
    assert len(site.report("parity/skipped_feeds")) == 2
    assert not (site.store_dir / "destinations").exists()


def test_cutover_seeds_once_unless_forced_and_dry_run_writes_nothing(site):
    def run_cutover(**options):
        df = site.run(cutover.legacy_cutover, datasets=["ticket"], **options)
        return values(df, "row_key", "state", "final_value")

    site.land(
        "legacy_entities", version("ticket", "a", {"s:TicketId": 1, "s:Title": "old"})
    )
    site.push("ticket", {2: {"title": "live"}})
    initial_rows = [("1", "seeded", "old"), ("2", "added", "live")]
    assert run_cutover(dry_run=True) == initial_rows and not site.store_dir.exists()
    run_cutover()
    site.land("legacy_entities", version("ticket", "b", {"s:TicketId": 2}))
    assert run_cutover() == initial_rows
    assert run_cutover(force=True) == [initial_rows[0], ("2", "replaced", "live")]


def test_count_parity_uses_closest_count_and_sorts_by_severity(site):
    site.poll("guarantee", {n: {"garanti_id": n if n < 2 else None} for n in range(9)})
    site.poll("reminder", {n: {"purring_nummer": "1"} for n in range(6)})
    site.land(
        "legacy_entities",
        *(version("guarantee", str(n), {}) for n in range(3)),
        version("reminder", "gone", {}, deleted=True),
        version("contract", "unlet", {"s:kundenummer": None}),
    )
    site.run(migration.feed_count_parity)
    assert site.report("parity/feed_counts") == [
        "reminder;6;6;0;6;MISMATCH;1",
        "guarantee;9;2;3;-1;WARN;2",
        "contract;0;0;0;0;OK;3",
        "customer;0;0;;;SKIPPED;4",
        "invoice;0;0;;;SKIPPED;5",
    ]


def test_takeover_upserts_only_feed_columns_and_is_idempotent(site):
    old = {"s:kundenummer": "old", "s:kontrakt_navn": "old", "s:byggnummer": "B"}
    site.land(
        "legacy_entities", version("contract", "K", old), version("contract", "k", old)
    )
    site.land(
        "erp_contracts", *({"record_id": key, "kundenummer": "C"} for key in ("K", "N"))
    )
    paused_df = site.run(
        contract_feed_takeover, site.settings(paused=frozenset({"portal"}))
    )
    assert values(paused_df, "action") == ["untouched", "untouched"]
    for _ in range(2):
        assert values(site.run(contract_feed_takeover)) == [
            ("K", "updated", "C", None, 0, "B"),
            ("N", "inserted", "C", None, 0, None),
            ("k", "untouched", "old", "old", None, "B"),
        ]
        assert (
            site.store.table("destinations/portal/inherited_contracts").version.number
            == 2
        )
