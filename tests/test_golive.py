"""Tests for merging seed, polled and webhook data into the staging tables that feeds read."""

import pytest

from estatehub.plans.golive import cutover_to_feeds
from estatehub.plans.refresh import hub_refresh
from estatehub.sources import configured
from estatehub.sources.cutover import legacy_cutover
from estatehub.sources.inputs import MissingInputError
from estatehub.storage.tables import KeyedTable
from tests.support import crash_before, values
from tests.test_legacy import version
from tests.test_polls import land_invoices

DISPLAY_COLUMNS = {
    "contract_feed": "display_name",
    "reminder_feed": "kunde_nummer",
    "ticket_feed": "title",
}


def land_export(site) -> None:
    site.land(
        "legacy_entities",
        version("contract", "K.U", {"s:kundenummer": "C", "s:kontrakt_id": "K"}),
        version(
            "reminder",
            "R",
            {"s:id": "R", "s:purring_nummer": "1", "s:kunde_nummer": "seed"},
        ),
        *(
            version("ticket", key, {"s:TicketId": key, "s:Title": "seed"})
            for key in "12"
        ),
    )


def test_feed_uses_seed_data_until_live_data_is_ingested(site):
    def refresh_and_count() -> list[int]:
        counts = dict(values(site.run(hub_refresh, feeds=list(DISPLAY_COLUMNS))))
        return [counts[feed] for feed in DISPLAY_COLUMNS]

    land_export(site)
    site.poll("vendor", {1: {}})
    site.run(legacy_cutover, datasets=["contract", "reminder", "ticket"])
    assert refresh_and_count() == [1, 1, 2]
    site.land(
        "erp_contracts", *({"record_id": key, "kundenummer": "C"} for key in "abc")
    )
    site.poll("reminder", {"unnumbered": {}})
    site.push("ticket", {1: {"_deleted": True}})
    assert refresh_and_count() == [3, 0, 1]


def test_cutover_writes_only_changed_rows_and_recovers_from_crash(site, monkeypatch):
    land_export(site)
    site.push("ticket", {2: {"Title": "live"}})
    site.poll(
        "reminder", {"N": {"id": "N", "purring_nummer": "2", "kunde_nummer": "live"}}
    )
    with pytest.raises(MissingInputError):
        cutover_to_feeds(site.spark, str(site.input_dir), site.settings())
    assert not site.store_dir.exists()
    with crash_before(
        monkeypatch, KeyedTable, "apply", lambda t, _: t.folder.name == "tickets"
    ):
        site.run(cutover_to_feeds, shown=DISPLAY_COLUMNS)
    for _ in range(2):
        df = site.run(cutover_to_feeds, shown=DISPLAY_COLUMNS).filter(
            "feed != 'contract_feed'"
        )
        assert values(df, "change", "seeded_value", "live_value") == [
            ("delete", "seed", None),
            ("insert", None, "live"),
            ("same", "seed", "seed"),
            ("update", "seed", "live"),
        ]
        tickets_version = site.store.table("destinations/portal/tickets").version
        assert (tickets_version.number, tickets_version.counts) == (2, {"update": 1})


def test_configured_poll_reads_only_new_snapshots(site, monkeypatch):
    def sync_and_get_parsed_runs() -> list[int]:
        parsed_runs.clear()
        site.run(configured.configured_poll_sync, tables=[configured.INVOICES])
        return parsed_runs

    def spy_parse(run, table, df):
        parsed_runs.extend(values(df.select("run_no").distinct()))
        return original_parse(run, table, df)

    parsed_runs = []
    original_parse = configured._parse
    monkeypatch.setattr(configured, "_parse", spy_parse)
    land_invoices(site, 1, "ab")
    assert sync_and_get_parsed_runs() == [1] and sync_and_get_parsed_runs() == []
    land_invoices(site, 2, "b")
    assert sync_and_get_parsed_runs() == [2]
    land_invoices(site, 2, "c")
    assert sync_and_get_parsed_runs() == [1, 2]
    assert values(site.stored("staging/configured/invoices"), "id") == ["b", "c"]
    parsed_runs.clear()
    site.run(hub_refresh, feeds=["invoice_feed"])
    assert parsed_runs == [] and [
        path.name for path in site.store_dir.glob("staging/*")
    ] == ["configured"]
