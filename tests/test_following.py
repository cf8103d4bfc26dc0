"""Tests that an incremental refresh matches a full refresh and touches only affected keys."""

import shutil
from unittest.mock import patch

import pytest

from estatehub import session
from estatehub.feeds.tickets import ticket_feed
from estatehub.operators import joins
from estatehub.plans import catalog
from estatehub.plans.following import Follows, find_affected_keys, stamp
from estatehub.plans.hub import Hub
from estatehub.plans.refresh import hub_refresh, refresh_changes
from estatehub.sources.inputs import SCHEMAS
from estatehub.storage.tables import CHANGE_COLUMN, KeyedTable
from tests.support import (
    Site,
    assert_same_rows,
    crash_before,
    collect_dicts,
    frame,
    read_input,
    spark_settings,
    run_reference_sql,
    values,
)

INCREMENTAL_FEEDS = [feed for feed in catalog.FEEDS.values() if feed.follows]


def row_changes(feed, before: list[dict], after: list[dict]):
    old, new = (
        {":".join(str(row[name]) for name in feed.key): row for row in rows}
        for rows in (before, after)
    )
    for key in (key for key in old | new if old.get(key) != new.get(key)):
        change = "insert" if key not in old else "update" if key in new else "delete"
        yield {"feed": feed.name, "row_id": key, "change": change}


@pytest.fixture
def compared(monkeypatch) -> dict:
    """Record the keys each table's latest diff was restricted to, or None for a full diff."""
    keys_by_table = {}
    original_difference = KeyedTable.difference

    def spy_difference(table, rows, within=None):
        keys_by_table[table.folder.name] = None if within is None else values(within)
        return original_difference(table, rows, within)

    monkeypatch.setattr(KeyedTable, "difference", spy_difference)
    return keys_by_table


def test_feeds_match_reference_sql_after_multi_source_changes(
    site, data_dir, tmp_path, compared
):
    sample_dir = data_dir / "sf0.001"
    inputs = {
        n: read_input(sample_dir, n)
        for n in SCHEMAS
        if (sample_dir / f"{n}.parquet").exists()
    }
    contracts = inputs["erp_contracts"]
    lines = inputs["erp_contract_lines"]
    new_snapshots = {
        "erp_contracts": contracts[9:]
        + [
            row | {"kundenummer": number}
            for row, number in zip(contracts, ["A", "B", None] * 2)
        ],
        "erp_contract_lines": lines[9:]
        + [
            lines[-1 - n] | {"unik_id": row["unik_id"]}
            for n, row in enumerate(lines[:6])
        ],
    }
    late_events = {
        name: inputs[name][1::2] for name in ("webhook_events", "workflow_changes")
    }
    final_env = Site(site.spark, tmp_path / "final")
    for name, rows in inputs.items():
        site.land(name, *rows[::2] if name in late_events else rows)
        final_env.land(name, *new_snapshots.get(name, rows))
    before = {
        feed.name: run_reference_sql(feed.name, site.input_dir).to_pylist()
        for feed in INCREMENTAL_FEEDS
    }
    site.run(refresh_changes)

    for name, rows in late_events.items():
        site.land(name, *rows)
    paths = {
        name: str(final_env.input_dir / f"{name}.parquet") for name in new_snapshots
    }
    changes = collect_dicts(site.run(refresh_changes, site.settings(input_paths=paths)))
    expected = []
    hub = Hub(site.spark, str(site.input_dir), site.settings())
    for feed in INCREMENTAL_FEEDS:
        after = run_reference_sql(feed.name, final_env.input_dir).to_pylist()
        assert_same_rows(collect_dicts(feed.stored(hub).read()), after)
        expected += row_changes(feed, before[feed.name], after)
        for dest in (dest for dest in feed.destinations if dest.view):
            view_df = dest.share(feed.stored(hub).read())
            assert_same_rows(
                collect_dicts(dest.state(site.store).read()), collect_dicts(view_df)
            )
    assert_same_rows(changes, expected)
    assert {row["change"] for row in changes} == {"insert", "update", "delete"}
    full_diff_tables = {name for name, keys in compared.items() if keys is None}
    assert full_diff_tables == {"leases", "lines"}


def test_ticket_refresh_parses_only_new_webhooks_and_ignores_unused_fields(
    site, compared, monkeypatch
):
    def contact(number, city="Oslo"):
        return {"nameDepartment": "Firma AS", "number": number, "city": city}

    def ticket(n):
        return {
            "Person": {"ContactId": n, "PersonId": n},
            "Category": {"TicketCategoryId": n},
        }

    def summarize(df):
        return values(
            df, "left(external_id, 1)", "kundenummer", "created_by", "category_id"
        )

    site.push("contact", {1: contact("A"), 2: contact("B")})
    site.push("user", {2: {"email": "two@example.com"}})
    site.push("ticket", {n: ticket(n) for n in (1, 2, 3, 4, 5)})
    site.run(ticket_feed)

    site.push("contact", {1: contact("C"), 2: contact("B", "Bergen")})
    site.push("ticket", {4: {"_deleted": True}})
    draft_patch = patch.object(
        KeyedTable, "draft", autospec=True, side_effect=KeyedTable.draft
    )
    with draft_patch as draft_spy, crash_before(monkeypatch, KeyedTable, "apply"):
        site.run(ticket_feed)
    (draft_df,) = (
        c.args[1]
        for c in draft_spy.call_args_list
        if c.args[0].folder.name == "tickets"
    )
    plan = draft_df._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64(try_cast(entity_key" in plan.rpartition("parseJson")[2]
    changes_df = site.store.table("entities/tickets").touched_since(1)
    assert values(changes_df, "ticket_id", CHANGE_COLUMN) == [(4, "delete")]

    site.push("user", {3: {"email": "three@example.com"}})
    expected = [
        ("1", "C", None, 0),
        ("2", "B", "two@example.com", 0),
        ("3", None, "three@example.com", 0),
    ]
    assert summarize(site.run(ticket_feed)) == [*expected, ("5", None, None, 0)]
    assert compared["tickets"] == ["1:crm-ticket", "3:crm-ticket", "4:crm-ticket"]

    site.push("contact", {2: contact("B", "Bodø")})
    assert summarize(site.run(ticket_feed)) == [*expected, ("5", None, None, 0)]
    assert compared["tickets"] == []

    site.list_codes("ticket_category", {5: {"name": "Heis"}})
    portal_category = {
        "Id": 50,
        "SakskategoriId": 5,
        "System": "crm",
        "Type": "property",
    }
    site.list_codes("portal_category", {1: portal_category})
    assert summarize(site.run(ticket_feed)) == [*expected, ("5", None, None, 50)]
    assert compared["tickets"] is None


def test_removed_message_falls_back_to_duplicate_in_unchanged_ticket(site, compared):
    def message(message_id, level, *attachment_ids):
        attachments = [
            {"AttachmentId": attachment_id} for attachment_id in attachment_ids
        ]
        return {"EjMessageId": message_id, "Slevel": level, "Attachments": attachments}

    def run_refresh():
        feeds = ["ticket_message_feed", "ticket_attachment_feed"]
        return values(site.run(refresh_changes, feeds=feeds), "row_id", "change")

    first = [message(10, "Internal"), message(11, "External", 70, 71)]
    second = [message(10, "External", 72), message(12, "External", 70)]
    site.push("ticket", {1: {"TicketMessages": first}, 2: {"TicketMessages": second}})
    assert run_refresh() == [(key, "insert") for key in ("11", "12", "70", "71")]
    site.push("ticket", {1: {"TicketMessages": []}})
    assert run_refresh() == [
        ("10", "insert"),
        ("11", "delete"),
        ("70", "update"),
        ("71", "delete"),
        ("72", "insert"),
    ]
    assert compared["ticket_messages"] == [10, 11]
    assert run_refresh() == []


def test_released_customer_number_is_reassigned_to_next_ranked_contact(site, compared):
    def contact(number):
        return {"nameDepartment": "Firma AS", "number": number}

    def run_refresh():
        feeds = ["customer_manager_feed", "customer_portal_feed"]
        return values(site.run(refresh_changes, feeds=feeds), "row_id", "change")

    site.poll("customer", {"E": {"navn": "Bare i ERP AS"}})
    site.push("contact", {1: contact("A"), 2: contact("A"), 3: contact("B")})
    assert run_refresh() == [(key, "insert") for key in "23ABEE"]
    assert values(site.stored("destinations/reports/portal_customer_collisions")) == [
        ("A", 2)
    ]
    site.push("contact", {2: contact("E")})
    assert run_refresh() == [
        ("1", "insert"),
        ("2", "update"),
        ("A", "update"),
        ("E", "delete"),
        ("E", "update"),
    ]
    assert compared["customers"] in (["A", "E"], ["1", "2", "A", "E"])
    assert compared["portal_customer_collisions"] == ["A"]
    assert site.stored("destinations/reports/portal_customer_collisions").isEmpty()


@pytest.mark.parametrize("max_words", [2, 2**20], ids=["saturated", "roomy"])
def test_key_filter_is_exact_regardless_of_bitmap_saturation(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", max_words)
    df = spark.range(50_000).selectExpr("nullif(id, 0) AS k", "id")
    keys_df = spark.range(0, 60_000, 100).selectExpr("int(nullif(id, 0)) AS k")
    assert values(joins.push_down_key_filter(df, keys_df), "id") == list(
        range(0, 50_000, 100)
    )
    assert joins.push_down_key_filter(df, keys_df.filter("k < 0")).isEmpty()
    monkeypatch.setattr(
        joins, "with_key_in", lambda prefiltered_df, _keys_df: prefiltered_df
    )
    assert (joins.push_down_key_filter(df, keys_df).count() < 2000) == (max_words > 2)


def test_key_filter_collects_under_four_bytes_per_key_to_driver(spark, monkeypatch):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 5)
    collected_sizes = []
    original_to_arrow = type(df).toArrow

    def spy_to_arrow(collected_df):
        table = original_to_arrow(collected_df)
        collected_sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    assert joins.push_down_key_filter(df, keys_df).count() == 40_000
    assert 0 < sum(collected_sizes) < 4 * 40_000


@pytest.mark.parametrize(
    ("job", "given", "applied"),
    [
        (refresh_changes, "10MB", session.SHARED_BROADCAST_BYTES),
        (hub_refresh, "1g", session.SHARED_BROADCAST_BYTES),
        (refresh_changes, "-1", -1),
    ],
)
def test_refresh_caps_and_restores_broadcast_threshold(
    site, spark, monkeypatch, job, given, applied
):
    thresholds = set()
    original_draft = KeyedTable.draft

    def spy_draft(*args, **kwargs):
        thresholds.add(spark.conf.get(session.BROADCAST_THRESHOLD_KEY))
        return original_draft(*args, **kwargs)

    monkeypatch.setattr(KeyedTable, "draft", spy_draft)
    site.push("envelope", {"e1": {}})
    with spark_settings(spark, {session.BROADCAST_THRESHOLD_KEY: given}):
        site.run(job, feeds=["envelope_feed"])
        assert spark.conf.get(session.BROADCAST_THRESHOLD_KEY) == given
    assert thresholds == {str(applied)}


def test_find_affected_keys_returns_none_when_source_history_is_missing(site, spark):
    def overwrite_source(*rows):
        return site.store.table("source", ["k"]).replace(
            frame(spark, "k int, v int", *rows)
        )

    def get_affected_keys():
        dependency = Follows(
            "source", lambda _hub, changed_df: changed_df.select("k"), ["k", "v"]
        )
        return find_affected_keys(site, [dependency], {"source": stamp(first_version)})

    first_version = overwrite_source((1, 1), (2, 2), (None, 3)).version
    overwrite_source((1, 1), (2, None), (4, 4))
    assert values(get_affected_keys()) == [None, 2, 4]
    shutil.rmtree(site.store_dir / "source" / "data" / first_version.base[0])
    assert get_affected_keys() is None
    shutil.rmtree(site.store_dir / "source")
    overwrite_source((7, 7)).upsert(frame(spark, "k int, v int", (8, 8)))
    assert get_affected_keys() is None
