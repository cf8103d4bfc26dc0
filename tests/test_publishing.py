"""Test feed publishing across runs: replays, deletes, pauses, crashes and missing input."""

import json
import os
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from estatehub.feeds import billing, meters, users
from estatehub.operators.joins import union_tagged
from estatehub.plans import catalog
from estatehub.plans.refresh import feed_preview, hub_refresh
from estatehub.sinks.destinations import MESSAGE_SCHEMA, Topic
from estatehub.sources.inputs import MissingInputError
from estatehub.storage.store import BatchLog
from estatehub.storage.tables import KeyedTable
from estatehub.workspace import Workspace
from tests.support import (
    assert_same_rows,
    crash_before,
    collect_dicts,
    frame,
    run_reference_sql,
    values,
)


def test_topic_receives_changed_rows_with_explicit_nulls_and_no_deletes(
    site, monkeypatch
):
    # The user records are synthetic test data.
    def make_user(phone):
        return {"email": "kim@x.example", "contactId": 1, "mobilePhone": phone}

    site.push("user", {1: make_user("1"), 2: make_user("2"), 3: make_user("3")})
    site.run(users.user_message_feed)
    site.push("user", {1: make_user("changed"), 2: {}})
    with crash_before(monkeypatch, BatchLog, "append"):
        site.run(users.user_message_feed)
    site.run(users.user_message_feed)

    messages = values(site.store.log("topics/leasing/users").read(MESSAGE_SCHEMA))
    assert [message[:2] for message in messages] == [
        ("1", 1),
        ("1", 2),
        ("2", 1),
        ("3", 1),
    ]
    body = json.loads(messages[1][2])
    assert (body["phone"], body["kundenummer"]) == ("changed", None)


def test_topic_without_backfill_skips_initial_snapshot(site, spark):
    topic = Topic("crm", "later", ["k"], backfill=False)
    workspace = site.run(Workspace)
    for value in "ab":
        topic.deliver(
            workspace, frame(spark, "k int, v string", (1, value), (2, "same"))
        )
    assert values(topic.log(site.store).read(MESSAGE_SCHEMA)) == [
        ("1", 2, '{"k":1,"v":"b"}')
    ]


def test_paused_system_is_skipped_and_receives_net_changes_on_resume(site):
    def publish(numbers, **overrides):
        site.new_input()
        site.poll(
            "reminder",
            {key: {"purring_nummer": value} for key, value in numbers.items()},
        )
        site.run(billing.reminder_feed, site.settings(**overrides))
        return site.store.table("destinations/portal/reminders", ["id"])

    publish({"a": "1", "b": "1"})
    assert (
        publish({"a": "2", "c": "1"}, paused=frozenset({"portal"})).version.number == 1
    )
    changes_df = publish({"a": "1", "d": "1"}).changes_since(1)
    assert values(changes_df, "id", "_change") == [("b", "delete"), ("d", "insert")]


def test_meter_reading_key_collisions_are_reported(site):
    reading = {"series": "water", "building_id": "B", "mnd": 202501}
    site.land(
        "meter_readings",
        *(reading | {"seq": n, "meter_id": m} for n, m in enumerate("xxy")),
    )
    assert values(site.run(meters.water_consumption_feed), "meter_id") == ["y"]
    assert values(site.stored("destinations/reports/water_collisions")) == [
        ("B-202501", 2)
    ]


def test_missing_input_raises_without_deleting_rows(site, spark):
    site.poll("reminder", {"a": {"purring_nummer": "1"}})
    assert values(site.run(hub_refresh, feeds=["reminder_feed"])) == [
        ("reminder_feed", 1)
    ]
    site.new_input()
    (site.input_dir / "polled_entities.parquet").mkdir(parents=True)
    with pytest.raises(MissingInputError):
        hub_refresh(
            spark, str(site.input_dir), site.settings(), feeds=["reminder_feed"]
        )
    assert site.stored("destinations/portal/reminders").count() == 1


def test_refresh_recomputes_only_tables_with_changed_inputs(site):
    def list_commits() -> set:
        layers = ("entities", "destinations")
        return {
            path
            for layer in layers
            for path in site.store_dir.glob(f"{layer}/**/versions/0*")
        }

    def refresh(**overrides) -> set[str]:
        before = list_commits()
        site.run(
            hub_refresh,
            site.settings(**overrides),
            feeds=["envelope_feed", "global_project"],
        )
        return {commit.parent.parent.name for commit in list_commits() - before}

    site.poll("project", {1: {"name": "old"}})
    assert refresh() == {"envelopes", "projects"}
    assert refresh() == set()
    site.push("envelope", {"e": {}})
    assert refresh() == {"envelopes"}

    [poll_file] = (site.input_dir / "polled_entities.parquet").iterdir()
    renamed = [
        row | {"record": '{"name": "new"}'}
        for row in pq.read_table(poll_file).to_pylist()
    ]
    pq.write_table(pa.Table.from_pylist(renamed), poll_file)
    assert refresh() == {"projects"}
    assert values(site.stored("destinations/manager/projects"), "name") == ["new"]
    assert refresh(as_of=date(2026, 1, 1)) == {"envelopes", "projects"}


def test_entity_removed_from_input_is_truncated_without_recommitting_others(site):
    site.poll("project", {1: {}})
    site.poll("sale", {1: {"contactId": 1}})
    assert values(site.run(hub_refresh, feeds=["sale_feeds"]), "row_count") == [2]
    latest_file = max((site.input_dir / "polled_entities.parquet").iterdir())
    original_mtime = latest_file.stat().st_mtime
    pq.write_table(pq.read_table(latest_file).slice(0, 0), latest_file)
    os.utime(latest_file, (original_mtime, original_mtime))
    assert values(site.run(hub_refresh, feeds=["sale_feeds"]), "row_count") == [0]
    assert site.stored("destinations/portal/sales").isEmpty()
    assert site.store.table("staging/polled/table=project").version.number == 1


@pytest.mark.parametrize("table", ["table=sale", "contacts", "sales"])
def test_interrupted_refresh_recovers_on_next_run(site, data_dir, monkeypatch, table):
    sample_dir = data_dir / "sf0.001"
    args = site.spark, str(sample_dir), site.settings(), ["sale_feeds"]
    with crash_before(
        monkeypatch, KeyedTable, "_commit", lambda t, _: t.folder.name == table
    ):
        hub_refresh(*args)
    hub_refresh(*args)
    stored = {
        name: site.stored(f"destinations/{name}/sales")
        for name in ("manager", "portal")
    }
    expected = run_reference_sql("sale_feeds", sample_dir).to_pylist()
    assert_same_rows(collect_dicts(union_tagged("feed", stored)), expected)


def test_preview_does_not_write_to_store(site):
    site.list_codes("ticket_category", {4: {"name": "Heis"}})
    assert values(site.run(feed_preview, feed="ticket_categories"), "`#id`") == [
        "property:4"
    ]
    assert not site.store_dir.exists()
    with pytest.raises(ValueError, match="no such feed"):
        site.run(feed_preview, feed="nothing")


def test_full_refresh_matches_reference_sql_and_is_idempotent(site, data_dir):
    sample_dir = data_dir / "sf0.001"

    def list_commits():
        return sorted(site.store_dir.glob("destinations/*/*/versions/0*"))

    counts_df = hub_refresh(
        site.spark, str(sample_dir), site.settings(), feeds=list(catalog.FEEDS)
    )
    assert values(counts_df, "feed") == sorted(catalog.FEEDS)
    for feed in catalog.FEEDS.values():
        for destination in (
            dest for dest in feed.destinations if dest.system != "reports"
        ):
            assert not {"candidates", "in_portal"} & {
                *destination.state(site.store).schema.names
            }
    initial_commits = list_commits()
    assert len(initial_commits) == sum(
        len(feed.destinations) for feed in catalog.FEEDS.values()
    )
    hub_refresh(site.spark, str(sample_dir), site.settings())
    assert list_commits() == initial_commits
    # A different as_of date forces the feeds to be recomputed; their output must not change.
    hub_refresh(site.spark, str(sample_dir), site.settings(as_of=date(2026, 1, 1)))
    for feed in catalog.MAIN_FEEDS:
        for destination in (dest for dest in feed.destinations if dest.view is None):
            table = destination.state(site.store)
            assert (table.version.number, table.version.changes) == (2, [])
            assert_same_rows(
                collect_dicts(table.read()),
                run_reference_sql(feed.name, sample_dir).to_pylist(),
            )
