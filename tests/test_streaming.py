"""Streams give the batch result however their input is cut up, replayed, stopped and resumed."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from estatehub.delivery.dispatch import message_delivery
from estatehub.session import run_concurrently
from estatehub.settings import DEMO_SECRET
from estatehub.sources import webhooks
from estatehub.storage.tables import KeyedTable
from estatehub.streaming import envelopes, ingest, maintained, monitoring, rollout
from tests import brute_force
from tests.support import (
    Site,
    assert_same_rows,
    crash_before,
    collect_dicts,
    read_input,
    run_reference_sql,
    utc,
    values,
)

# Each job with its input, and for those that send in order, the column that gives the order.
# Between two runs of such a job, files may land in any order.
STREAMS = [
    (maintained.customer_feed_maintained, "webhook_events", None),
    (ingest.webhook_ingest, "webhook_events", None),
    (ingest.latest_by_event_time, "webhook_events", None),
    (ingest.workflow_cdc_mirror, "workflow_changes", None),
    (maintained.process_instance_feed, "workflow_changes", None),
    (maintained.open_task_totals_maintained, "workflow_changes", None),
    (monitoring.sink_failures, "hub_log", None),
    (rollout.lease_feed_without_backfill, "webhook_events", "seq"),
    (message_delivery, "outbound_messages", "message_id"),
]


def test_every_stream_is_right_after_batches_replays_and_a_restart(
    spark, data_dir, tmp_path
):
    sample = data_dir / "sf0.01"

    def check(job, table, order):
        name = job.__name__
        site = Site(spark, tmp_path / name)
        site.land("polled_entities", *read_input(sample, "polled_entities"))
        rows = read_input(sample, table)
        chance = random.Random(7)
        rows.sort(key=lambda row: row[order] if order else chance.random())
        third = len(rows) // 3
        replayed = chance.sample(rows[:third], 50)
        for files in (
            [rows[:third]],
            [rows[third::2], rows[third + 1 :: 2] + replayed],
        ):
            for content in files:
                site.land(table, *content)
            actual = collect_dicts(site.run(job, site.settings(files_per_batch=1)))
            if hasattr(brute_force, name):
                assert_same_rows(
                    actual, list(getattr(brute_force, name)(site.input_dir))
                )
            else:
                assert_same_rows(
                    actual, run_reference_sql(name, site.input_dir).to_pylist()
                )

    run_concurrently(
        spark, [lambda stream=stream: check(*stream) for stream in STREAMS]
    )


def test_a_standing_stream_takes_in_files_as_they_land(site, spark):
    def wait_for(keys):
        deadline = time.monotonic() + 120
        while (
            values(site.store.table(topic).read("entity_key string"), "entity_key")
            != keys
        ):
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)

    topic = "staging/webhooks/table=lease"
    site.push("lease", {"a": {}})
    standing = site.settings(trigger_interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(site.run, ingest.webhook_ingest, standing)
        try:
            wait_for(["a"])
            site.push("lease", {"b": {}})
            wait_for(["a", "b"])
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert running.result().count() == 2


def test_refused_requests_are_quarantined_once_and_without_secrets(site):
    # The secret and the broken payloads are made up for the test.
    def request(topic, key, payload, signature="s3cret"):
        return site.webhook(topic, key, payload, signature=signature)

    requests = [
        request("contact", 1, {"v": 1}),
        request("contact", 1, {"v": 2}, signature="S3CRET"),
        request("contact", 1, '{"v": 3'),
        request("contact", "01", {}),
        request("contact", 2, json.dumps("{}")),
        request("bureau", "b", json.dumps('{"_deleted": true}')),
        request("contact", 3, '{"a":1},{"end_of_text":0}] junk'),
    ]
    for _ in range(2):
        site.land("webhook_events", *requests)
        staged = site.run(ingest.webhook_ingest, site.settings(webhook_secret="s3cret"))
    assert values(staged, "seq", "is_deleted") == [(1000, False), (1005, True)]
    refused = site.stored("quarantine/webhooks/table=contact")
    assert values(refused, "reason") == [
        "bad_key",
        *["bad_payload"] * 3,
        "bad_signature",
    ]
    site.run(webhooks.webhook_rejections, site.settings(webhook_secret="s3cret"))
    assert "contact;bad_payload;3" in site.report("webhook_rejections")
    written = (
        path.read_bytes().lower()
        for path in site.store_dir.rglob("*")
        if path.is_file()
    )
    assert not any(b"s3cret" in content for content in written)


def test_raw_bodies_are_staged_and_accounted_for_across_restarts(site):
    cases = [
        ("ticket", '{"ticketId": 7, "payload": {"a": 1}}', "superseded", "7", False),
        (
            "ticket",
            '{"payload": {"_deleted": true}, "ticketId": "7"}',
            "current",
            "7",
            True,
        ),
        ("ticket", '{"id": 8, "payload": {"ticketId": 8}}', "bad_key", None, None),
        ("ticket", '{"ticketId": 9, "payload": "{}"}', "bad_payload", None, None),
        ("ticket", '{"ticketId": 9, "payload": {}', "bad_body", None, None),
        ("bureau", '{"id": "\\u00e5", "payload": "{}"}', "current", "å", False),
        ("lease", None, "bad_signature", None, None),
    ]
    requests = [
        {"seq": seq, "topic": topic, "signature": body and DEMO_SECRET, "body": body}
        for seq, (topic, body, *_) in enumerate(cases)
    ]
    for landed in (requests[1:], requests[:3] * 2):
        site.land("webhook_bodies", *landed)
        rows = site.run(envelopes.raw_webhook_ingest)
    assert [row[2:] for row in values(rows)] == [case[2:] for case in cases]
    assert values(site.stored("staging/webhooks/table=ticket"), "payload") == [
        '{"_deleted":true}'
    ]
    assert values(site.stored("quarantine/webhooks/table=ticket"), "seq") == [2, 3, 4]


def test_a_leaving_holder_promotes_the_runner_up_and_frees_its_id(site):
    def contact(number, **more):
        return {"nameDepartment": "Firma AS", "number": number} | more

    site.poll("customer", {"A": {}, "2": {}, "untouched": {}})
    site.push("contact", {1: contact("A"), 2: contact("A")})
    site.push("contact", {2: contact("A", _deleted=True)})
    site.run(maintained.customer_feed_maintained, site.settings(files_per_batch=1))
    table = site.store.table("destinations/manager/customers", ["id"])
    assert values(table.read_version(1), "id") == ["2", "A", "untouched"]
    assert values(table.changes_since(1, 2), "id", "kundenummer", "_change") == [
        ("2", "A", "update"),
        ("A", "A", "delete"),
    ]
    assert values(table.changes_since(2), "id", "kundenummer", "_change") == [
        ("1", "A", "insert"),
        ("2", "2", "update"),
    ]


@pytest.mark.parametrize("table", ["open_tasks", "open_task_totals"])
def test_totals_recover_from_a_stop_between_two_writes(
    site, data_dir, monkeypatch, table
):
    log = sorted(
        read_input(data_dir / "sf0.01", "workflow_changes"), key=lambda row: row["lsn"]
    )
    site.land("workflow_changes", *log[:600])
    site.run(maintained.open_task_totals_maintained)
    site.land("workflow_changes", *log[600:])
    with crash_before(
        monkeypatch, KeyedTable, "apply", lambda self, _: self.folder.name == table
    ):
        site.run(maintained.open_task_totals_maintained)
    expected = run_reference_sql(
        "open_task_totals_maintained", site.input_dir
    ).to_pylist()
    assert_same_rows(
        collect_dicts(site.run(maintained.open_task_totals_maintained)), expected
    )


def test_a_paused_stream_destination_catches_up_without_new_input(site, data_dir):
    log = read_input(data_dir / "sf0.001", "workflow_changes")
    site.land("workflow_changes", *log[::2])
    before = collect_dicts(site.run(maintained.process_instance_feed))
    site.land("workflow_changes", *log[1::2])
    paused = site.settings(paused=frozenset({"projects"}))
    assert_same_rows(
        collect_dicts(site.run(maintained.process_instance_feed, paused)), before
    )
    expected = run_reference_sql("process_instance_feed", site.input_dir).to_pylist()
    assert_same_rows(
        collect_dicts(site.run(maintained.process_instance_feed)), expected
    )


def test_a_pause_delivers_only_net_changes(site):
    site.push(
        "envelope",
        {"kept": {}, "undone": {"greeting": "a"}, "ended": {}},
        at="2025-06-30",
    )
    site.push(
        "envelope", {"fleeting": {}, "undone": {"greeting": "b"}}, at="2025-07-01"
    )
    gone = {"_deleted": True}
    site.push("envelope", {"fleeting": gone, "ended": gone}, at="2025-08-01")
    site.push("envelope", {"undone": {"greeting": "a"}}, at="2025-09-30")
    site.push("envelope", {"kept": {"completed": True}}, at="2025-10-01")
    for _ in range(2):
        rows = site.run(rollout.feed_pause_resume).filter("delivery != 'initial'")
        assert values(rows, "delivery", "envelope_id", "change") == [
            ("catch_up", "ended", "delete"),
            ("final", "kept", "update"),
        ]


def test_leases_are_sent_on_real_changes_and_once_despite_a_stop(site, monkeypatch):
    site.push("lease", {"L": '{"a": 1, "b": "å"}'}, at="2025-06-30")
    for payload in ('{"b":"\\u00e5","a":1}', '{"a": 2}', '{"a": 1, "b": "å"}'):
        site.push("lease", {"L": payload}, at="2025-07-01")
    with crash_before(monkeypatch, KeyedTable, "upsert"):
        site.run(rollout.lease_feed_without_backfill)
    assert values(site.run(rollout.lease_feed_without_backfill), "seq") == [1002, 1003]


def test_landed_leases_are_put_in_order_and_one_that_comes_too_late_is_recorded(site):
    first, second, third, fourth = (
        site.webhook("lease", "L", {"n": n}, at="2025-08-01") for n in range(4)
    )
    one_by_one = site.settings(files_per_batch=1)
    site.land("webhook_events", fourth)
    site.land("webhook_events", first, second)
    site.run(rollout.lease_feed_without_backfill, one_by_one)
    site.land("webhook_events", second, third)
    assert values(site.run(rollout.lease_feed_without_backfill), "seq") == [
        1000,
        1001,
        1003,
    ]
    assert values(site.store.log("quarantine/late_leases").read("seq bigint")) == [1002]


def test_failures_are_ranked_only_within_the_quarter_before_the_as_of_time(site):
    times = {"edge": "11:45:00", "b": "11:50:00", "a": "11:50:00", "newest": "11:59:00"}
    events = (
        {"unique_id": key, "logged_at": utc(f"2025-03-01T{at}")}
        for key, at in times.items()
    )
    site.land("hub_log", *(event | {"event_type": "SINK_FAIL"} for event in events))
    rows = site.run(monitoring.sink_failures, as_of="2025-03-01T13:00:00+01:00")
    ranks = dict(values(rows, "unique_id", "recent_rank"))
    assert ranks == {"newest": 1, "a": 2, "b": 3, "edge": None}
