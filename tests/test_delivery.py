"""Test routing, request shaping and delivery. All messages, addresses and tokens are synthetic."""

import itertools
import json
import os
import urllib.error
import urllib.request
from unittest.mock import MagicMock

import pytest

from estatehub.delivery import dispatch, outbox, routing, sending, shaping, topics
from estatehub.delivery.subscriptions import VENDOR_WRITEBACK, Subscription
from estatehub.storage.tables import KeyedTable
from estatehub.streaming.runner import for_each_batch
from estatehub.workspace import Workspace
from tests.support import as_json, crash_before, collect_dicts, frame, utc, values

MESSAGE_IDS = itertools.count()


def queue(site, subscription, *bodies, responses=None):
    message = dict(
        published_at=utc("2025-01-01"), subscription=subscription, responses=responses
    )
    rows = (
        message | {"message_id": next(MESSAGE_IDS), "body": as_json(body)}
        for body in bodies
    )
    site.land("outbound_messages", *rows)


def values_in_message_order(df, *columns):
    return [row[1:] for row in values(df, "message_id", *columns)]


def recording_sender(path):
    """Return a stub sender that logs every attempt to a file for the test to inspect."""

    class FileLoggingSender(sending.RecordedSender):
        connections = 2

        def send(self, request, attempt):
            with open(path, "a") as log_file:
                log_file.write(f"{request.method} {request.path} {request.request}\n")
            return super().send(request, attempt)

    return FileLoggingSender()


def test_resolves_message_key_from_config_then_fallbacks_then_nested_payload(site):
    cases = {
        '{"id": 1, "contactid": 2}': ("2", "send"),
        '{"ID": 1, "id": null}': ("", "send"),
        '{"payload": {"payload": {"payload": {"Kundenummer": "k"}}}}': ("k", "send"),
        '{"payload": "{\\"id\\": 1}"}': ("unknown_key", "send"),
        '{"p\\u0061yload": {"id": 5}}': ("5", "send"),
        '{"id": 1, "_deleted": true}': ("1", "deleted"),
        '{"id": 1, "_deleted": "true"}': ("1", "send"),
        '{"id": false}': ("False", "send"),
        '{"id": 1, "x": {"id": 2}, "id": 1.50e0 }': ("1.50e0", "send"),
        '{"payload": {"ID": {"b": [1, -0], "a": "}"}}}': (
            '{"b": [1, -0], "a": "}"}',
            "send",
        ),
        '[{"id": 1}]': (None, "invalid"),
    }
    queue(site, "credit", *cases)
    queue(site, "vendor_writeback", {"companyId": " "})
    actual = values_in_message_order(
        site.run(routing.message_routing), "message_key", "route"
    )
    assert actual == [*cases.values(), (" ", "no_id")]
    assert values(site.stored("quarantine/unroutable_messages"), "route") == [
        "invalid",
        "no_id",
    ]


def test_shapes_vendor_message_into_nested_request_without_nulls(site):
    items = [
        {"id": 1, "name": " lokasjon ", "values": [{"text": "old"}]},
        {"id": 2, "name": "Fag", "values": [{"integer": 4, "date": None}, None]},
        {"id": 3, "name": None},
        "not an item",
    ]
    message = {
        "COMPANYID": "co 1/ø",
        "email": None,
        "address_city": "Vik",
        "address_road": None,
        "lokasjon": "Nord",
        "klassifisering": "God",
        "evalueringskommentar": " ",
        "userdefinedfields": json.dumps({"items": items}),
    }
    queue(site, "vendor_writeback", message)
    [request] = collect_dicts(site.run(shaping.request_shaping))
    assert request["path"] == "companies/co%201%2F%C3%B8"
    patched_items = [
        {"name": "lokasjon", "values": [{"text": "Nord"}]},
        {"name": "Fag", "values": [{"integer": 4}, None]},
        {"id": 3},
    ]
    assert json.loads(request["body"]) == {
        "data": {
            "address": {"city": "Vik"},
            "userDefinedFields": {"items": patched_items},
        }
    }
    assert values(
        site.run(shaping.named_field_patch), "position", "name", "action"
    ) == [
        (None, "Klassifisering", "missing"),
        (0, "lokasjon", "written"),
        (1, "Fag", "kept"),
        (2, None, "passed"),
    ]


def test_each_shaping_option_works_in_isolation(spark):
    subscriptions = [
        Subscription("as_is", "a"),
        Subscription("by_id", "b", id_field="N"),
        Subscription("nested", "c", nested={"inner": {"m": "n"}}),
        Subscription("stripped", "d", strip_nulls=True),
        Subscription("wrapped", "e", wrap_in="data"),
    ]
    rows = (
        (subscription.name, '{"n": 1, "x": null}') for subscription in subscriptions
    )
    messages_df = frame(spark, "subscription string, body string", *rows)
    requests_df = outbox.build_requests(messages_df, subscriptions)
    assert values(requests_df, "path", "request") == [
        ("a", '{"n": 1, "x": null}'),
        ("b/1", '{"x":null}'),
        ("c", '{"x":null,"inner":{"m":1}}'),
        ("d", '{"n":1}'),
        ("e", '{"data":{"n":1,"x":null}}'),
    ]


@pytest.mark.parametrize(
    ("responses", "expected"),
    [
        (None, ("sent", 1, 200, 0)),
        ([404, 200], ("failed", 1, 404, 0)),
        ([429, None], ("sent", 2, 200, 2)),
        ([408, 500, 502, 204], ("sent", 4, 204, 14)),
        ([500, 503, 503, 504, 200], ("failed", 4, 504, 14)),
    ],
)
def test_retries_transient_failures_up_to_three_times(responses, expected):
    request = sending.Request("credit", "POST", "path", "{}", responses)
    assert sending.send_with_retries(sending.RecordedSender(), request) == expected


def test_deduplicates_only_against_last_successful_body_across_runs(site):
    a, b = ({"ContactId": 1, "rating": rating} for rating in "AB")
    queue(site, "credit", a, a, b, a)
    queue(site, "credit", b, responses=[400])
    site.run(dispatch.message_delivery)
    queue(site, "credit", a, b)
    queue(site, "unconfigured", a, a)
    outcomes = [
        outcome
        for (outcome,) in values_in_message_order(
            site.run(dispatch.message_delivery), "outcome"
        )
    ]
    assert (
        outcomes == "sent unchanged sent sent failed unchanged sent sent sent".split()
    )
    dead_letters = site.store.log("quarantine/undelivered/rehearsal/queue")
    assert values(dead_letters.read(outbox.OUTCOME_SCHEMA), "body") == [json.dumps(b)]


def test_hot_key_is_sent_last_in_order_and_restart_skips_recorded_sends(
    site, tmp_path, monkeypatch
):
    monkeypatch.setattr(outbox, "BUSY_KEY_REQUESTS", 12)
    bodies = [json.dumps({"Id": 1, "n": n}) for n in range(30)]
    for body in bodies:
        queue(site, "customer", body)
    queue(site, "customer", '{"Id": 2}')
    sender = recording_sender(str(tmp_path / "sent"))
    with crash_before(monkeypatch, KeyedTable, "upsert"):
        site.run(dispatch.message_delivery, sender=sender)
    assert len((tmp_path / "sent").read_text().splitlines()) == 1
    assert site.run(dispatch.message_delivery, sender=sender).count() == 31
    sent = (tmp_path / "sent").read_text().splitlines()
    assert sent == [f"POST tenants {body}" for body in ['{"Id": 2}', *bodies]]


def test_backlog_is_sent_in_order_and_dry_run_does_not_suppress_live_sends(
    site, tmp_path
):
    def make_message(message_id, rating):
        body = json.dumps({"ContactId": 1, "rating": rating})
        return {"message_id": message_id, "subscription": "credit", "body": body}

    site.land("outbound_messages", make_message(1, "A"), make_message(3, "A"))
    site.land("outbound_messages", make_message(2, "B"))
    settings = site.settings(files_per_batch=1)
    assert (
        values(site.run(dispatch.message_delivery, settings), "outcome") == ["sent"] * 3
    )
    sender = recording_sender(str(tmp_path / "sent"))
    sender.live = True
    site.run(dispatch.message_delivery, settings, sender=sender)
    assert [line[-3] for line in (tmp_path / "sent").read_text().splitlines()] == [
        "A",
        "B",
        "A",
    ]


def test_topics_send_only_changes_and_paused_destination_catches_up(site):
    names = ("user_message_feed", "customer_rent_feed")
    routes = [route for route in topics.ROUTES if route.subscription.name in names]

    def deliver(*paused):
        settings = site.settings(paused=frozenset(paused))
        result_df = site.run(topics.topic_delivery, settings, routes=routes, replay=[])
        return values(result_df, "run_no", "destination", "message_key")

    site.poll("customer", {"K1": {}})
    site.push(
        "user", {n: {"email": f"{n}@example.org", "contactId": 5} for n in (1, 2)}
    )
    assert deliver("crm") == [(1, "leasing", "1"), (1, "leasing", "2")]
    site.push("user", {n: {"email": "1@example.org", "contactId": 5} for n in (1, 2)})
    assert deliver()[2:] == [(2, "crm", "K1"), (2, "leasing", "2")]


def test_resolves_subscription_from_path_without_regex(spark):
    names_by_topic = {"crm/vendors": "assessments", "facilities/vendors": "write-back"}
    root = f"file:/{'deep' * 500}/batch=1/topics"
    paths = (
        f"{root}/{topic}/batch=007/part-0.parquet"
        for topic in [*names_by_topic, "crm/other"]
    )
    files_df = frame(spark, "n int, path string", *enumerate(paths)).repartition(2)
    result_df = files_df.select(
        "n", topics.subscription_from_path("path", names_by_topic).alias("name")
    )
    assert values(result_df) == [(0, "assessments"), (1, "write-back"), (2, "")]
    assert "regexp" not in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        values(files_df.select(topics.subscription_from_path("path", {}).alias("name")))
        == [""] * 3
    )


def test_writeback_sends_one_request_per_changed_vendor(site, tmp_path):
    custom_fields = {
        "items": [{"name": name} for name in VENDOR_WRITEBACK.named_fields.sources]
    }
    vendor_by_company = {"one": "1", "two": "2", "twin": "2"}
    companies = (
        {"companyId": key, "organisationId": vendor}
        for key, vendor in vendor_by_company.items()
    )
    items = [
        {"data": company | {"userDefinedFields": custom_fields}}
        for company in companies
    ]
    site.respond("facility_vendors", 1, {"items": items})
    site.poll("vendor", {1: {"navn": " Rør AS ", "postnummer": "0150"}, 2: {}})
    fields = {"15": "[I:1]", "8:DisplayText": 'NO:"Vik";US:"Bay";'}
    site.push(
        "contact",
        {7: {"userDefinedFields": fields}, 8: {"userDefinedFields": {"15": 2}}},
    )
    sender = recording_sender(str(tmp_path / "sent"))
    site.run(dispatch.vendor_writeback_delivery, sender=sender)
    site.push("contact", {7: {"userDefinedFields": fields, "stop": True}})
    site.run(dispatch.vendor_writeback_delivery, sender=sender)

    lines = [
        line.split(" ", 2) for line in (tmp_path / "sent").read_text().splitlines()
    ]
    assert [line[:2] for line in lines] == [["PATCH", "companies/one"]] * 2
    first, second = (json.loads(line[2])["data"] for line in lines)
    assert (first["name"], first["address"]) == ("Rør AS", {"zipCode": "0150"})
    assert {"name": "Lokasjon", "values": [{"text": "Vik"}]} in first[
        "userDefinedFields"
    ]["items"]
    assert (first["isActive"], second["isActive"]) == (True, False)


def test_http_sender_maps_responses_and_errors_to_status_codes(monkeypatch):
    ok_response = MagicMock()
    ok_response.__enter__.return_value.status = 204
    http_error = urllib.error.HTTPError("url", 422, "refused", None, None)
    urlopen = MagicMock(side_effect=[ok_response, http_error, TimeoutError()])
    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    sender = sending.HttpSender(
        {"credit": "https://crm.example/"}, {"Authorization": "made-up"}
    )
    request = sending.Request("credit", "PATCH", "contacts/1", '{"å": 1}', None)
    assert [sender.send(request, attempt) for attempt in range(3)] == [204, 422, 503]
    http_request = urlopen.call_args.args[0]
    assert (http_request.method, http_request.full_url) == (
        "PATCH",
        "https://crm.example/contacts/1",
    )
    assert (http_request.data.decode(), http_request.get_header("Authorization")) == (
        '{"å": 1}',
        "made-up",
    )


def test_late_arriving_message_does_not_suppress_next_message(site):
    for message_id, rating in [(3, "A"), (2, "B"), (4, "A")]:
        body = json.dumps({"ContactId": 1, "rating": rating})
        site.land(
            "outbound_messages",
            dict(message_id=message_id, subscription="credit", body=body),
        )
        result_df = site.run(dispatch.message_delivery)
    assert values(result_df, "outcome") == ["sent"] * 3


def live_sender(outages) -> sending.Sender:
    """Return a stub sender marked live, so it gets one run per job start like a real destination."""
    sender = sending.OutageSender(outages)
    sender.live = True
    return sender


def test_redelivery_survives_outage_and_crash_without_overwriting_newer_messages(
    site, monkeypatch
):
    def run_redelivery():
        result_df = site.run(
            dispatch.outage_redelivery, sender=live_sender({1: ["credit"]})
        )
        return values_in_message_order(
            result_df, "outcome", "settled_run", "deliveries", "attempts"
        )

    queue(site, "credit", {"ContactId": 1}, "not JSON")
    queue(site, "credit", {"ContactId": 2}, {"ContactId": 3}, responses=[400])
    assert run_redelivery() == []
    queue(site, "credit", {"ContactId": 2})
    with crash_before(
        monkeypatch, KeyedTable, "_commit", lambda _table, version: version.counts
    ):
        run_redelivery()
    assert run_redelivery() == [("sent", 2, 2, 5), ("sent", 2, 1, 1)]
    for _ in range(2):
        assert run_redelivery()[1:3] == [("superseded", 3, 2, 5), ("dead", 3, 3, 6)]
    assert values(site.stored("state/queued/redelivered")) == []
    dead_letters_df = site.store.log("quarantine/undelivered/redelivered").read(
        "body string"
    )
    assert values(dead_letters_df, "body") == ["not JSON", '{"ContactId": 3}']


def test_failed_topic_message_is_retried_on_next_unpaused_run(site):
    routes = [
        route
        for route in topics.ROUTES
        if route.subscription.name == "user_message_feed"
    ]
    sender = live_sender({1: ["user_message_feed"]})
    site.push("user", {1: {"email": "1@example.org", "contactId": 5}})
    for paused in ([], ["leasing"], []):
        settings = site.settings(paused=frozenset(paused))
        result_df = site.run(
            topics.topic_delivery, settings, sender=sender, routes=routes
        )
    assert values(result_df, "run_no", "status") == [(1, 503), (3, 200)]


def test_topic_batch_is_read_regardless_of_file_age(site, spark):
    workspace = Workspace(spark, str(site.input_dir), site.settings())
    log = site.store.log("t")
    seen = []
    for batch_id in (1, 2):
        log.append(frame(spark, "n int", batch_id), batch_id)
        for path in site.store_dir.glob("t/batch=*2/part-*"):
            os.utime(path, (1_000_000_000,) * 2)
        for_each_batch(
            workspace,
            "t",
            log.stream("n int"),
            lambda batch_df, _: seen.extend(values(batch_df, "n")),
        )
    assert seen == [1, 2]
