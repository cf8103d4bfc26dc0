"""Test that materialized views match their batch queries after each batch and read only changes."""

import json
import math
import random
from unittest.mock import patch

import pytest

from estatehub.functions.numbers import deterministic_sum
from estatehub.settings import DEMO_SECRET
from estatehub.sources import arrivals
from estatehub.storage import buckets
from estatehub.storage.folders import Folder
from estatehub.storage.store import BatchLog
from estatehub.storage.tables import KeyedTable
from estatehub.streaming import ingest, maintained, standing, views
from tests.support import (
    assert_same_rows,
    measure_scan_bytes,
    crash_before,
    collect_dicts,
    frame,
    read_input,
    spark_settings,
    run_reference_sql,
    values,
)


def track_full_table_reads():
    """Return a context manager that records every full table read."""
    return patch.object(KeyedTable, "read", autospec=True, side_effect=KeyedTable.read)


def get_read_table_names(read_spy) -> set[str]:
    return {call.args[0].folder.name for call in read_spy.call_args_list}


def test_diff_avoids_shuffling_stored_rows_and_matches_null_keys(site, spark):
    def make_df(count, modulus):
        return spark.range(count).selectExpr(
            "nullif(id, 3) k", "'x' j", f"id % {modulus} v"
        )

    table = site.store.bucketed("it's a table", ["k", "j"])
    table.sync(make_df(100, 100)).sync(make_df(99, 98))
    diff_df = table.difference(make_df(100, 97))
    assert values(diff_df, "k", "_change") == [
        (97, "update"),
        (98, "update"),
        (99, "insert"),
    ]
    plan = diff_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Bucketed: true") == 2
    assert (
        plan.count("Exchange") == 1 and "FileScan" not in plan.partition("Exchange")[2]
    )
    assert not spark.catalog.listTables()


def test_merge_by_sequence_deduplicates_and_diffs_in_one_shuffle(site, spark):
    schema = "k int, seq int, payload string"
    table = site.store.bucketed("staged", ["k"])
    views.merge_by_sequence(
        table, frame(spark, schema, (1, 5, "a"), (2, 5, "b"), (None, 5, "c")), "seq"
    )
    batch = [
        (1, 4, "late"),
        (2, 5, "b"),
        (None, 7, "e"),
        (None, 6, "d"),
        (3, None, "f"),
    ]
    reordered_df = frame(spark, schema, *batch).select("payload", "seq", "k")
    with patch.object(
        KeyedTable, "apply", autospec=True, side_effect=KeyedTable.apply
    ) as spy:
        views.merge_by_sequence(table, reordered_df, "seq")
    assert values(table.read()) == [
        (None, 7, "e"),
        (1, 5, "a"),
        (2, 5, "b"),
        (3, None, "f"),
    ]
    assert table.version.counts == {"insert": 1, "update": 1}
    assert values(table.delta_since(1).old) == [(None, 5, "c")]
    plan = spy.call_args.args[1]._jdf.queryExecution().executedPlan().toString()
    # The extra shuffle contains only the lookup keys.
    assert plan.count("Exchange hashpartitioning") == 2


def test_lines_get_sequence_numbers_without_shuffle(site, spark, tmp_path):
    folder = site.input_dir / "arrivals"
    records = (
        {"entity": "area", "record_id": str(n), "record": {"n": n}}
        for n in range(30_000)
    )
    site.land_lines(folder, *records)
    lines_df = spark.read.text(str(folder))
    lines_df = lines_df.select(
        "value", "_metadata.file_name", "_metadata.file_block_start"
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        parsed_df = arrivals.parse_and_sequence(
            lines_df, DEMO_SECRET, Folder(spark, tmp_path / "scratch")
        )
        assert (
            "hashpartitioning"
            not in parsed_df._jdf.queryExecution().executedPlan().toString()
        )
    assert set(values(parsed_df, "(seq & 65535) - int(record_id)")) == {1}


def test_reverse_lookup_scan_size_stays_flat_when_table_grows_tenfold(
    site, spark, monkeypatch
):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 40_000)
    source = site.store.bucketed("source", ["id"])
    parent_index = site.store.bucketed("index", ["parent"], ["id"])
    scan_bytes = []
    for count in (30_000, 300_000):
        source.sync(spark.range(count).selectExpr("id", "id DIV 3 AS parent"))
        views.index(parent_index, source, lambda df: df)
        children_df = parent_index.read_for(frame(spark, "parent int", 7))
        assert values(children_df, "id") == [21, 22, 23]
        scan_bytes.append(measure_scan_bytes(children_df))
    assert scan_bytes[1] < 1.5 * scan_bytes[0]
    assert parent_index.read_for(spark.range(5000).toDF("parent")).count() == 15_000


def test_running_sums_retract_exactly_without_reading_unchanged_rows(site, spark):
    snapshots = [
        {
            1: ("a", 0.1),
            2: ("a", None),
            3: ("b", 1e300),
            4: ("b", 0.2),
            5: ("c", math.inf),
        },
        {
            1: ("b", 0.1),
            2: ("a", None),
            3: ("b", 1e300),
            4: ("b", 0.2),
            6: ("c", -7e15),
        },
        {1: ("b", 0.1), 4: ("b", 0.2), 6: ("c", -7e15), 7: (None, 1.0)},
        {1: ("b", 0.1), 4: ("b", 0.2), 6: (None, -7e15), 7: (None, 1.5)},
    ]
    sums = views.RunningSums(lambda df: df, ["g"], {"total": "x"})
    source = site.store.bucketed("members", ["id"])
    state = site.store.bucketed("sums", ["g"], sums.key[1:])
    for step, snapshot in enumerate(snapshots):
        df = frame(
            spark, "id int, g string, x double", *((k, *v) for k, v in snapshot.items())
        )
        source.sync(df)
        # Skip one refresh so the last delta spans two commits, as it would after a crash.
        if step != 2:
            with track_full_table_reads() as read_spy:
                sums.maintain(state, source)
            assert get_read_table_names(read_spy) == (set() if step else {"members"})
            expected_df = df.groupBy("g").agg(deterministic_sum("x"))
            assert values(sums.totals(state.read())) == values(expected_df)


def test_promotes_next_candidate_and_ingests_new_poll_without_full_scan(site):
    def make_contact(number):
        return {"nameDepartment": "Firma AS", "number": number}

    site.poll("contact", {1: make_contact("A")})
    site.push("contact", {2: make_contact("A"), 3: make_contact("B")})
    site.run(maintained.customer_feed_maintained)
    site.poll("customer", {"B": {"navn": "Ny AS"}})
    site.push("contact", {2: make_contact("C")})
    with track_full_table_reads() as read_spy:
        customers_df = site.run(maintained.customer_feed_maintained)
    assert values(customers_df, "id", "kundenummer", "navn") == [
        ("1", "A", "Firma AS"),
        ("2", "C", "Firma AS"),
        ("3", "B", "Ny AS"),
    ]
    assert get_read_table_names(read_spy) == {"customers"}


class SourceChangeSimulator:
    """Write synthetic changes to the sample as JSON lines and track the resulting source state."""

    LINKS = (
        "bygg_id",
        "eiendnr",
        "byggNavnId",
        "projectId",
        "name",
        "projectName",
        "firma_navn",
    )

    def __init__(self, site, sample_dir):
        self.site, self.chance = site, random.Random(3)
        self.folder = site.input_dir / "arrivals"
        polled = read_input(sample_dir, "polled_entities")
        self.given = {(row["entity"], row["record_id"]): row for row in polled}
        self.codes = read_input(sample_dir, "code_lists")
        self.waiting = sorted(
            read_input(sample_dir, "webhook_events"), key=lambda row: row["seq"]
        )
        self.records, self.events = {}, []

    def _changed(self, key) -> dict:
        """Return the record with some join keys copied from a random record of the same entity."""
        other = self.chance.choice(
            [row for row in self.given.values() if row["entity"] == key[0]]
        )
        record, other_record = (
            json.loads(row["record"]) for row in (self.given[key], other)
        )
        record |= {
            n: other_record.get(n)
            for n in self.LINKS
            if n in record and self.chance.random() < 0.5
        }
        return self.given[key] | {"record": json.dumps(record)}

    def step(self) -> None:
        half = len(self.waiting) // 2
        new_events, self.waiting = self.waiting[:half], self.waiting[half:]
        changes = list(self.given.values())
        if self.records:
            keys = self.chance.sample(sorted(self.given), len(self.given) // 8)
            changes = [*map(self._changed, keys[::2])]
            changes += [self.given[key] | {"deleted": True} for key in keys[1::2]]
        self.events += new_events
        self.records |= {(row["entity"], row["record_id"]): row for row in changes}
        self.site.land_lines(
            self.folder, *changes, *(row | {"seq": None} for row in new_events)
        )
        self.site.new_input()
        self.site.land("code_lists", *self.codes)
        self.site.land("webhook_events", *self.events)
        self.site.land(
            "polled_entities", *(r for r in self.records.values() if "deleted" not in r)
        )

    def run(self):
        settings = self.site.settings(input_paths={"arrivals": str(self.folder)})
        return self.site.run(standing.hub_standing_views, settings)


def build_expected_change_log(
    view, step, before: list[dict], after: list[dict]
) -> list[dict]:
    old, new = ({row[view.key]: row for row in rows} for rows in (before, after))
    return [
        {
            "step": step,
            "view_name": view.name,
            "row_key": str(key),
            "change": (
                "insert" if key not in old else "update" if key in new else "delete"
            ),
            "changed_columns": sorted(
                name
                for name in new.get(key, ())
                if key in old and old[key][name] != new[key][name]
            ),
            "label": new.get(key, {}).get(view.label),
            "amount": new.get(key, {}).get(view.amount),
        }
        for key in old | new
        if old.get(key) != new.get(key)
    ]


def test_hub_views_match_reference_after_each_step_despite_crashes(
    site, data_dir, monkeypatch
):
    def is_totals_table(table, _version) -> bool:
        return table.folder.name == standing.AREA_TOTALS.name

    simulator, expected_log = SourceChangeSimulator(site, data_dir / "sf0.01"), []
    expected = {view: [] for view in standing.PUBLISHED_VIEWS}
    for step in (1, 2, 3):
        if step == 3:
            simulator.codes = simulator.codes[::2]
        simulator.step()
        with track_full_table_reads() as read_spy:
            if step == 2:
                with crash_before(monkeypatch, KeyedTable, "_commit", is_totals_table):
                    simulator.run()
                with crash_before(
                    monkeypatch, BatchLog, "append", lambda _log, _df, n: n == 2
                ):
                    simulator.run()
            log_df = simulator.run()
        assert step != 2 or get_read_table_names(read_spy) == {"energy_thresholds"}
        for view in standing.PUBLISHED_VIEWS:
            before, expected[view] = (
                expected[view],
                run_reference_sql(view.name, site.input_dir).to_pylist(),
            )
            assert_same_rows(
                collect_dicts(site.stored(f"entities/standing/{view.name}")),
                expected[view],
            )
            expected_log += build_expected_change_log(
                view, step, before, expected[view]
            )
        assert_same_rows(collect_dicts(log_df), expected_log)
    changed_cols = {name for row in expected_log for name in row["changed_columns"]}
    assert changed_cols >= {
        "owner_id",
        "image_link",
        "energy_grade",
        "total_area",
        "project_name",
    }
    rejected_df = site.store.log("quarantine/arrivals").read("reason string")
    assert set(values(rejected_df, "reason")) == {
        "bad_key",
        "bad_payload",
        "bad_signature",
    }


@pytest.mark.parametrize("split_bytes", ["2k", "128m"])
def test_lines_are_ordered_by_file_and_position_across_restarts(
    site, spark, split_bytes
):
    def make_request(key, n):
        return {
            "topic": "lease",
            "entity_key": key,
            "signature": DEMO_SECRET,
            "payload": {"n": n},
        }

    folder = site.input_dir / "arrivals"
    # The truncated line is synthetic test data.
    lines = [*(make_request(f"k{n % 3}", n) for n in range(300)), '{"topic": "l']
    site.land_lines(folder, *lines, number=8)
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        site.run(ingest.webhook_line_ingest)
        site.land_lines(folder, make_request("k0", "landed late"), number=7)
        site.land_lines(folder, make_request("k1", "newest"), number=10)
        staged_df = site.run(ingest.webhook_line_ingest)
    assert values(staged_df, "entity_key", "seq >> 32", "seq & 65535", "payload") == [
        ("k0", 8, 298, '{"n":297}'),
        ("k1", 10, 1, '{"n":"newest"}'),
        ("k2", 8, 300, '{"n":299}'),
    ]
    rejected_df = site.stored("quarantine/webhooks/table=unreadable")
    assert values(rejected_df, "seq & 65535", "reason") == [(301, "bad_line")]
