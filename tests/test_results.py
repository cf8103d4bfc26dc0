"""Test every job against an independent reference result, on sample and corrupted inputs."""

from __future__ import annotations

import bisect
import json
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from estatehub import specification
from estatehub.jobs import all_jobs
from tests import brute_force
from tests.rough import write_corrupted_inputs
from tests.support import assert_same_rows, read_input, run_reference_sql

SQL_SPEC_JOBS = [name for name in all_jobs() if specification.has(name)]
BRUTE_FORCE_JOBS = [name for name in all_jobs() if hasattr(brute_force, name)]
APPROXIMATE_JOBS = [
    "approx_key_counts",
    "task_duration_quantiles",
    "ticket_category_suggestion",
]
SEPARATELY_TESTED_JOBS = [
    "golden_output_check",
    "hub_standing_views",
    "meter_restatement_merge",
    "raw_webhook_ingest",
    "refresh_changes",
    "topic_delivery",
    "webhook_line_ingest",
]

# JSON columns are compared after parsing. Display columns have no fixed format and are skipped.
JSON_COLUMNS = {"payload", "body", "item"}
DISPLAY_COLUMNS = {"hub_value", "legacy_value"}


@pytest.fixture(scope="module", params=["sample", "rough"])
def input_dir(request, spark, data_dir, tmp_path_factory):
    sample_dir = data_dir / "sf0.01"
    if request.param == "rough":
        return write_corrupted_inputs(sample_dir, tmp_path_factory.mktemp("rough"))
    return sample_dir


@pytest.fixture(scope="module")
def result_of(request, spark, input_dir):
    """Yield a function that returns a job's result as an Arrow table.

    The jobs of the selected tests are submitted up front to a small thread pool.
    """

    def run_job(name):
        return all_jobs()[name](spark, str(input_dir)).toArrow()

    cases = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    selected_jobs = dict.fromkeys(
        case["job"] for case in cases if {"job", "input_dir"} <= set(case)
    )
    pool = ThreadPoolExecutor(4)
    futures = {name: pool.submit(run_job, name) for name in selected_jobs}
    yield lambda name: futures[name].result() if name in futures else run_job(name)
    pool.shutdown(cancel_futures=True)


def test_every_job_is_covered():
    assert set(all_jobs()) == {
        *SQL_SPEC_JOBS,
        *BRUTE_FORCE_JOBS,
        *APPROXIMATE_JOBS,
        *SEPARATELY_TESTED_JOBS,
    }


@pytest.mark.parametrize("job", SQL_SPEC_JOBS)
def test_result_matches_reference_sql(job, result_of, input_dir):
    actual = result_of(job)
    expected = run_reference_sql(job, input_dir)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
    assert expected.num_rows > 0


@pytest.mark.parametrize("job", BRUTE_FORCE_JOBS)
def test_result_matches_brute_force(job, result_of, input_dir):
    actual = [
        {
            name: json.loads(value) if name in JSON_COLUMNS and value else value
            for name, value in row.items()
            if name not in DISPLAY_COLUMNS
        }
        for row in result_of(job).to_pylist()
    ]
    expected = list(getattr(brute_force, job)(input_dir))
    assert_same_rows(actual, expected)
    assert expected


def test_topic_delivery_sends_changed_rows_on_each_run(result_of, input_dir):
    actual = [
        row | {"body": json.loads(row["body"]) if row["method"] == "POST" else None}
        for row in result_of("topic_delivery").to_pylist()
    ]
    assert_same_rows(actual, list(brute_force.topic_requests(input_dir)))
    assert {row["run_no"] for row in actual} == {1, 2}


def test_approx_key_counts_are_within_tolerance(result_of, input_dir):
    distinct_keys = defaultdict(set)
    for row in read_input(input_dir, "webhook_events"):
        for period in (
            (f"{row['received_at']:%Y-%m}", "all") if row["entity_key"] else ()
        ):
            distinct_keys[row["topic"], period].add(row["entity_key"])
    rows = result_of("approx_key_counts").to_pylist()
    assert sorted((row["topic"], row["period"]) for row in rows) == sorted(
        distinct_keys
    )
    for row in rows:
        exact_count = len(distinct_keys[row["topic"], row["period"]])
        assert abs(row["approx_keys"] - exact_count) <= max(2, 0.05 * exact_count)


def test_duration_quantiles_are_within_rank_tolerance(result_of, input_dir):
    durations = defaultdict(list)
    for row in run_reference_sql("workflow_rows", input_dir).to_pylist():
        if row["source_table"] == "task" and None not in (
            row["task_def_key_"],
            row["duration_"],
        ):
            bisect.insort(durations[row["task_def_key_"]], row["duration_"])
    rows = result_of("task_duration_quantiles").to_pylist()
    assert sorted(row["task_def_key_"] for row in rows) == sorted(durations)
    for row in rows:
        ranked = list(enumerate(durations[row["task_def_key_"]], 1))
        assert row["tasks"] == len(ranked)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            target, tolerance = quantile * len(ranked), 0.01 * len(ranked) + 1
            assert row[name] in [
                duration for rank, duration in ranked if abs(rank - target) <= tolerance
            ]


def test_suggestions_use_training_labels_and_depend_only_on_title(result_of, input_dir):
    tickets = {
        row["ticket_id"]: row
        for row in run_reference_sql("live_tickets", input_dir).to_pylist()
    }
    rows = result_of("ticket_category_suggestion").to_pylist()
    assert sorted(row["ticket_id"] for row in rows) == sorted(tickets)
    train_labels = {row["label"] for row in rows if row["split"] == "train"}
    suggestion_by_title = {}
    for row in rows:
        ticket = tickets[row["ticket_id"]]
        labelled_split = "train" if row["ticket_id"] % 5 else "test"
        assert row["label"] == ticket["category_id"]
        assert row["split"] == (
            "unlabelled" if row["label"] is None else labelled_split
        )
        assert row["suggested"] in train_labels
        title = (ticket["title"] or "").strip(" ").lower()
        assert (
            suggestion_by_title.setdefault(title, row["suggested"]) == row["suggested"]
        )


def test_suggestions_beat_majority_class_baseline_on_held_out_tickets(spark, data_dir):
    job = all_jobs()["ticket_category_suggestion"]
    rows = job(spark, str(data_dir / "sf0.1")).collect()
    majority_label = Counter(
        row.label for row in rows if row.split == "train"
    ).most_common(1)[0][0]
    held_out = [row for row in rows if row.split == "test"]
    gain = sum(
        (row.suggested == row.label) - (row.label == majority_label) for row in held_out
    )
    assert len(held_out) >= 300
    assert gain / len(held_out) >= 0.3
