"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from estatehub import Settings, specification
from estatehub.settings import DEMO_SECRET
from estatehub.sources.inputs import SCHEMAS
from estatehub.storage.store import Store


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


@functools.cache
def arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def read_input(input_dir: Path, table: str) -> list[dict]:
    return pq.read_table(Path(input_dir) / f"{table}.parquet").to_pylist()


def as_json(value) -> str | None:
    """Serialize to JSON. Strings and None pass through so that tests can land malformed JSON."""
    return value if value is None or isinstance(value, str) else json.dumps(value)


class Site:
    """A hub test environment with initially empty inputs and a store that persists across jobs."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.input_dir = root / "input"
        self.store_dir = root / "store"
        self.store = Store(spark, str(self.store_dir))
        self._files = itertools.count()
        self._seq = itertools.count(1000)

    def new_input(self) -> None:
        """Switch to empty inputs but keep the store, as when a new poll replaces the last one."""
        self.input_dir = self.input_dir.with_name(f"input-{next(self._files)}")

    def land(self, table: str, *rows: dict) -> None:
        """Add one Parquet file to an input table. Streams read files in landing order."""
        number = next(self._files)
        path = self.input_dir / f"{table}.parquet" / f"part-{number:05}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = path.with_name(f".{path.name}")
        pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), temp_path)
        os.utime(temp_path, (1_700_000_000 + number,) * 2)
        temp_path.rename(path)

    def land_lines(self, directory: Path, *records, number: int | None = None) -> None:
        """Write a numbered JSON Lines file. Strings are written verbatim."""
        directory.mkdir(parents=True, exist_ok=True)
        lines = (
            x if isinstance(x, str) else json.dumps(x, default=str) for x in records
        )
        (directory / f"{number or next(self._files)}.jsonl").write_text(
            "\n".join(lines)
        )

    def webhook(self, topic, key, payload, at="2025-01-15", **overrides) -> dict:
        """Build a webhook event with a valid signature and the next sequence number."""
        return {
            "seq": next(self._seq),
            "received_at": utc(at),
            "topic": topic,
            "entity_key": None if key is None else str(key),
            "signature": DEMO_SECRET,
            "payload": as_json(payload),
        } | overrides

    def push(self, topic: str, payloads: dict, at="2025-01-15") -> None:
        events = (
            self.webhook(topic, key, payload, at) for key, payload in payloads.items()
        )
        self.land("webhook_events", *events)

    def poll(self, entity: str, records: dict) -> None:
        rows = (
            {"record_id": str(key), "record": as_json(v)} for key, v in records.items()
        )
        self.land("polled_entities", *(row | {"entity": entity} for row in rows))

    def list_codes(self, name: str, records: dict) -> None:
        rows = ({"code": str(key), "record": as_json(v)} for key, v in records.items())
        self.land("code_lists", *(row | {"list_name": name} for row in rows))

    def respond(self, endpoint: str, run_no: int, *bodies) -> None:
        metadata = {
            "endpoint": endpoint,
            "run_no": run_no,
            "fetched_at": utc("2025-01-01"),
        }
        rows = (
            metadata | {"response_id": next(self._seq), "body": as_json(body)}
            for body in bodies
        )
        self.land("poll_responses", *rows)

    def settings(self, **choices) -> Settings:
        return Settings(store_dir=str(self.store_dir), **choices)

    def run(self, job, settings: Settings | None = None, **job_kwargs) -> DataFrame:
        """Run a job, creating an empty table for each input that the test has not landed."""
        for table in SCHEMAS:
            if not (self.input_dir / f"{table}.parquet").exists():
                self.land(table)
        return job(
            self.spark, str(self.input_dir), settings or self.settings(), **job_kwargs
        )

    def stored(self, name: str) -> DataFrame:
        return self.store.table(name).read()

    def report(self, name: str) -> list[str]:
        """Return the lines of the latest version of a CSV report, excluding headers."""
        latest_dir = max((self.store_dir / "reports" / name).glob("0*"))
        parts = sorted(latest_dir.glob("part-*"))
        return [line for part in parts for line in part.read_text().splitlines()[1:]]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted scalars for a single column. Nulls sort first."""
    rows = [
        tuple(row.values()) for row in collect_dicts(df.selectExpr(*columns or ["*"]))
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in rows]


def measure_scan_bytes(df: DataFrame) -> int:
    """Execute the query and return the total size of the files selected by its scans."""

    def sum_scan_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_bytes(node.plan())
        size_metric = node.metrics().get("filesSize")
        children = node.children()
        node_bytes = size_metric.get().value() if size_metric.isDefined() else 0
        return node_bytes + sum(
            sum_scan_bytes(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_scan_bytes(df._jdf.queryExecution().executedPlan())


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(
            sorted((name, _to_hashable(inner)) for name, inner in value.items())
        )
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Compare rows as multisets and report a sample of the extra and missing rows on failure."""
    actual_counts = Counter(map(_to_hashable, actual))
    expected_counts = Counter(map(_to_hashable, expected))
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    if extra or missing:
        pytest.fail(
            f"{len(extra)} extra: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"
        )


def run_reference_sql(name: str, input_dir: Path, **filters: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB. `filters` maps input tables to WHERE predicates."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                query = (
                    f"FROM read_parquet('{files}') WHERE {filters.get(table, 'true')}"
                )
                connection.execute(f"CREATE VIEW {table} AS {query}")
        return pa.table(connection.sql(specification.build_query(name)))


@contextmanager
def spark_settings(spark, settings: dict):
    """Temporarily override Spark session configuration."""
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def frame(spark, schema: str, *rows) -> DataFrame:
    """Create a small DataFrame. Single-column rows may be passed as bare values."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    tuples = (row if isinstance(row, tuple) else (row,) for row in rows)
    records = [dict(zip(pa_schema.names, row, strict=True)) for row in tuples]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema))


def evaluate_expression(spark, expression, cases, data_type: str = "string") -> dict:
    """Evaluate an expression over column ``x`` and map each input case to its result."""
    df = frame(spark, f"x {data_type}", *cases).select("x", expression.alias("y"))
    return {row["x"]: row["y"] for row in collect_dicts(df)}


@contextmanager
def crash_before(monkeypatch, owner, method: str, when=lambda *args: True):
    """Inject a failure before calls to `method` that match `when`; expect the block to raise it."""
    original = getattr(owner, method)

    def fail_on_match(*args, **kwargs):
        if when(*args):
            raise RuntimeError("made-up crash")
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(owner, method, fail_on_match)
        yield
