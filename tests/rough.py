"""Generate a copy of the sample inputs with synthetic data quality issues injected for testing."""

from __future__ import annotations

import json
import random
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import arrow_schema, read_input

CORRUPTION_RATE = 0.08

# Input table -> (key columns, other non-nullable columns).
RELIABLE_COLUMNS = {
    "webhook_events": (["seq"], ["received_at", "topic"]),
    "polled_entities": (["entity", "record_id"], ["record"]),
    "code_lists": (["list_name", "code"], ["record"]),
    "poll_responses": (["response_id"], ["endpoint", "run_no", "fetched_at", "body"]),
    "workflow_changes": (["lsn"], ["committed_at", "id_", "op", "source_table"]),
    "erp_contracts": (["record_id"], []),
    "erp_contract_lines": (["unik_id"], []),
    "erp_invoices": (["seq"], ["run_no"]),
    "meter_readings": (["seq"], ["series"]),
    "legacy_entities": (["update_no"], ["dataset", "entity_id", "exported_at"]),
    "outbound_messages": (["message_id"], ["published_at", "subscription"]),
    "hub_log": (["unique_id"], ["event_type", "logged_at"]),
}
JSON_COLUMNS = {"payload", "record", "body", "entity", "info"}
WRONG_TYPE_VALUES = (
    None,
    "",
    "  ",
    0,
    7,
    2.5,
    True,
    "TRUE",
    [],
    {},
    [None],
    '{"id":"x"}',
    "a\n",
)


class DataCorruptor:
    """Replace values with nulls, wrong types, format variants or values seen at the same path."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.seen = defaultdict(list)

    def borrowed(self, path: str):
        """Sample a value already seen at `path`, biased toward the first to create hot keys."""
        pool = self.seen[path]
        return pool[0] if self.random.random() < 0.4 else self.random.choice(pool)

    def json_value(self, value, path: str):
        self.seen[path].append(value)
        if path.count("/") and self.random.random() < CORRUPTION_RATE:
            variants = (
                [value.upper(), value.lower(), f"{value} ", f"{value}\U0001f3e0"]
                if isinstance(value, str)
                else [json.dumps(value)]
            )
            return self.random.choice(
                self.random.choice([WRONG_TYPE_VALUES, variants, [self.borrowed(path)]])
            )
        if isinstance(value, dict):
            names = [
                name for name in value if self.random.random() > CORRUPTION_RATE / 4
            ]
            return {
                name: self.json_value(value[name], f"{path}/{name}") for name in names
            }
        if isinstance(value, list):
            return [self.json_value(item, f"{path}/") for item in value]
        return value

    def json_text(self, text: str | None, path: str) -> str | None:
        try:
            value = json.loads(text or "")
        except ValueError:
            return text
        corrupted = json.dumps(
            self.json_value(value, path), ensure_ascii=self.random.random() < 0.5
        )
        truncate = self.random.random() < CORRUPTION_RATE / 8 and not path.startswith(
            "poll_responses"
        )
        return corrupted[:-3] if truncate else corrupted

    def row(self, row: dict, path: str, key_columns=(), required_columns=()) -> dict:
        corrupted = dict(row)
        for name, value in row.items():
            field_path = f"{path}.{name}"
            if name in key_columns:
                continue
            if name in JSON_COLUMNS:
                corrupted[name] = self.json_text(value, field_path)
            elif isinstance(value, dict):
                corrupted[name] = self.row(value, field_path)
            elif value:
                self.seen[field_path].append(value)
                if (
                    self.random.random() < CORRUPTION_RATE
                    and name != "run_no"
                    and name != "endpoint"
                ):
                    corrupted[name] = self.borrowed(field_path)
            if (
                name not in required_columns
                and self.random.random() < CORRUPTION_RATE / 3
            ):
                corrupted[name] = None
        return corrupted


def write_corrupted_inputs(source_dir: Path, target_dir: Path, seed: int = 1) -> Path:
    """Write a corrupted copy of each input, in random row order and split across two files."""
    corruptor = DataCorruptor(seed)
    for table, (key_columns, required_columns) in RELIABLE_COLUMNS.items():
        corrupted_by_key, rows = {}, []
        for row in read_input(source_dir, table):
            key = tuple(row[name] for name in key_columns)
            if key not in corrupted_by_key:
                corrupted_by_key[key] = corruptor.row(
                    row, table, key_columns, required_columns
                )
            rows.append(corrupted_by_key[key])
        corruptor.random.shuffle(rows)
        table_dir = target_dir / f"{table}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(2):
            part_table = pa.Table.from_pylist(rows[part::2], arrow_schema(table))
            pq.write_table(part_table, table_dir / f"part-{part}.parquet")
    return target_dir
