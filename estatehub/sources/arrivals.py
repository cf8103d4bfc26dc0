"""Parse webhook requests and changes to polled records, landed together as JSON Lines.

A listener writes ``<number>.jsonl`` files with increasing numbers, and need not number the lines::

    {"topic": "sale", "entity_key": "7", "signature": "…", "received_at": "…", "payload": "{…}"}
    {"entity": "area", "record_id": "A1", "record": "{…}"}
    {"entity": "area", "record_id": "A2", "deleted": true}

Lines are in arrival order. A line's ``seq`` is derived from its file number and line number, so it
is deterministic regardless of how the files are split into tasks and batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatehub.functions.fields import (
    anything,
    flag,
    instant,
    with_parsed_json,
    shred,
    text,
)
from estatehub.operators.joins import lookup
from estatehub.sources import webhooks
from estatehub.storage.folders import Folder

INPUT_NAME = "arrivals"
# The low bits of ``seq`` hold the 1-based line number, and the remaining bits the file number.
LINE_NUMBER_BITS = 32
UNREADABLE_TOPIC = "unreadable"

LINE_FIELDS = {
    "topic": text("topic"),
    "entity_key": text("entity_key"),
    "signature": text("signature"),
    "received_at": instant("received_at"),
    "payload": anything("payload"),
    "entity": text("entity"),
    "record_id": text("record_id"),
    "record": anything("record"),
    "deleted": flag("deleted"),
}
_IS_POLLED = """
    topic IS NULL AND entity IS NOT NULL AND record_id IS NOT NULL
    AND (deleted IS TRUE OR record IS NOT NULL)
"""
_FILE_SPLIT_COLUMNS = ["file_name", "file_block_start"]


def _validate_lines(lines: DataFrame, secret: str) -> DataFrame:
    lines = with_parsed_json(lines, "value", "value", any_depth=True)
    typed = shred(lines, "value", LINE_FIELDS).withColumn(
        "is_polled", F.expr(_IS_POLLED)
    )
    validated = webhooks.validate_requests(typed, secret).withColumns(
        {
            "reason": F.expr("IF(topic IS NULL, 'bad_line', reason)"),
            "topic": F.coalesce("topic", F.lit(UNREADABLE_TOPIC)),
        }
    )
    return webhooks.prepare_for_staging(validated)


def parse_and_sequence(lines: DataFrame, secret: str, scratch: Folder) -> DataFrame:
    """Parse and validate complete files from `Inputs.lines` once, and assign each line a ``seq``.

    A task reads its file split sequentially, so a line number can be derived from the position in
    the split and the line counts of earlier splits, without sorting the lines. The per-split
    offsets are materialized before the join; otherwise Spark would shuffle all lines before
    discovering how small the offsets table is.
    """
    indexed = lines.withColumn("counter", F.monotonically_increasing_id())
    validated = scratch.keep(_validate_lines(indexed, secret), compression="zstd")
    running_total = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    )
    file_start = (
        F.expr(r"bigint(regexp_extract(file_name, r'(\d+)'))") * 2**LINE_NUMBER_BITS
    )
    offsets = scratch.keep(
        validated.groupBy(*_FILE_SPLIT_COLUMNS)
        .agg(F.max("counter").alias("last"), F.count("*").alias("lines"))
        .select(
            *_FILE_SPLIT_COLUMNS,
            (file_start + running_total - F.col("last")).alias("shift"),
        )
    )
    return lookup(validated, offsets, _FILE_SPLIT_COLUMNS, "inner").withColumn(
        "seq", F.expr("counter + shift")
    )


def extract_webhook_requests(arrivals: DataFrame) -> DataFrame:
    """Return the webhook requests in the format of `webhooks.prepare_for_staging`.

    Lines that are neither a webhook nor a polled change are included with reason 'bad_line'.
    """
    return arrivals.filter("NOT is_polled").select(
        "topic", "entity_key", "seq", "received_at", "payload", "is_deleted", "reason"
    )


def extract_poll_changes(arrivals: DataFrame) -> DataFrame:
    """Return the changes to polled records. Deletes have a null ``record``."""
    return arrivals.filter("is_polled").selectExpr(
        "entity", "record_id", "seq", "IF(deleted, NULL, record) AS record"
    )
