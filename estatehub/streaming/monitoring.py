"""Collect feed failures from the hub's event log, which is polled in overlapping windows."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions.fields import shred, text
from estatehub.operators.ranking import with_row_number
from estatehub.settings import Settings
from estatehub.streaming.runner import for_each_batch, read_stream
from estatehub.workspace import Workspace

RECENT_WINDOW = timedelta(minutes=15)

FAILURE_FIELDS = {
    "sink_id": text("event.sinkFail.sinkId", "event.sink_fail.sink_id"),
    "sink_name": text("event.sinkFail.sinkName", "event.sink_fail.sink_name"),
    "connector": text("event.sinkFail.connector", "event.sink_fail.connector"),
    "error": text("event.sinkFail.error", "event.sink_fail.error"),
}


def sink_failures(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Append deduplicated feed failures to the error log and rank the recent ones, newest first.

    A failure is recent if it was logged after ``as_of - RECENT_WINDOW``. `as_of` is an ISO 8601
    timestamp and defaults to the end of the `Settings.as_of` date.
    """
    run = Workspace(spark, input_dir, settings)
    as_of = as_of or (run.settings.as_of + timedelta(days=1)).isoformat()
    failure_log = run.store.log("logs/feed_failures")
    events_df = (
        read_stream(run, "hub_log")
        .filter("event_type = 'SINK_FAIL'")
        .drop("event_type")
    )
    failures_df = shred(events_df, "info", FAILURE_FIELDS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = failure_log.overlapping(
            batch_df.schema, batch_df, rising="logged_at"
        )
        failure_log.append(
            batch_df.distinct().join(existing_df, "unique_id", "left_anti"), batch_id
        )

    for_each_batch(run, "feed_failures", failures_df, process_batch)
    logged_df = failure_log.read(failures_df.schema)
    is_recent = F.col("logged_at") > F.to_timestamp(F.lit(as_of)) - RECENT_WINDOW
    newest_first = F.desc("logged_at"), "unique_id"
    ranked_df = with_row_number(
        logged_df.filter(is_recent), "recent_rank", *newest_first, scratch=run.scratch
    )
    return ranked_df.unionByName(logged_df.filter(~is_recent), allowMissingColumns=True)
