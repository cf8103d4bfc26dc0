"""Streaming ingestion into staging tables, independent of row order, replays and batching."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estatehub.marts.customers import PUSHED_CONTACT_FIELDS, pushed_contacts
from estatehub.operators.joins import with_key_in
from estatehub.settings import Settings
from estatehub.sources import arrivals, cdc, webhooks
from estatehub.storage.folders import cached, scratch_folder
from estatehub.storage.tables import TableGroup
from estatehub.streaming.runner import for_each_batch, read_stream
from estatehub.workspace import Workspace


def stage_requests(run: Workspace, requests_df: DataFrame) -> None:
    """Write accepted requests to their topic's table and rejected ones to ``quarantine/webhooks``.

    Expects the output of `prepare_for_staging`.
    """
    topic_tables = webhooks.tables(run)
    quarantine = run.store.tables(
        "quarantine/webhooks", by="topic", key=["seq"], sequence="seq"
    )
    deduped_df = webhooks.deduplicate_requests(requests_df).selectExpr(
        "*", "reason IS NULL AS accepted"
    )
    # Write accepted and rejected requests together so the batch is read and parsed only once.
    with topic_tables.landed(deduped_df, "accepted") as landing_dir:
        topic_tables.adopt(
            landing_dir / "accepted=true", StructType.fromDDL(webhooks.STAGED_SCHEMA)
        )
        quarantine.adopt(
            landing_dir / "accepted=false", webhooks.rejected(deduped_df).schema
        )


def stage_webhooks(run: Workspace, held_back: Collection[str] = ()) -> TableGroup:
    """Stage all new webhook events, leaving the topics in `held_back` for a later run."""
    events_df = read_stream(run, "webhook_events")
    if held_back:
        events_df = events_df.filter(~F.col("topic").isin(*held_back))
    prepared_df = webhooks.prepare_for_staging(
        webhooks.validate_requests(events_df, run.settings.webhook_secret)
    )
    checkpoint_name = "-without-".join(["webhooks", *sorted(held_back)])
    for_each_batch(
        run,
        checkpoint_name,
        prepared_df,
        lambda batch_df, _batch_id: stage_requests(run, batch_df),
    )
    return webhooks.tables(run)


def stage_workflow(run: Workspace) -> TableGroup:
    """Upsert new CDC records into one mirror per source table, keeping deletes as tombstones."""
    mirrors = run.store.tables(
        "staging/workflow", by="source_table", key=["id_"], sequence="lsn"
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        mirrors.upsert(cdc.get_latest_changes(batch_df))

    for_each_batch(run, "workflow", read_stream(run, "workflow_changes"), process_batch)
    return mirrors


def webhook_ingest(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Ingest signed webhook requests into current-state tables and return all topics' rows."""
    return stage_webhooks(Workspace(spark, input_dir, settings)).read(
        webhooks.STAGED_SCHEMA
    )


def webhook_line_ingest(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Like `webhook_ingest`, for requests landing in ``arrivals`` as raw lines with no ``seq``."""
    run = Workspace(spark, input_dir, settings)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_folder(spark) as scratch:
            parsed_df = arrivals.parse_and_sequence(
                batch_df, run.settings.webhook_secret, scratch
            )
            stage_requests(run, arrivals.extract_webhook_requests(parsed_df))

    lines_df = run.inputs.lines(arrivals.INPUT_NAME, run.settings.files_per_batch)
    for_each_batch(run, "webhook_lines", lines_df, process_batch)
    return webhooks.tables(run).read(webhooks.STAGED_SCHEMA)


def workflow_cdc_mirror(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Mirror the workflow engine's two tables from its CDC log and return their current rows."""
    mirrors = stage_workflow(Workspace(spark, input_dir, settings))
    return cdc.exclude_deletes(mirrors.read(cdc.LATEST_CHANGE_SCHEMA)).select(
        "source_table",
        "id_",
        "lsn",
        "proc_inst_id_",
        "proc_def_key_",
        "assignee_",
        "state_",
        "start_time_",
        "end_time_",
        "duration_",
    )


def get_latest_by_event_time(candidates_df: DataFrame) -> DataFrame:
    """Return the maximum ``version`` and ``last_seq`` per contact.

    The output has the same schema as the input, so partial results can be aggregated again.
    """
    return candidates_df.groupBy("contact_id").agg(
        F.max("version").alias("version"), F.max("last_seq").alias("last_seq")
    )


def latest_by_event_time(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Deduplicate contacts by event time rather than arrival order, ignoring stale resends.

    ``is_last_arrival`` is false where the result differs from the staging table. Tombstones are
    kept in the state so that an older event cannot restore a deleted contact.
    """
    run = Workspace(spark, input_dir, settings)
    state = run.store.table("state/contacts_by_event_time", ["contact_id"])
    events_df = read_stream(run, "webhook_events")
    # Structs compare field by field, and a null timestamp sorts lowest.
    candidates_df = pushed_contacts(
        webhooks.versions(
            events_df, run.settings.webhook_secret, "contact", PUSHED_CONTACT_FIELDS
        )
    ).selectExpr(
        "contact_id",
        "struct(updated, seq, is_deleted, name_department, number) AS version",
        "seq AS last_seq",
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if not state.exists:
            state.upsert(get_latest_by_event_time(batch_df))
            return
        with cached(get_latest_by_event_time(batch_df)) as incoming_df:
            existing_df = with_key_in(state.read(), incoming_df.select("contact_id"))
            state.upsert(get_latest_by_event_time(incoming_df.unionByName(existing_df)))

    for_each_batch(run, "contacts_by_event_time", candidates_df, process_batch)
    return (
        state.read()
        .filter("NOT version.is_deleted")
        .selectExpr(
            "contact_id",
            "version.seq",
            "version.updated",
            "version.name_department",
            "version.number",
            "version.seq = last_seq AS is_last_arrival",
        )
    )
