"""Stage webhooks from listeners that land raw, unparsed request bodies."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.settings import Settings
from estatehub.sources import webhooks
from estatehub.storage.folders import cached
from estatehub.streaming.ingest import stage_requests
from estatehub.streaming.runner import for_each_batch, read_stream
from estatehub.workspace import Workspace

# The envelope field that holds the entity key, for senders that do not use ``id``.
KEY_NAMES = {
    "contact": "contactId",
    "user": "personId",
    "project": "projectId",
    "sale": "saleId",
    "ticket": "ticketId",
    "ticket_message": "ticketMessageId",
    "document": "documentId",
    "document_link": "soDokumentId",
}
_RECEIPT_SCHEMA = (
    "seq bigint, topic string, reason string, entity_key string, is_deleted boolean"
)


def raw_webhook_ingest(
    spark: SparkSession,
    input_dir: str,
    settings: Settings | None = None,
    key_names: Mapping[str, str] = KEY_NAMES,
    id_topics: Collection[str] = webhooks.ID_TOPICS,
) -> DataFrame:
    """Stage the envelopes in ``webhook_bodies`` and return the status of every request.

    Requests are staged in the same tables as those from ``webhook_events``. ``status`` is
    'current', 'superseded', or the rejection reason. Topics in `id_topics` require integer keys.
    """
    workspace = Workspace(spark, input_dir, settings)
    receipts = workspace.store.table("logs/webhook_receipts", ["seq"], sequence="seq")

    def stage_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            stage_requests(workspace, batch_df)
            entity_exprs = (
                f"IF(reason IS NULL, {c}, NULL) AS {c}"
                for c in ("entity_key", "is_deleted")
            )
            receipts.upsert(
                batch_df.selectExpr("seq", "topic", "reason", *entity_exprs).distinct()
            )

    parsed_df = webhooks.parse_envelopes(
        read_stream(workspace, "webhook_bodies"), key_names
    )
    requests_df = webhooks.validate_requests(
        parsed_df, workspace.settings.webhook_secret, id_topics
    ).withColumns(
        {
            "reason": F.expr(
                "IF(is_readable OR reason = 'bad_signature', reason, 'bad_body')"
            ),
            "received_at": F.expr("timestamp(NULL)"),
        }
    )
    for_each_batch(
        workspace,
        "webhook_bodies",
        webhooks.prepare_for_staging(requests_df.drop("is_readable")),
        stage_batch,
    )
    staged_df = webhooks.tables(workspace).read(webhooks.STAGED_SCHEMA)
    return (
        receipts.read(_RECEIPT_SCHEMA)
        .join(
            staged_df.selectExpr("seq", "topic", "true AS is_staged"),
            ["seq", "topic"],
            "left",
        )
        .selectExpr(
            "seq",
            "topic",
            "coalesce(reason, IF(is_staged, 'current', 'superseded')) AS status",
            "entity_key",
            "is_deleted",
        )
    )
