"""Validate webhook requests and deduplicate them to the latest request per entity.

Each request contains a full entity. The latest is chosen by arrival order, regardless of payload
timestamps. A tombstone (``_deleted``) is treated like any other payload: each mart decides
whether to filter it out.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatehub.functions import documents
from estatehub.functions.fields import (
    Field,
    Node,
    flag,
    json_text,
    otherwise,
    with_parsed_json,
    shred,
    text,
)
from estatehub.functions.keys import ID_PATTERN
from estatehub.operators.ranking import first_per_key
from estatehub.settings import Settings
from estatehub.storage.tables import TableGroup
from estatehub.workspace import Workspace

logger = logging.getLogger(__name__)

# Topics keyed by an integer id, and topics whose payload may be double-encoded as a JSON string.
ID_TOPICS = (
    "contact",
    "user",
    "project",
    "sale",
    "ticket",
    "ticket_message",
    "document",
)
DOUBLE_ENCODING_TOPICS = ("bureau", "sanctions")

TOMBSTONE_FIELD = otherwise(flag("_deleted"), "false")
STAGED_SCHEMA = """
    topic string, entity_key string, seq bigint, received_at timestamp, payload string,
    is_deleted boolean
"""
REJECTION_COLUMNS = ("seq", "topic", "entity_key", "received_at", "reason")

PayloadLayout = Mapping[str, Field] | None

_DOCUMENT = Node("document", documents.WRAPPED_ROOT_PATH)


def tables(workspace: Workspace) -> TableGroup:
    """Return the staging tables, one per topic, that hold the latest request for each entity."""
    return workspace.store.tables(
        "staging/webhooks", by="topic", key=["entity_key"], sequence="seq"
    )


def parse_envelopes(requests_df: DataFrame, key_names: Mapping[str, str]) -> DataFrame:
    """Parse each ``body`` of the form ``{"<key name>": ..., "payload": ...}`` into event log columns.

    Topics not in `key_names` use ``id``. ``is_readable`` is true if the body is a single object.
    """

    def build_key_sql(body: Node) -> str:
        when_clauses = (
            f"WHEN {topic!r} THEN {text(name)(body)}"
            for topic, name in key_names.items()
        )
        default_sql = text("id")(body)
        return (
            f"CASE topic {' '.join(when_clauses)} ELSE {default_sql} END"
            if key_names
            else default_sql
        )

    fields = {
        "entity_key": build_key_sql,
        "payload": json_text("payload"),
        "is_readable": Node.is_object,
    }
    return shred(
        with_parsed_json(requests_df, "body", "body", any_depth=True), "body", fields
    )


def _with_parsed_document(requests_df: DataFrame) -> DataFrame:
    """Add the parsed payload as ``document``, unwrapping it first if it is double-encoded."""
    decoded_sql = documents.unwrap_double_encoded("payload")
    payload_sql = f"IF(topic IN {DOUBLE_ENCODING_TOPICS}, {decoded_sql}, payload)"
    return with_parsed_json(requests_df, payload_sql, "document", any_depth=True)


def validate_requests(
    events_df: DataFrame, secret: str, id_topics: Collection[str] = ID_TOPICS
) -> DataFrame:
    """Validate requests, dropping the signature and adding a rejection ``reason`` (null if valid).

    Signatures are compared by digest, which keeps the secret out of query plans and logs. The
    parsed ``document`` column is retained so that later steps do not parse the payload again.
    """
    digest = hashlib.sha256(secret.encode()).hexdigest()
    is_id_topic = f"topic IN ({', '.join(map(repr, id_topics)) or 'NULL'})"
    is_valid_key = (
        f"IF({is_id_topic}, entity_key RLIKE r'{ID_PATTERN}', entity_key != '')"
    )
    return _with_parsed_document(events_df).selectExpr(
        "* EXCEPT (signature)",
        f"""
        CASE WHEN NOT sha2(signature, 256) <=> '{digest}' THEN 'bad_signature'
             WHEN {is_valid_key} IS NOT TRUE THEN 'bad_key'
             WHEN NOT {_DOCUMENT.is_object()} THEN 'bad_payload' END AS reason
        """,
    )


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return one row per rejected request, without its signature or payload."""
    return (
        validated_df.filter("reason IS NOT NULL").select(*REJECTION_COLUMNS).distinct()
    )


def prepare_for_staging(validated_df: DataFrame) -> DataFrame:
    """Replace ``document`` with an ``is_deleted`` flag, and null the payload of rejected requests."""
    return validated_df.selectExpr(
        "* EXCEPT (payload, document)",
        "IF(reason IS NULL, payload, NULL) AS payload",
        f"{TOMBSTONE_FIELD(_DOCUMENT)} AS is_deleted",
    )


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Keep the latest accepted request per topic and key, and one copy of each rejected request.

    Expects the output of `prepare_for_staging`.
    """
    rejected_seq = F.expr("IF(reason IS NULL, NULL, seq)")
    return first_per_key(
        requests_df, ["entity_key", "topic", rejected_seq], F.desc("seq")
    )


def _filter_by_topic(requests_df: DataFrame, topic: str) -> DataFrame:
    """Filter to one topic and make it a literal, so the optimizer prunes other topics' branches."""
    return requests_df.filter(F.col("topic") == topic).withColumn("topic", F.lit(topic))


def _extract_typed_fields(
    requests_df: DataFrame, topic: str, fields: PayloadLayout
) -> DataFrame:
    key_sql = "try_cast(entity_key AS BIGINT)" if topic in ID_TOPICS else "entity_key"
    keyed_df = requests_df.selectExpr(
        f"{key_sql} AS entity_key", "seq", "received_at", "payload", "document"
    )
    return shred(keyed_df, "document", fields or {})


def from_staging(
    staged_df: DataFrame, topic: str, fields: PayloadLayout = None
) -> DataFrame:
    """Parse a topic's staging table into the same schema as `current`."""
    return _extract_typed_fields(
        _with_parsed_document(_filter_by_topic(staged_df, topic)), topic, fields
    )


def versions(
    events_df: DataFrame, secret: str, topic: str, fields: PayloadLayout = None
) -> DataFrame:
    """Return all accepted webhooks for a topic, with a typed ``entity_key`` and the given `fields`."""
    validated_df = validate_requests(_filter_by_topic(events_df, topic), secret)
    return _extract_typed_fields(validated_df.filter("reason IS NULL"), topic, fields)


def current(
    events_df: DataFrame, secret: str, topic: str, fields: PayloadLayout = None
) -> DataFrame:
    """Return the latest accepted webhook for each entity. Only the fields in use are shuffled."""
    return first_per_key(
        versions(events_df, secret, topic, fields), ["entity_key"], F.desc("seq")
    )


def select_fields_with_key(webhooks_df: DataFrame, key: str) -> DataFrame:
    """Rename ``entity_key`` to `key`, and drop the request metadata and raw payload."""
    return webhooks_df.withColumnRenamed("entity_key", key).drop(
        "seq", "received_at", "payload"
    )


def webhook_rejections(
    spark: SparkSession, input_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Quarantine the requests that fail validation, and report their counts by topic and reason."""
    workspace = Workspace(spark, input_dir, settings)
    rejected_df = rejected(
        validate_requests(
            workspace.inputs.table("webhook_events"), workspace.settings.webhook_secret
        )
    )
    quarantined_df = (
        workspace.store.table("quarantine/webhook_audit", ["seq"])
        .replace(rejected_df)
        .read()
    )
    report_path = workspace.store.report(
        "webhook_rejections", quarantined_df.groupBy("topic", "reason").count()
    )
    logger.info("rejections by topic and reason are in %s", report_path)
    return quarantined_df
