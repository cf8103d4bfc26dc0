SELECT
    seq, received_at, is_deleted,
    entity_key AS envelope_id,
    as_text(doc, '$.greeting') AS name,
    as_text(doc, '$.sender.email') AS sender_email,
    as_flag(doc, '$.completed') AS completed,
    as_flag(doc, '$.expired') AS expired,
    coalesce(as_time(doc, '$.created'), to_timestamp(0)) AS created_at
FROM accepted_webhooks WHERE topic = 'envelope'
