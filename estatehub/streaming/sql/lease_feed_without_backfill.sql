SELECT seq, entity_key, payload
FROM accepted_webhooks WHERE topic = 'lease'
QUALIFY received_at >= '2025-07-01 00:00:00Z'
    AND json_normalize(doc)
        IS DISTINCT FROM lag(json_normalize(doc)) OVER (PARTITION BY entity_key ORDER BY seq)
