SELECT seq, topic, entity_key, received_at, reason FROM screened_webhooks WHERE reason IS NOT NULL
