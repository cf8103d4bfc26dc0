SELECT * FROM accepted_webhooks
QUALIFY seq = max(seq) OVER (PARTITION BY topic, entity_key)
