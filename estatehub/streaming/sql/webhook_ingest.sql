SELECT topic, entity_key, seq, received_at, payload, is_deleted FROM current_webhooks
