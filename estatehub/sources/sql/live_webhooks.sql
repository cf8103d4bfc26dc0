SELECT * FROM current_webhooks WHERE NOT is_deleted
