SELECT *, coalesce(as_flag(doc, '$._deleted'), false) AS is_deleted
FROM screened_webhooks
WHERE reason IS NULL
