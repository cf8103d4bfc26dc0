SELECT
    entity_key || ':crm-document' AS id,
    TRY_CAST(entity_key AS BIGINT) AS document_id,
    as_text(doc, '$.kundeNummer') AS kundenummer,
    as_text(doc, '$.kontraktLenke') AS link
FROM current_webhooks
WHERE topic = 'document_link' AND regexp_full_match(entity_key, '[0-9]{1,18}') AND document_id > 0
