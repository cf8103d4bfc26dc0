SELECT
    record_id AS id,
    as_text(doc, '$.kontrakt_id') || '.' || upper(as_text(doc, '$.firma_id')) AS contract_id,
    as_number(doc, '$.garantibelop') AS amount
FROM polled_records WHERE entity = 'guarantee' AND as_json(doc, '$.garanti_id') IS NOT NULL
