SELECT
    record_id AS vendor_id,
    doc AS vendor,
    as_text(doc, '$.navn') AS navn,
    as_text(doc, '$.organisasjonsnummer') AS organisasjonsnummer,
    as_text(doc, '$.aktiv') AS aktiv,
    as_text(doc, '$.engangsleverandor') AS engangsleverandor,
    as_integer(doc, '$.leverandorsperre') AS leverandorsperre
FROM polled_records WHERE entity = 'vendor'
