SELECT
    record_id AS id,
    as_text(doc, '$.navn') AS navn,
    as_text(doc, '$.bygg') AS bygg,
    as_time(doc, '$.gyldig_til') AS gyldig_til
FROM polled_records
WHERE entity = 'rental_object' AND (gyldig_til IS NULL OR gyldig_til >= '2025-12-31 00:00:00Z')
