SELECT
    record_id AS id,
    as_text(doc, '$.kunde_nummer') AS kunde_nummer,
    as_text(doc, '$.purring_nummer') AS purring_nummer,
    coalesce(as_integer(doc, '$.status'), 0) AS status,
    coalesce(as_integer(doc, '$.purring_kode'), 0) AS reminder_type,
    coalesce(as_time(doc, '$.forfallsdato'), to_timestamp(0)) AS due_at,
    coalesce(as_time(doc, '$.faktura_dato'), to_timestamp(0)) AS invoiced_at,
    IF(as_flag(doc, '$.fil_finnes') IS FALSE, '', as_text(doc, '$.pdf_filnavn')) AS pdf_name
FROM polled_records WHERE entity = 'reminder' AND purring_nummer IS NOT NULL
