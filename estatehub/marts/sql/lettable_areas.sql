SELECT
    record_id, doc,
    as_text(doc, '$.bygg_id') AS bygg_id,
    as_text(doc, '$.grunn_id') AS grunn_id,
    as_text(doc, '$.kontrakt_id') AS kontrakt_id,
    as_text(doc, '$.areal_type') AS areal_type,
    as_number(doc, '$.fysisk_areal') AS physical,
    as_number(doc, '$.ledig_areal') AS vacant,
    as_number(doc, '$.markedspris_ledig_areal') AS price,
    IF(kontrakt_id IS NULL OR kontrakt_id = '-', 0, physical) AS rented
FROM polled_records WHERE entity = 'area'
