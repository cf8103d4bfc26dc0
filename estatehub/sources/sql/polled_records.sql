SELECT entity, record_id, as_id(record_id) AS id, TRY_CAST(record AS JSON) AS doc
FROM polled_entities
