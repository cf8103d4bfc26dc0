WITH covered AS (
    SELECT facility_id, building_id, as_text(department, '$.byggtype') AS kind
    FROM merged_properties
)
SELECT
    id AS drawing_id,
    as_text(doc, '$.Navn') AS name,
    as_text(doc, '$.BucketFilnavn') AS path,
    list(building_id ORDER BY building_id) AS building_ids,
    string_agg(DISTINCT kind, ',' ORDER BY kind) FILTER (kind IN ('Handel', 'Kontor'))
        AS building_type
FROM polled_records JOIN covered ON facility_id = as_text(doc, '$.byggNavnId')
WHERE entity = 'drawing' AND id IS NOT NULL AND as_text(doc, '$.Fag') = 'Kontraktsvedlegg'
GROUP BY ALL HAVING building_type IS NOT NULL
