WITH sources AS (
    SELECT entity AS feed, record_id AS id, doc FROM polled_records
    WHERE entity IN ('erp_project', 'project_process', 'document_line')
    UNION ALL
    SELECT list_name, code, doc FROM listed_codes
    WHERE list_name IN ('company', 'ticket_status', 'target', 'cost_category')
)
SELECT feed, id, as_text(doc, '$.prosjekt_navn') AS label FROM sources WHERE feed = 'erp_project'
UNION ALL
SELECT 'project_reporting', id, NULL FROM sources
WHERE feed = 'erp_project'
    AND as_text(doc, '$.sortering_3') IS DISTINCT FROM '09TID'
    AND as_text(doc, '$.Origin') IS DISTINCT FROM 'Budsjettprosjekt'
    AND coalesce(as_text(doc, '$.prosjekt_gruppe_id'), '') NOT LIKE 'MIG%'
UNION ALL
SELECT feed, id, as_text(doc, '$.Steg') FROM sources
WHERE feed = 'project_process'
    AND as_text(doc, '$.ProsjektId') IS NOT NULL AND as_text(doc, '$.ProsessInstansId') IS NOT NULL
UNION ALL
SELECT feed, id, as_text(doc, '$.KontraktLinjeId') AS label FROM sources
WHERE feed = 'document_line' AND label IS NOT NULL AND as_text(doc, '$.DokumentId') IS NOT NULL
UNION ALL
SELECT feed, id, as_text(doc, '$.navn') FROM sources WHERE feed = 'company'
UNION ALL
SELECT feed, id, as_text(doc, '$.name') FROM sources WHERE feed = 'ticket_status'
UNION ALL
SELECT
    feed,
    concat(nullif(as_text(doc, '$.region'), '') || '-') || as_text(doc, '$.Type') AS target,
    as_text(doc, '$.Maaltall') AS label
FROM sources WHERE feed = 'target' AND target IS NOT NULL AND label IS NOT NULL
QUALIFY id = min(id) OVER (PARTITION BY target)
UNION ALL
SELECT feed, id, IF(id = 'PLED', 'I', as_text(doc, '$.kategorigruppe_id')) FROM sources
WHERE feed = 'cost_category' AND regexp_full_match(id, '[0-9]+|PLED')
