WITH crm AS (
    SELECT
        'property' AS kind, id, as_text(doc, '$.name') AS crm_name,
        coalesce(as_integer(doc, '$.parentId'), -1) AS parent
    FROM listed_codes WHERE list_name = 'ticket_category'
    UNION ALL
    SELECT 'support', id, replace(as_text(doc, '$.name'), 'option=', ''), -1
    FROM listed_codes WHERE list_name = 'support_category'
),
portal AS (
    SELECT code, doc, as_text(doc, '$.Type') AS kind, as_integer(doc, '$.SakskategoriId') AS id
    FROM listed_codes WHERE list_name = 'portal_category' AND as_text(doc, '$.System') = 'crm'
)
SELECT
    kind, id AS category_id,
    coalesce(crm_name, as_text(doc, '$.Navn')) AS name,
    parent,
    as_integer(doc, '$.Id') AS portal_id,
    as_text(doc, '$.Kode') AS portal_code,
    coalesce(crm_name != as_text(doc, '$.Navn'), false) AS renamed
FROM crm LEFT JOIN portal USING (kind, id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY code) = 1
