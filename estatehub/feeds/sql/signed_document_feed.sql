WITH sent AS (
    SELECT id AS document_id, doc, as_text(doc, '$.project.type') LIKE '%Property%' AS is_property
    FROM live_webhooks WHERE topic = 'document'
)
SELECT
    document_id || ':crm-document' AS id,
    coalesce(nullif(as_text(doc, '$.header'), ''), name) AS file_name,
    envelope_id, lease_id, contact_id,
    coalesce(signed_at, created_at) AS signed_at,
    IF(is_property, as_text(doc, '$.project.name'), as_text(doc, '$.sale.projectName')) AS project,
    IF(is_property, as_integer(doc, '$.project.projectId'), NULL) AS project_id,
    coalesce(
        as_integer(doc, '$.associate.personId'),
        (SELECT min(person_id) FROM global_user WHERE user_key = owner),
        0
    ) AS created_by
FROM global_document JOIN sent USING (document_id)
WHERE template LIKE 'Signert%'
