WITH sent AS (
    SELECT id, doc, as_json(doc, '$.customFields') AS f FROM live_webhooks WHERE topic = 'document'
)
SELECT
    id AS document_id,
    as_text(doc, '$.name') AS name,
    as_text(doc, '$.header') AS header,
    as_text(doc, '$.documentTemplate.name') AS template,
    as_integer(doc, '$.contact.contactId') AS contact_id,
    as_integer(doc, '$.associate.personId') AS author_id,
    as_integer(doc, '$.project.projectId') AS project_id,
    as_text(doc, '$.project.name') AS project_name,
    as_text(doc, '$.project.type') AS project_type,
    as_text(doc, '$.sale.projectName') AS sale_project_name,
    as_time(doc, '$.createdDate') AS created_at,
    as_time(doc, '$.updatedDate') AS updated_at,
    coalesce(as_text(f, '/EnvelopeId'), as_text(f, '/esign:EnvelopeId')) AS envelope_id,
    coalesce(as_text(f, '/DocumentId'), as_text(f, '/esign:DocumentId')) AS envelope_document
FROM sent
