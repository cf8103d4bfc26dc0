WITH crm AS (
    SELECT
        id, doc,
        coalesce(
            as_text(doc, '/customFields/EnvelopeId'), as_text(doc, '/customFields/esign:EnvelopeId')
        ) AS e,
        coalesce(
            as_text(doc, '/customFields/DocumentId'), as_text(doc, '/customFields/esign:DocumentId')
        ) AS d,
        nullif(concat(e, d), '') AS signing_key
    FROM live_webhooks WHERE topic = 'document'
),
signed AS (
    SELECT * FROM envelope_documents
    QUALIFY row_number() OVER (PARTITION BY signing_key ORDER BY envelope_id, position) = 1
),
leases AS (
    SELECT
        entity_key AS lease_id,
        as_text(doc, '$.signedDocument.envelopeUid') AS outer_path,
        as_text(doc, '$.signedDocument.documentUid') AS inner_path,
        replace(outer_path, '/envelopes/', '')
            || replace(inner_path, '/api' || outer_path || '/documents/', '') AS signing_key
    FROM current_webhooks WHERE topic = 'lease' AND inner_path != ''
    QUALIFY entity_key = max(entity_key) OVER (PARTITION BY signing_key)
)
SELECT
    id AS document_id,
    signing_key,
    coalesce(s.envelope_id, e) AS envelope_id,
    coalesce(as_text(doc, '$.name'), s.name) AS name,
    as_text(doc, '$.documentTemplate.name') AS template,
    as_integer(doc, '$.contact.contactId') AS contact_id,
    owner, signed_at,
    greatest(as_time(doc, '$.createdDate'), s.created_at) AS created_at,
    greatest(as_time(doc, '$.updatedDate'), s.modified_at) AS updated_at,
    lease_id
FROM crm LEFT JOIN signed s USING (signing_key) LEFT JOIN leases USING (signing_key)
