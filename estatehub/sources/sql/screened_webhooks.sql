-- Each request once, with its readable object and the reason for refusing it, if any.
WITH parsed AS (SELECT DISTINCT *, TRY_CAST(payload AS JSON) AS sent FROM webhook_events)
SELECT
    * EXCLUDE (sent),
    CASE WHEN topic IN ('bureau', 'sanctions') AND json_type(sent) = 'VARCHAR'
         THEN TRY_CAST(json_extract_string(sent, '$') AS JSON) ELSE sent END AS doc,
    as_id(entity_key) AS id,
    CASE WHEN signature IS DISTINCT FROM 'demo-hook-secret' THEN 'bad_signature'
         WHEN coalesce(entity_key, '') = '' THEN 'bad_key'
         WHEN id IS NULL AND topic IN
             ('contact', 'user', 'project', 'sale', 'ticket', 'ticket_message', 'document')
             THEN 'bad_key'
         WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_payload' END AS reason
FROM parsed
