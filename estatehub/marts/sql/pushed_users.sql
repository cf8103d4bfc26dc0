SELECT
    id AS person_id,
    as_integer(doc, '$.contactId') AS contact_id,
    as_text(doc, '$.email') AS email,
    as_text(doc, '$.firstName') AS first_name,
    as_text(doc, '$.lastName') AS last_name,
    as_text(doc, '$.fullName') AS full_name,
    as_text(doc, '$.mobilePhone') AS phone,
    as_time(doc, '$.registered') AS registered,
    as_time(doc, '$.updated') AS updated,
    coalesce(as_flag(doc, '$.retired'), false) AS retired,
    coalesce(as_flag(doc, '$.deleted'), false) AS deleted_in_crm,
    is_deleted,
    [lower(as_text(i, '$')) FOR i IN as_list(doc, '$.personInterestIds')]::VARCHAR AS interests
FROM current_webhooks WHERE topic = 'user'
