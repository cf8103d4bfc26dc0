-- Every accepted contact webhook, with whether it may take part in the customer merge.
SELECT
    id AS contact_id, seq, received_at,
    as_text(doc, '$.number') AS number,
    as_text(doc, '$.nameDepartment') AS name_department,
    as_text(doc, '$.orgnr') AS orgnr,
    as_text(doc, '$.category') AS category,
    as_text(doc, '$.country') AS country,
    as_time(doc, '$.updatedDate') AS updated,
    as_text(doc, '$.department') AS department,
    as_text(doc, '$.emailAddress') AS crm_email,
    as_text(doc, '$.city') AS crm_city,
    as_text(doc, '$.contactPhoneFormattedNumber') AS crm_phone,
    is_deleted,
    NOT is_deleted AND id > 0 AND trim(name_department, ' ') != '' AS usable
FROM accepted_webhooks WHERE topic = 'contact'
