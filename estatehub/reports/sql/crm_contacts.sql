SELECT
    id AS contact_id,
    as_text(doc, '$.name') AS name,
    as_text(doc, '$.nameDepartment') AS name_department,
    as_text(doc, '$.number') AS number,
    as_text(doc, '$.orgnr') AS orgnr,
    as_text(doc, '$.category') AS category,
    as_text(doc, '$.emailAddress') AS email,
    as_text(doc, '$.address.street.formatted') AS street_address,
    as_flag(doc, '$.stop') AS stop,
    as_time(doc, '$.registeredDate') AS registered,
    as_time(doc, '$.updatedDate') AS updated
FROM live_webhooks WHERE topic = 'contact'
