SELECT
    email, as_integer(doc, '$.persintid') AS interest_id, person_id, as_text(doc, '$.name') AS name
FROM polled_records JOIN pushed_users ON person_id = as_integer(doc, '$.personid')
WHERE entity = 'interest' AND email IS NOT NULL AND interest_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY email, interest_id ORDER BY person_id, record_id) = 1
