WITH present AS (SELECT * FROM global_user WHERE NOT is_deleted AND is_email(user_key))
SELECT 'portal' AS feed, min(person_id) AS person_id, contact_id, user_key
FROM present WHERE contact_id IS NOT NULL GROUP BY contact_id, user_key
UNION ALL
SELECT 'warehouse', person_id, w.contact_id, user_key
FROM present JOIN pushed_users w USING (person_id)
WHERE NOT present.retired AND w.contact_id IS NOT NULL
