WITH polled AS (
    SELECT TRY_CAST(as_text(doc, '$.personid') AS BIGINT) AS person_id, doc
    FROM polled_records
    WHERE entity = 'user' AND regexp_full_match(as_text(doc, '$.personid'), '[0-9]{1,18}')
    QUALIFY record_id = min(record_id) OVER (PARTITION BY person_id)
),
interest AS (
    SELECT
        as_integer(doc, '$.personid') AS person_id,
        lower(replace(replace(as_text(doc, '$.name'), '";', ''), 'NO:"', '')) AS name
    FROM polled_records WHERE entity = 'interest'
),
names AS (
    SELECT person_id, string_agg(name, ';' ORDER BY name) AS interest_names
    FROM interest GROUP BY ALL
)
SELECT
    person_id,
    IF(w.person_id IS NULL, 'poller', 'webhook') AS source,
    coalesce(nullif(w.contact_id, 0), nullif(as_integer(doc, '$.contactid'), 0)) AS contact_id,
    coalesce(w.email, as_text(doc, '$.email')) AS email,
    lower(coalesce(w.email, as_text(doc, '$.email'))) AS user_key,
    coalesce(w.first_name, as_text(doc, '$.firstname')) AS first_name,
    coalesce(w.last_name, as_text(doc, '$.lastname')) AS last_name,
    full_name,
    coalesce(w.registered, as_time(doc, '$.registered'), to_timestamp(0)) AS registered,
    coalesce(w.retired, false) AS retired,
    coalesce(w.is_deleted, false) AS is_deleted,
    interest_names
FROM (SELECT * FROM pushed_users WHERE person_id > 0) w
FULL JOIN polled USING (person_id)
LEFT JOIN names USING (person_id)
