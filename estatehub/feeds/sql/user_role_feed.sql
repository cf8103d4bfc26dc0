WITH roles AS (
    SELECT
        *,
        as_time(doc, '$.Created') AS made,
        as_time(doc, '$.LastUpdated') AS changed,
        TIMESTAMPTZ '1753-01-01 00:00:00Z' AS earliest
    FROM polled_records WHERE entity = 'user_role' AND id IS NOT NULL
)
SELECT
    id AS role_id,
    as_text(doc, '$.BrukerId') AS user_key,
    as_text(doc, '$.Rolle') AS role,
    strftime(IF(made >= earliest, made, earliest), '%Y-%m-%d %H:%M:%S') AS created,
    IF(changed >= earliest, strftime(changed, '%Y-%m-%d %H:%M:%S'), NULL) AS last_updated
FROM roles
