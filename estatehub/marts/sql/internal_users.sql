WITH interest AS (
    SELECT
        id AS contact_id,
        as_text(item, '$.name') LIKE '%Forvalterdashboard%' AS is_dashboard,
        as_flag(item, '$.selected') AS selected
    FROM live_webhooks, unnest(as_list(doc, '$.interests')) AS listed(item)
    WHERE topic = 'contact'
),
companies AS (
    SELECT
        contact_id,
        bool_or(is_dashboard) AND bool_or(selected) AS preferred,
        bool_or(is_dashboard AND selected) AS has_dashboard
    FROM interest GROUP BY ALL
),
picked AS (
    SELECT * REPLACE (lower(email) AS email)
    FROM pushed_users u LEFT JOIN companies USING (contact_id)
    QUALIFY row_number() OVER (
        PARTITION BY lower(u.email)
        ORDER BY retired, coalesce(preferred, false) DESC, person_id DESC
    ) = 1
),
employees AS (
    SELECT
        record_id, lower(as_text(doc, '$.epost')) AS email, as_text(doc, '$.fult_navn') AS erp_name
    FROM polled_records WHERE entity = 'employee'
    QUALIFY record_id = min(record_id) OVER (PARTITION BY email)
)
SELECT
    email,
    record_id IS NOT NULL AS is_employee,
    coalesce(person_id, 0) AS person_id,
    IF(is_employee, erp_name, coalesce(full_name, first_name || ' ' || last_name)) AS name,
    first_name, last_name
FROM employees FULL JOIN picked USING (email)
WHERE (is_employee OR has_dashboard) AND NOT coalesce(deleted_in_crm, false)
    AND email LIKE '%@%._%' AND email NOT LIKE '%/%'
