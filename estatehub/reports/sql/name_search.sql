WITH people AS (
    SELECT
        person_id, f.contact_id, kundenummer, updated,
        trim(concat(first_name, ' ', last_name), ' ') AS name
    FROM user_message_feed f JOIN pushed_users USING (person_id)
),
chosen AS (
    SELECT * FROM merged_customers
    WHERE is_published AND contains(lower(name_department), 'as')
    ORDER BY contact_id LIMIT 1
),
found(request, view_name, id, place, name, updated) AS (
    SELECT 'users', 'user', person_id::VARCHAR, person_id, name, updated FROM people
    WHERE contains(lower(name), 'ø') AND updated >= '2025-04-01 00:00:00Z'
    UNION ALL
    SELECT 'buildings', 'building', building_id, 0, name, NULL FROM building_message_feeds
    WHERE feed = 'leasing' AND contains(lower(name), 'ø')
    UNION ALL
    SELECT 'drawings', 'drawing', drawing_id::VARCHAR, drawing_id, name, NULL FROM building_drawings
    WHERE contains(lower(name), 'ø')
    UNION ALL
    SELECT 'customer_users', 'customer', contact_id::VARCHAR, contact_id, name_department, updated
    FROM chosen
    UNION ALL
    SELECT 'customer_users', 'user', person_id::VARCHAR, person_id, p.name, p.updated
    FROM people p JOIN chosen c ON p.contact_id = c.contact_id OR p.kundenummer = c.kundenummer
)
SELECT
    request, view_name, id,
    row_number() OVER (PARTITION BY request, view_name ORDER BY place, id) AS position,
    name, updated
FROM found
