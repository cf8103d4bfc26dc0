WITH named(view_name, id, place, name, updated) AS (
    SELECT 'customer', contact_id::VARCHAR, contact_id, name_department, updated
    FROM merged_customers WHERE is_published
    UNION ALL
    SELECT 'user', person_id::VARCHAR, person_id, trim(concat(first_name, ' ', last_name), ' '), updated
    FROM user_message_feed JOIN pushed_users USING (person_id)
    UNION ALL
    SELECT 'building', building_id, 0, name, NULL FROM building_message_feeds WHERE feed = 'leasing'
    UNION ALL
    SELECT 'drawing', drawing_id::VARCHAR, drawing_id, name, NULL FROM building_drawings
)
SELECT
    view_name || ': WOLD' AS request, view_name, id,
    row_number() OVER (PARTITION BY view_name ORDER BY place, id) AS position,
    name, updated
FROM named WHERE contains(lower(name), 'wold')
