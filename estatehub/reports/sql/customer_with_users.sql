WITH oldest AS (
    SELECT * FROM merged_customers
    WHERE is_published AND kundenummer IS NOT NULL
    QUALIFY contact_id = min(contact_id) OVER (PARTITION BY kundenummer)
)
SELECT
    c.kundenummer, c.contact_id, name_department,
    coalesce(list(person_id ORDER BY person_id) FILTER (person_id IS NOT NULL), []) AS person_ids,
    count(person_id) AS user_count
FROM oldest c
LEFT JOIN user_message_feed u ON u.contact_id = c.contact_id OR u.kundenummer = c.kundenummer
GROUP BY ALL
