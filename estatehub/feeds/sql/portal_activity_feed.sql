WITH visits AS (
    SELECT
        as_text(doc, '$.kundenummer') AS kundenummer,
        max(as_time(doc, '$.sist_aktivitet_dato')) AS last_active
    FROM polled_records WHERE entity = 'portal_usage' GROUP BY ALL
)
SELECT kundenummer, last_active, max(c.contact_id) AS contact_id, count(c.contact_id) AS contacts
FROM visits LEFT JOIN merged_customers c USING (kundenummer)
WHERE kundenummer != '' AND last_active IS NOT NULL
GROUP BY ALL
