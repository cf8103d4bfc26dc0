WITH matches AS (
    SELECT 'recent' AS request, * FROM merged_customers
    WHERE is_published AND updated >= '2025-04-01 00:00:00Z' AND name_department ILIKE '%EN%'
    UNION ALL
    SELECT 'by_number', * FROM merged_customers
    WHERE is_published AND '000010000' IN (kundenummer, contact_id::VARCHAR)
)
SELECT
    request, contact_id,
    row_number() OVER (PARTITION BY request ORDER BY contact_id) AS position,
    kundenummer, name_department, updated
FROM matches
QUALIFY request = 'by_number' OR position BETWEEN 6 AND 105
