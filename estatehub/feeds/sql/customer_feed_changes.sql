WITH was AS (
    SELECT * EXCLUDE (cutoff) FROM manager_customers_over_time WHERE cutoff = '2025-10-01 00:00:00Z'
)
SELECT id, IF(id IN (SELECT id FROM was), 'update', 'insert') AS change, * EXCLUDE (id)
FROM (SELECT * FROM customer_manager_feed EXCEPT SELECT * FROM was)
UNION ALL
SELECT id, 'delete', * EXCLUDE (id) FROM was ANTI JOIN customer_manager_feed USING (id)
