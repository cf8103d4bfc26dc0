WITH deliveries(number, delivery, cutoff) AS (
    VALUES (1, 'initial', '2025-07-01'), (2, 'catch_up', '2025-10-01'), (3, 'final', 'infinity')
),
states AS (
    SELECT number, envelope_id, struct_pack(name, sender_email, completed, expired, created_at) AS v
    FROM deliveries JOIN envelope_versions ON received_at < cutoff::TIMESTAMPTZ
    QUALIFY seq = max(seq) OVER (PARTITION BY number, envelope_id) AND NOT is_deleted
)
SELECT
    delivery, envelope_id,
    CASE WHEN was IS NULL THEN 'insert' WHEN v IS NULL THEN 'delete' ELSE 'update' END AS change,
    v.name, v.completed, v.expired
FROM states
FULL JOIN (SELECT number + 1 AS number, envelope_id, v AS was FROM states)
    USING (number, envelope_id)
JOIN deliveries USING (number)
WHERE v IS DISTINCT FROM was
