WITH deliveries AS (
    SELECT DISTINCT
        strftime(received_at, '%Y-%m') AS month,
        date_trunc('month', received_at) + INTERVAL 1 MONTH AS cutoff,
        dense_rank() OVER (ORDER BY date_trunc('month', received_at)) AS number
    FROM webhook_events
),
states AS (
    SELECT number, contact_id, kundenummer, name_department, orgnr, phone
    FROM customers_over_time JOIN deliveries USING (cutoff) WHERE is_published
),
sent AS (SELECT * FROM states EXCEPT SELECT * REPLACE (number + 1 AS number) FROM states)
SELECT
    month, contact_id, kundenummer, name_department, orgnr, phone,
    to_json(struct_pack(contact_id, kundenummer, name_department, orgnr, phone))::VARCHAR AS body
FROM sent JOIN deliveries USING (number)
