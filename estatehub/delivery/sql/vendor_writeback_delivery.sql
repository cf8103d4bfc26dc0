-- A first run sends every row once, and the stand-in accepts it unless its id is blank.
WITH messages AS (
    SELECT company_id, trim(company_id, ' ') != '' AS has_id FROM vendor_writeback_feed
)
SELECT
    1::BIGINT AS message_id,
    'vendor_writeback' AS subscription,
    company_id AS message_key,
    IF(has_id, 'sent', 'error') AS outcome,
    has_id::INT AS attempts,
    IF(has_id, 200, NULL) AS last_status,
    0 AS backoff_seconds
FROM messages
