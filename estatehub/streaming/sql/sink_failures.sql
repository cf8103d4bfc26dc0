WITH failures AS (
    SELECT DISTINCT
        unique_id, logged_at,
        json_extract(TRY_CAST(info AS JSON), '$.event') AS e,
        logged_at > '2025-12-31 23:45:00Z' AS is_recent
    FROM hub_log WHERE event_type = 'SINK_FAIL'
)
SELECT
    unique_id, logged_at,
    coalesce(as_text(e, '$.sinkFail.sinkId'), as_text(e, '$.sink_fail.sink_id')) AS sink_id,
    coalesce(as_text(e, '$.sinkFail.sinkName'), as_text(e, '$.sink_fail.sink_name')) AS sink_name,
    coalesce(as_text(e, '$.sinkFail.connector'), as_text(e, '$.sink_fail.connector')) AS connector,
    coalesce(as_text(e, '$.sinkFail.error'), as_text(e, '$.sink_fail.error')) AS error,
    IF(is_recent, row_number() OVER (ORDER BY logged_at DESC, unique_id), NULL) AS recent_rank
FROM failures
