WITH staged AS (
    SELECT 'contract' AS name FROM erp_contracts
    UNION ALL SELECT 'process_definition' FROM child_poll_sync
    UNION ALL SELECT topic FROM current_webhooks WHERE topic IN ('bureau', 'sanctions', 'ticket')
    UNION ALL
    SELECT entity FROM polled_entities
    WHERE entity IN ('customer', 'guarantee', 'reminder', 'vendor')
),
theirs AS (
    SELECT dataset, count(DISTINCT entity_id) FILTER (deleted IS NOT TRUE) AS legacy_count
    FROM legacy_entities GROUP BY dataset
)
SELECT
    dataset,
    count(name) AS hub_count,
    legacy_count,
    hub_count - legacy_count AS diff,
    CASE WHEN diff IS NULL THEN 'NOT_IN_LEGACY' WHEN diff = 0 THEN 'OK'
         WHEN dataset = 'process_definition' THEN 'OK_CHILDREN' ELSE 'MISMATCH' END AS status
FROM unnest([
    'contract', 'customer', 'guarantee', 'reminder', 'vendor', 'bureau', 'sanctions', 'ticket',
    'process_definition'
]) AS datasets(dataset)
LEFT JOIN theirs USING (dataset)
LEFT JOIN staged ON name = dataset
GROUP BY dataset, legacy_count
