WITH ours AS (
    SELECT 'contract' AS dataset, record_id AS id FROM erp_contracts
    UNION ALL
    SELECT entity, record_id FROM polled_entities
    WHERE entity IN ('customer', 'guarantee', 'reminder')
),
theirs AS (
    SELECT dataset, entity_id FROM legacy_entities
    WHERE deleted IS NOT TRUE AND dataset IN ('contract', 'customer', 'guarantee', 'reminder')
)
SELECT *, 'hub_only' AS side FROM (SELECT * FROM ours EXCEPT SELECT * FROM theirs)
UNION ALL
SELECT *, 'legacy_only' FROM (SELECT * FROM theirs EXCEPT SELECT * FROM ours)
