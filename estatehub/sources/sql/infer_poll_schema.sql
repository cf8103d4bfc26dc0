WITH typed AS (
    SELECT
        entity, record_id,
        member.key AS column_name,
        CASE WHEN member.type = 'NULL' THEN NULL
             WHEN member.type = 'BOOLEAN' THEN 'boolean'
             WHEN member.type IN ('VARCHAR', 'OBJECT', 'ARRAY') THEN 'string'
             WHEN member.type = 'DOUBLE' OR TRY_CAST(member.value AS BIGINT) IS NULL THEN 'double'
             ELSE 'bigint' END AS own_type
    FROM polled_records, json_each(IF(json_type(doc) = 'OBJECT', doc, '{}')) AS member
),
decided AS (
    SELECT *, arg_min(own_type, record_id) OVER (PARTITION BY entity, column_name) AS first_type
    FROM typed
)
SELECT
    entity, column_name,
    coalesce(first_type, 'string') AS column_type,
    count(own_type) AS filled,
    count(*) FILTER (own_type != first_type) AS conflicts
FROM decided GROUP BY ALL
