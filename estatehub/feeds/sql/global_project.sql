WITH projects AS (
    SELECT
        *,
        coalesce(as_json(polled, '$.userDefinedFields'), as_json(pushed, '$.userDefinedFields'))
            AS custom
    FROM polled_and_pushed WHERE entity = 'project'
)
SELECT
    id AS project_id, source,
    coalesce(as_text(polled, '$.name'), as_text(pushed, '$.name')) AS name,
    coalesce(as_text(polled, '$.type'), as_text(pushed, '$.type')) AS project_type,
    coalesce(as_text(polled, '$.status'), as_text(pushed, '$.status')) AS status,
    coalesce(as_flag(polled, '$.completed'), as_flag(pushed, '$.completed')) AS completed,
    coalesce(as_time(polled, '$.updatedDate'), as_time(pushed, '$.updatedDate')) AS updated,
    coalesce(nullif(regexp_extract(project_type, '"([^"]*)', 1), ''), project_type) AS type_label,
    coalesce(nullif(regexp_extract(status, '"([^"]*)', 1), ''), status) AS status_label,
    coalesce(as_text(custom, '$."Crm:8"'), as_text(custom, '$."crm:8"')) AS erp_project_number
FROM projects
