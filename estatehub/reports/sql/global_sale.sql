WITH sales AS (
    SELECT
        *,
        coalesce(as_integer(polled, '$.projectId'), as_integer(pushed, '$.projectId')) AS project_id
    FROM polled_and_pushed WHERE entity = 'sale'
)
SELECT
    id AS sale_id, sales.source,
    coalesce(as_text(polled, '$.heading'), as_text(pushed, '$.heading')) AS heading,
    coalesce(as_number(polled, '$.amount'), as_number(pushed, '$.amount')) AS amount,
    coalesce(as_text(polled, '$.saleStatus'), as_text(pushed, '$.saleStatus')) AS sale_status,
    coalesce(as_text(polled, '$.saleType'), as_text(pushed, '$.saleType')) AS sale_type,
    coalesce(as_text(polled, '$.type'), as_text(pushed, '$.type')) AS kind,
    coalesce(as_integer(polled, '$.contactId'), as_integer(pushed, '$.contactId')) AS contact_id,
    project_id,
    coalesce(as_text(polled, '$.projectName'), as_text(pushed, '$.projectName'), name)
        AS project_name,
    coalesce(as_flag(polled, '$.completed'), as_flag(pushed, '$.completed')) AS completed,
    coalesce(as_time(polled, '$.date'), as_time(pushed, '$.date')) AS sold_at
FROM sales LEFT JOIN global_project USING (project_id)
