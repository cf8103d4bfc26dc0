WITH objects AS (
    SELECT
        code[:4] != 'snk_' AS is_input,
        string_split(code, '_')[IF(is_input, 2, -1)] AS system_name,
        as_text(doc, '$.connector') AS connector
    FROM listed_codes WHERE list_name = 'hub_object' AND code[:4] IN ('stg_', 'src_', 'snk_')
)
SELECT
    system_name,
    count(*) FILTER (is_input) AS inputs,
    count(*) FILTER (NOT is_input) AS outputs,
    list_sort(list_distinct(list(IF(is_input, connector, NULL)))) AS input_methods,
    list_sort(list_distinct(list(IF(is_input, NULL, connector)))) AS output_methods,
    CASE WHEN inputs > 0 AND outputs > 0 THEN 'Bidirectional'
         WHEN inputs > 0 THEN 'In Only' ELSE 'Out Only' END AS direction
FROM objects GROUP BY system_name
