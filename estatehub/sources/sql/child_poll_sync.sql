WITH fetched AS (
    SELECT
        run_no, task,
        [response_id, parent_place, place] AS fetch_order,
        coalesce(as_text(parent, '$.id'), as_text(task, '$.proc_def_key_')) AS proc_def_key,
        as_text(task, '$.id') AS task_id
    FROM readable_pages,
        unnest(as_list(doc, '$')) WITH ORDINALITY AS parents(parent, parent_place),
        unnest(as_list(parent, '$.tasks')) WITH ORDINALITY AS tasks(task, place)
    WHERE endpoint = 'process_definitions' AND json_type(task) = 'OBJECT'
)
SELECT
    concat(proc_def_key, '_', task_id) AS record_id,
    proc_def_key, task_id,
    as_text(task, '$.name') AS name,
    as_text(task, '$.ownerRole') AS owner_role,
    TRY_CAST(trunc(as_number(task, '$.index')) AS BIGINT) AS task_index,
    json_normalize(as_json(task, '$.formFields'))::VARCHAR AS form_fields
FROM fetched
QUALIFY run_no = max(run_no) OVER ()
    AND fetch_order = max(fetch_order) OVER (PARTITION BY run_no, record_id)
