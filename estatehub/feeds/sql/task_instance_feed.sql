SELECT
    id_, proc_inst_id_, proc_def_key_, task_def_key_, assignee_, start_time_, end_time_, state_,
    owner_role
FROM workflow_rows LEFT JOIN child_poll_sync ON record_id = proc_def_key_ || '_' || task_def_key_
WHERE source_table = 'task' AND regexp_matches(proc_def_key_, '^(prosjekt|tiltak)')
    AND delete_reason_ IS DISTINCT FROM 'Deleted'
