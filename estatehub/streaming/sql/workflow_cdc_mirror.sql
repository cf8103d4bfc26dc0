SELECT
    source_table, id_, lsn, proc_inst_id_, proc_def_key_, assignee_, state_, start_time_, end_time_,
    duration_
FROM workflow_rows
