SELECT
    coalesce(t.assignee_, '') AS assignee,
    count(*) AS open_tasks,
    count(DISTINCT p.id_) AS processes,
    min(t.start_time_) AS oldest_start
FROM workflow_rows t JOIN workflow_rows p ON p.id_ = t.proc_inst_id_
WHERE t.source_table = 'task' AND t.end_time_ IS NULL
    AND p.source_table = 'process' AND p.state_ = 'ACTIVE'
GROUP BY ALL
