WITH RECURSIVE processes AS (
    SELECT id_, super_process_instance_id_ AS parent
    FROM workflow_rows WHERE source_table = 'process'
),
placed(id_, root_id, depth) AS (
    SELECT p.id_, p.id_, 0 FROM processes p ANTI JOIN processes above ON above.id_ = p.parent
    UNION ALL
    SELECT p.id_, root_id, depth + 1 FROM placed JOIN processes p ON p.parent = placed.id_
),
tasks AS (
    SELECT proc_inst_id_ AS id_, count(*) AS n
    FROM workflow_rows WHERE source_table = 'task' GROUP BY proc_inst_id_
)
SELECT
    id_, root_id, depth,
    coalesce(n, 0) AS own_tasks,
    IF(root_id IS NULL, NULL, sum(coalesce(n, 0)) OVER (PARTITION BY root_id))::BIGINT AS tree_tasks
FROM processes LEFT JOIN placed USING (id_) LEFT JOIN tasks USING (id_)
