SELECT id_, proc_def_key_, business_key_, start_time_, end_time_, duration_, state_
FROM workflow_rows
WHERE source_table = 'process' AND regexp_matches(proc_def_key_, '^(prosjekt|tiltak)')
    AND state_ IS DISTINCT FROM 'EXTERNALLY_TERMINATED'
