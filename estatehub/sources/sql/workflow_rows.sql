-- The rows that the workflow tables hold after the whole change log.
SELECT DISTINCT source_table, id_, lsn, row_image.*
FROM workflow_changes
QUALIFY lsn = max(lsn) OVER (PARTITION BY source_table, id_) AND op != 'd'
