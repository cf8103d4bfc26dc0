-- The last run that has an id, and in it the last row per id.
SELECT * FROM erp_invoices
WHERE id != ''
QUALIFY run_no = max(run_no) OVER () AND seq = max(seq) OVER (PARTITION BY run_no, id)
