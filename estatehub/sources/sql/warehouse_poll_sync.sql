WITH seen AS (
    SELECT DISTINCT id, run_no, dense_rank() OVER (ORDER BY run_no DESC) AS runs_ago
    FROM erp_invoices WHERE id != ''
),
unbroken AS (
    SELECT * FROM seen QUALIFY runs_ago = row_number() OVER (PARTITION BY id ORDER BY runs_ago)
)
SELECT id, run_no, seq, since_run, kunde_nummer, faktura_nummer, fakturadato, belop, sum_utestaaende
FROM staged_invoices
JOIN (SELECT id, min(run_no) AS since_run FROM unbroken GROUP BY id) USING (id)
