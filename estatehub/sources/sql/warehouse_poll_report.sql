WITH counted AS (
    SELECT
        run_no,
        count(*) AS fetched,
        count(*) FILTER (coalesce(id, '') = '') AS errors,
        count(DISTINCT nullif(id, '')) AS ids
    FROM erp_invoices GROUP BY run_no
),
runs AS (
    SELECT
        *,
        max(run_no) FILTER (ids > 0) OVER earlier AS run_before,
        coalesce(arg_max(ids, run_no) FILTER (ids > 0) OVER earlier, 0) AS size_before
    FROM counted
    WINDOW earlier AS (ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
overlap AS (
    SELECT runs.run_no, count(DISTINCT now.id) AS kept
    FROM runs
    JOIN erp_invoices now ON now.run_no = runs.run_no AND now.id != ''
    JOIN erp_invoices was ON was.run_no = runs.run_before AND was.id = now.id
    GROUP BY runs.run_no
)
SELECT
    run_no, fetched, errors,
    ids - coalesce(kept, 0) AS inserted,
    coalesce(kept, 0) AS replaced,
    IF(ids > 0, size_before - replaced, 0) AS deleted,
    ids > 0 AS reconciled,
    size_before + inserted - deleted AS rows_after
FROM runs LEFT JOIN overlap USING (run_no)
