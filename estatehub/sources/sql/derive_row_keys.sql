WITH keyed AS (
    SELECT
        seq, run_no,
        concat(upper(firma_id), '-', kunde_nummer, '-', faktura_nummer, '-', fakturadato::DATE)
            AS joined_key,
        coalesce(nullif(lower(id), ''), nullif(faktura_nummer, '')) AS fallback_key
    FROM erp_invoices
)
SELECT
    *,
    count(joined_key) OVER (PARTITION BY run_no, joined_key) > 1 AS joined_collides,
    count(fallback_key) OVER (PARTITION BY run_no, fallback_key) > 1 AS fallback_collides
FROM keyed
