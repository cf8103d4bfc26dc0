WITH candidates(table_name, row_key, run_no, place, source_id, is_active) AS (
    SELECT 'invoices', id, run_no, seq, seq::VARCHAR, NULL::BOOLEAN FROM staged_invoices
    UNION ALL
    SELECT 'invoice_archive', id, run_no, seq, seq::VARCHAR, NULL FROM erp_invoices
    WHERE faktura_sendt_elektronisk = 1
    UNION ALL
    SELECT 'contracts', concat(kontrakt_id, '.', utleier_id), 0, 0, record_id, NULL
    FROM erp_contracts
    UNION ALL
    SELECT
        'lines', unik_id::VARCHAR, 0, 0, unik_id::VARCHAR,
        coalesce(gyldig_til >= '2025-12-31 00:00:00Z', true)
    FROM erp_contract_lines
    UNION ALL
    SELECT
        'employees', coalesce(nullif(lower(as_text(doc, '$.epost')), ''), record_id),
        0, 0, record_id, NULL
    FROM polled_records WHERE entity = 'employee'
    UNION ALL
    SELECT
        'portal_usage',
        coalesce(nullif(as_text(doc, '$.kundenummer'), ''), as_text(doc, '$.domene')),
        0, 0, record_id, NULL
    FROM polled_records WHERE entity = 'portal_usage'
    UNION ALL
    SELECT
        'waste', concat(building_id, '-', meter_id, '-', mnd, '-', reading_type, '-', unit),
        0, seq, seq::VARCHAR, NULL
    FROM meter_readings WHERE series = 'waste' AND reading_type != '(No chapter)'
)
SELECT table_name, row_key, source_id, is_active FROM candidates
WHERE row_key != ''
QUALIFY row_number() OVER (
    PARTITION BY table_name, row_key ORDER BY run_no DESC, place DESC, source_id DESC
) = 1
