SELECT l.*, record_id AS contract_id, kundenummer, byggnummer
FROM erp_contract_lines l
JOIN erp_contracts ON lower(record_id) = lower(concat(kontrakt_nummer, '.', firma))
WHERE kundenummer IS NOT NULL
QUALIFY record_id = min(record_id) OVER (PARTITION BY unik_id)
