SELECT
    id,
    upper(concat(firma_id, '-', kunde_nummer, '-', faktura_nummer)) AS common_id,
    kunde_nummer, fakturadato, forfallsdato, belop, sum_utestaaende,
    abs(coalesce(sum_innbetalt, 0)) AS paid,
    round(sum_utestaaende_forsinket)::BIGINT AS overdue_rounded,
    IF(fil_finnes IS FALSE, '', pdf_filnavn) AS pdf_name
FROM staged_invoices WHERE fakturadato > '2008-01-01 00:00:00Z' AND faktura_sendt_elektronisk = 1
