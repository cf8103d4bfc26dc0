WITH invoices AS (
    SELECT
        f.id,
        ['id', 'kunde_nummer', 'faktura_nummer', 'kontraktsnummer', 'fakturadato', 'forfallsdato',
         'belop', 'paid', 'sum_utestaaende', 'sum_utestaaende_forsinket'] AS stored_columns,
        f.kunde_nummer, faktura_nummer, kontraktsnummer, f.fakturadato, f.forfallsdato, f.belop,
        paid, f.sum_utestaaende, sum_utestaaende_forsinket, overdue_rounded, pdf_name
    FROM invoice_feed f JOIN staged_invoices USING (id)
)
SELECT
    'manager_invoices' AS destination,
    * REPLACE (list_sort(stored_columns || ['overdue_rounded']) AS stored_columns, NULL AS pdf_name)
FROM invoices
UNION ALL BY NAME
SELECT
    'portal_invoices' AS destination,
    * REPLACE (list_sort(stored_columns || ['pdf_name']) AS stored_columns, NULL AS overdue_rounded)
FROM invoices
UNION ALL BY NAME
SELECT
    'manager_users' AS destination, email AS id,
    ['first_name', 'id', 'last_name', 'name', 'person_id'] AS stored_columns,
    name, person_id, first_name, last_name
FROM internal_users
UNION ALL BY NAME
SELECT
    'app_users' AS destination, email AS id, ['id', 'name'] AS stored_columns,
    IF(is_employee, name, trim(concat(first_name, ' ', last_name), ' ')) AS name
FROM internal_users
