WITH newest AS (
    SELECT * FROM crm_vendor_contacts
    QUALIFY vendor_number IS NULL OR contact_id = max(contact_id) OVER (PARTITION BY vendor_number)
)
SELECT
    contact_id, vendor_id, org_key,
    coalesce(navn, name_department, b.name) AS name,
    classification, reviewed_at, duns, rating, auditor, equity_ratio,
    coalesce(leverandorsperre != 0, false) AS blocked,
    'ja' IN (as_text(vendor, '$.underAvvikling'), as_text(vendor, '$.underTvangsavvikling'))
        AS in_liquidation,
    as_text(vendor, '$.leverandorgruppe') = '200' AS intra_group,
    sanctioned
FROM newest
LEFT JOIN erp_vendors ON vendor_id = vendor_number
LEFT JOIN bureau_companies b ON b.orgnr = org_key
LEFT JOIN sanction_verdicts ON screened_as = lower(org_key)
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY bureau_key) = 1
