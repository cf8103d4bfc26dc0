SELECT 'orgnr_not_null' AS rule, bureau_key AS row_key, orgnr AS bad_value
FROM bureau_companies WHERE orgnr IS NULL
UNION ALL
SELECT 'duns_not_null', bureau_key, duns FROM bureau_companies WHERE duns IS NULL
UNION ALL
SELECT 'orgnr_unique', bureau_key, orgnr FROM bureau_companies
QUALIFY count(orgnr) OVER (PARTITION BY orgnr) > 1
UNION ALL
SELECT 'rating_accepted', contact_id::VARCHAR, rating FROM credit_assessment_feed
WHERE rating NOT IN ('AAA', 'AA', 'A', 'B', 'C', 'D', 'IKKE RATET')
UNION ALL
SELECT 'vat_accepted', contact_id::VARCHAR, vat FROM credit_assessment_feed
WHERE vat NOT IN ('ja', 'nei')
UNION ALL
SELECT 'contact_exists', contact_id::VARCHAR, contact_id::VARCHAR
FROM credit_assessment_feed ANTI JOIN crm_contacts USING (contact_id)
UNION ALL
SELECT 'customer_exists', c.record_id, kundenummer
FROM erp_contracts c
ANTI JOIN polled_entities p ON entity = 'customer' AND p.record_id = kundenummer
WHERE kundenummer IS NOT NULL
