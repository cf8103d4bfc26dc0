SELECT
    contact_id, c.orgnr, duns, rating, vat, auditor, auditor_remarks, equity_ratio, sanctioned,
    false AS in_liquidation
FROM crm_contacts c
JOIN bureau_companies b ON b.orgnr = bare_org_number(c.orgnr) AND duns IS NOT NULL
LEFT JOIN sanction_verdicts ON screened_as = lower(b.orgnr)
WHERE contact_id > 0
QUALIFY bureau_key = min(bureau_key) OVER (PARTITION BY contact_id)
