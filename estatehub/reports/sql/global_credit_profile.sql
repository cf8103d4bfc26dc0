SELECT
    contact_id, bureau_key, screening_key, bare_org_number(c.orgnr) AS org_key, b.duns, rating,
    name_match_level
FROM crm_contacts c
LEFT JOIN bureau_companies b ON b.orgnr = bare_org_number(c.orgnr)
LEFT JOIN sanction_screenings s ON s.duns = b.duns AND s.duns != ''
