WITH screenings AS (
    SELECT
        *,
        as_text(doc, '$.companyInput.regNo') AS reg_no,
        as_number(doc, '$.screeningSummary.noOfSanctionMatches') AS own,
        as_number(doc, '$.screeningSummary.obmsSummary.withSanctionMatches') AS owners
    FROM current_webhooks WHERE topic = 'sanctions'
)
SELECT
    entity_key AS screening_key,
    as_text(doc, '$.companyInput.name') AS company_name,
    lower(bare_org_number(reg_no)) AS org_key,
    as_text(doc, '$.verifiedCompany.dunsNo') AS duns,
    as_integer(doc, '$.nameMatchLevel') AS name_match_level,
    IF(own IS NULL, NULL, own > 0 OR coalesce(owners, 0) > 0) AS sanctioned
FROM screenings
