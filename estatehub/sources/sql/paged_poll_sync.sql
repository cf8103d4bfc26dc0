WITH fetched AS (
    SELECT run_no, response_id, place, item, as_text(item, '$.data.companyId') AS company_id
    FROM readable_pages, unnest(as_list(doc, '$.items')) WITH ORDINALITY AS listed(item, place)
    WHERE endpoint = 'facility_vendors' AND json_type(item, '$.data') = 'OBJECT'
),
clean_runs AS (
    SELECT run_no FROM fetched GROUP BY run_no HAVING bool_and(coalesce(company_id, '') != '')
)
SELECT
    company_id,
    as_text(item, '$.data.name') AS name,
    as_text(item, '$.data.organisationId') AS organisation_id,
    as_flag(item, '$.data.isActive') AS is_active,
    json_normalize(as_json(item, '$.data.userDefinedFields'))::VARCHAR AS user_defined_fields,
    run_no
FROM fetched
WHERE company_id != '' AND run_no >= ALL (SELECT run_no FROM clean_runs)
QUALIFY row_number() OVER (
    PARTITION BY company_id ORDER BY run_no DESC, response_id DESC, place DESC
) = 1
