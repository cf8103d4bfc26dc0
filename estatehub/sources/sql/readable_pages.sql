-- The pages of those runs in which every page has the endpoint's JSON kind.
SELECT endpoint, run_no, response_id, TRY_CAST(body AS JSON) AS doc
FROM poll_responses
QUALIFY bool_and(
    json_type(doc) IS NOT DISTINCT FROM IF(endpoint = 'facility_vendors', 'OBJECT', 'ARRAY')
) OVER (PARTITION BY endpoint, run_no)
