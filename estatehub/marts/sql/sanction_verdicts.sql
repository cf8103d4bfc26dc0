SELECT org_key AS screened_as, bool_or(sanctioned) AS sanctioned
FROM sanction_screenings GROUP BY ALL
