SELECT
    contact_id::VARCHAR AS id,
    vendor_id, duns, blocked, sanctioned,
    [x FOR x IN [name] IF x IS NOT NULL] AS names,
    [x FOR x IN [classification] IF x IS NOT NULL] AS classifications,
    [x FOR x IN [rating] IF x IS NOT NULL] AS ratings,
    [x FOR x IN [reviewed_at] IF x IS NOT NULL] AS reviewed_ats,
    [
        rtrim(rtrim(x::VARCHAR::DECIMAL(38, 18)::VARCHAR, '0'), '.')
        FOR x IN [equity_ratio] IF x IS NOT NULL
    ] AS equity_ratios
FROM vendor_assessment WHERE vendor_id IS NOT NULL
