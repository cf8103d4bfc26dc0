SELECT
    unik_id, kundenummer,
    nullif(byggnummer, '') AS byggnummer,
    concat(kontrakt_nummer, '.', upper(firma)) AS contract_number,
    left(navn, 50) AS line_name,
    IF(leie_enhet = 'm2', 0, coalesce(leie_antall, 0)) AS quantity,
    coalesce(aarlig_beloep, 0) AS annual_amount,
    areal_ikke_medregnet > 0 AS area_excluded,
    coalesce(region, '') AS region
FROM lines_with_contract LEFT JOIN landlord_regions ON code = upper(firma)
