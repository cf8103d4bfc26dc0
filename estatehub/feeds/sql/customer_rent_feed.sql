WITH areas AS (
    SELECT kontrakt_nummer AS kontrakt_id, exact_sum(areal) AS area
    FROM erp_contract_lines
    WHERE (gyldig_til IS NULL OR gyldig_til::DATE >= '2025-12-31')
        AND areal_ikke_medregnet = 0 AND leie_kost_gruppe = 1 AND antall = 0
    GROUP BY ALL
)
SELECT
    c.record_id AS kundenummer,
    coalesce(sum(leie), 0)::DECIMAL(38, 2) AS annual_rent,
    coalesce(exact_sum(area), 0)::VARCHAR::DECIMAL(38, 2)::DOUBLE AS rented_area
FROM polled_entities c
LEFT JOIN erp_contracts k ON k.kundenummer = c.record_id
LEFT JOIN areas USING (kontrakt_id)
WHERE entity = 'customer'
GROUP BY c.record_id
