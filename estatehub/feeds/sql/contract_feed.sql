SELECT
    record_id AS id, kundenummer, byggnummer, gyldig_fra, gyldig_til,
    coalesce(leie, 0) AS annual_rent,
    coalesce(felleskost, 0) AS shared_costs,
    coalesce(eiendomsskatt, 0) AS property_tax,
    kontrakt_id || concat(' ', kontrakt_navn) AS display_name
FROM erp_contracts WHERE kundenummer IS NOT NULL
