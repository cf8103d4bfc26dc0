SELECT
    contact_id::VARCHAR AS id,
    kundenummer, navn,
    coalesce(gate_adresse, adresse) AS street,
    coalesce(crm_city, city) AS city,
    coalesce(crm_email, email) AS email,
    kundegruppe, country
FROM merged_customers WHERE is_published AND kundenummer IS NOT NULL
