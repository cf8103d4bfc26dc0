SELECT orgnr, kundenummer, navn, contact_id
FROM merged_customers
WHERE orgnr != '' AND kundenummer != '' AND navn != ''
    AND coalesce(category, '') NOT ILIKE '%utgått%'
    AND coalesce(polled_category, '') NOT ILIKE '%utgått%'
QUALIFY contact_id = max(contact_id) OVER (PARTITION BY orgnr)
