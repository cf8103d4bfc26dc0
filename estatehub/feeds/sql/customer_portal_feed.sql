SELECT
    kundenummer, contact_id,
    basic_plane(c.navn) AS navn,
    nullif(basic_plane(c.adresse), '') AS adresse,
    nullif(region_id, '') AS land,
    nullif(left(coalesce(crm_email, email), 150), '') AS epost,
    nullif(left(basic_plane(phone), 20), '') AS telefon,
    count(*) OVER (PARTITION BY kundenummer) AS candidates
FROM merged_customers c
WHERE kundenummer IS NOT NULL AND trim(c.navn, ' ') != ''
    AND coalesce(category, '') NOT LIKE '%Utgått%'
    AND coalesce(polled_category, '') NOT LIKE '%Utgått%'
QUALIFY row_number() OVER (PARTITION BY kundenummer ORDER BY contact_id DESC) = 1
