WITH holders AS (
    SELECT * FROM customers_over_time
    WHERE kundenummer != ''
    QUALIFY row_number() OVER (PARTITION BY cutoff, kundenummer ORDER BY contact_id DESC) = 1
)
SELECT
    cutoff,
    coalesce(contact_id::VARCHAR, kundenummer) AS id,
    kundenummer, contact_id, navn,
    coalesce(gate_adresse, adresse) AS street,
    postnummer,
    coalesce(crm_city, city) AS city,
    left(coalesce(crm_email, email), 150) AS email,
    coalesce(region_id, country) AS land
FROM holders
QUALIFY row_number() OVER (PARTITION BY cutoff, id ORDER BY contact_id) = 1
