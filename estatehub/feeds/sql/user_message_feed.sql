SELECT
    person_id, contact_id, kundenummer,
    lower(u.email) AS email,
    coalesce(u.phone, '') AS phone,
    retired OR is_deleted AS deleted,
    interests LIKE '%kundeportal%' AS has_portal_interest,
    interests LIKE '%kontraktsansvarlig%' AS is_contract_responsible
FROM pushed_users u LEFT JOIN merged_customers USING (contact_id)
WHERE is_email(u.email) AND (contact_id IS NOT NULL OR deleted)
