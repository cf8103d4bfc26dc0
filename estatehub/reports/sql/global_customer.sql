SELECT
    contact_id, kundenummer, name_department, orgnr, category, polled_category, country, updated,
    department, crm_email, crm_city, navn, city, email, phone, vat_number
FROM merged_customers
