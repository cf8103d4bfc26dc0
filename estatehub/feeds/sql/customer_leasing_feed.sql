SELECT contact_id, kundenummer, name_department, orgnr, phone
FROM merged_customers WHERE is_published
