SELECT
    document_id, name AS file_name, created_at, lease_id, contact_id, kundenummer,
    name_department AS customer_name
FROM global_document LEFT JOIN merged_customers USING (contact_id)
WHERE template LIKE 'Signert%' AND name ILIKE '%.pdf'
