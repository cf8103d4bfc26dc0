SELECT
    feed,
    IF(feed = 'manager', sale_id::VARCHAR, sale_id || ':crm-sale') AS id,
    IF(feed = 'manager', sale_type, kind) AS sale_type,
    contact_id, kundenummer, amount, sale_status, project_name
FROM global_sale LEFT JOIN primary_numbers USING (contact_id),
    unnest(['manager', 'portal']) AS feeds(feed)
