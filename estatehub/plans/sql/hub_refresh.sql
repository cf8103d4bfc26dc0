SELECT 'customer_manager_feed' AS feed, count(*) AS row_count FROM customer_manager_feed
UNION ALL SELECT 'customer_portal_feed', count(*) FROM customer_portal_feed
UNION ALL SELECT 'portal_user_feed', count(*) FROM portal_user_feed
UNION ALL SELECT 'sale_feeds', count(*) FROM sale_feeds
UNION ALL SELECT 'vendor_assessment', count(*) FROM vendor_assessment
UNION ALL SELECT 'building_table_feed', count(*) FROM building_table_feed
UNION ALL SELECT 'contract_line_feed', count(*) FROM contract_line_feed
UNION ALL SELECT 'invoice_feed', count(*) FROM invoice_feed
UNION ALL SELECT 'energy_consumption_feeds', count(*) FROM energy_consumption_feeds
UNION ALL SELECT 'ticket_feed', count(*) FROM ticket_feed
UNION ALL SELECT 'ticket_message_feed', count(*) FROM ticket_message_feed
UNION ALL SELECT 'signed_document_feed', count(*) FROM signed_document_feed
UNION ALL SELECT 'task_instance_feed', count(*) FROM task_instance_feed
