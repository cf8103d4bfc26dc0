SELECT id, kundenummer, contact_id, navn, city, email FROM customer_manager_feed
