SELECT id AS "#id", * FROM customer_manager_feed
