SELECT * EXCLUDE (messages) FROM live_tickets
