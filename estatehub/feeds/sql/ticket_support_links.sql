SELECT DISTINCT ticket_id, portal_id, created_at
FROM live_tickets JOIN ticket_categories ON name = support_category
WHERE kind = 'support' AND portal_id IS NOT NULL
