SELECT
    ticket_id || ':crm-ticket' AS external_id,
    title, status, created_at, closed_at, t.contact_id, kundenummer,
    coalesce(lower(u.email), author) AS created_by,
    coalesce(portal_id, 0) AS category_id
FROM live_tickets t
LEFT JOIN merged_customers c ON c.contact_id = t.contact_id
LEFT JOIN pushed_users u ON u.person_id = t.person_id
LEFT JOIN ticket_categories k ON k.kind = 'property' AND k.category_id = t.category_id
