SELECT
    message_id, ticket_id,
    coalesce(nullif(html, ''), plain) AS message,
    created_at,
    coalesce(email, person_id::VARCHAR) AS created_by
FROM visible_messages LEFT JOIN pushed_users USING (person_id)
