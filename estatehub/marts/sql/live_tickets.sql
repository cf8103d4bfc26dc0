WITH parts AS (
    SELECT
        id, doc,
        coalesce(as_json(doc, '$.Person'), as_json(doc, '$.person')) AS person,
        coalesce(as_json(doc, '$.Status'), as_json(doc, '$.status')) AS state,
        coalesce(as_json(doc, '$.Category'), as_json(doc, '$.category')) AS category,
        coalesce(as_json(doc, '$.CustomFields'), as_json(doc, '$.customFields')) AS custom
    FROM live_webhooks WHERE topic = 'ticket'
)
SELECT
    id AS ticket_id,
    coalesce(as_text(doc, '$.Title'), as_text(doc, '$.title')) AS title,
    coalesce(as_text(doc, '$.Author'), as_text(doc, '$.author')) AS author,
    coalesce(as_text(state, '$.TicketStatusId'), as_text(state, '$.ticketStatusId')) AS status,
    coalesce(as_time(doc, '$.CreatedAt'), as_time(doc, '$.createdAt')) AS created_at,
    coalesce(as_time(doc, '$.LastChanged'), as_time(doc, '$.lastChanged')) AS changed_at,
    coalesce(as_time(doc, '$.ClosedAt'), as_time(doc, '$.closedAt')) AS closed_at,
    coalesce(as_integer(person, '$.ContactId'), as_integer(person, '$.contactId')) AS contact_id,
    coalesce(as_integer(person, '$.PersonId'), as_integer(person, '$.personId')) AS person_id,
    coalesce(as_integer(category, '$.TicketCategoryId'), as_integer(category, '$.ticketCategoryId'))
        AS category_id,
    as_text(custom, '$.x_kategori') AS support_category,
    coalesce(as_json(doc, '$.TicketMessages'), as_json(doc, '$.ticketMessages')) AS messages
FROM parts
