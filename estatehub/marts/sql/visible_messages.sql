WITH embedded AS (
    SELECT
        coalesce(as_integer(m, '$.EjMessageId'), as_integer(m, '$.ejMessageId')) AS id,
        ticket_id,
        coalesce(as_text(m, '$.Slevel'), as_text(m, '$.slevel')) AS level,
        coalesce(as_text(m, '$.HtmlBody'), as_text(m, '$.htmlBody')) AS html,
        coalesce(as_text(m, '$.Body'), as_text(m, '$.body')) AS plain,
        coalesce(as_time(m, '$.CreatedAt'), as_time(m, '$.createdAt')) AS written,
        coalesce(as_json(m, '$.CreatedBy'), as_json(m, '$.createdBy')) AS writer,
        coalesce(as_json(m, '$.Attachments'), as_json(m, '$.attachments')) AS files
    FROM live_tickets, unnest(as_list(messages, '$')) WITH ORDINALITY AS listed(m, place)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY level IS DISTINCT FROM 'Internal', ticket_id, place
    ) = 1
)
SELECT
    id AS message_id,
    coalesce(e.ticket_id, as_integer(doc, '$.ticketId')) AS ticket_id,
    coalesce(e.html, as_text(doc, '$.htmlBody')) AS html,
    coalesce(e.plain, as_text(doc, '$.body')) AS plain,
    coalesce(written, as_time(doc, '$.createdAt'), to_timestamp(0)) AS created_at,
    coalesce(
        as_integer(writer, '$.PersonId'), as_integer(writer, '$.personId'),
        as_integer(doc, '$.personId')
    ) AS person_id,
    coalesce(files, as_json(doc, '$.ticketAttachments')) AS attachments
FROM embedded e FULL JOIN (SELECT * FROM current_webhooks WHERE topic = 'ticket_message') USING (id)
WHERE coalesce(level, as_text(doc, '$.slevel')) != 'Internal' AND is_deleted IS NOT TRUE
