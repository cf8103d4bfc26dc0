WITH files AS (
    SELECT *, coalesce(as_text(a, '$.Name'), as_text(a, '$.name')) AS name
    FROM visible_messages, unnest(as_list(attachments, '$')) WITH ORDINALITY AS listed(a, place)
)
SELECT
    coalesce(as_integer(a, '$.AttachmentId'), as_integer(a, '$.attachmentId')) AS attachment_id,
    message_id,
    coalesce(as_text(a, '$.ContentType'), as_text(a, '$.contentType')) AS content_type,
    basic_plane(name) AS file_name,
    round(coalesce(as_number(a, '$.AttSize'), as_number(a, '$.attSize')))::BIGINT AS file_size,
    created_at
FROM files
WHERE attachment_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY attachment_id ORDER BY message_id, place) = 1
