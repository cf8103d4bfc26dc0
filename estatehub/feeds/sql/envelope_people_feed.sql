SELECT
    entity_key AS envelope_id,
    role,
    lower(as_text(item, '$.email')) AS email,
    IF(role = 'eier', md5(concat_ws('_', email, entity_key, 'o')),
       string_split(as_text(item, '$.uid'), '/')[-1]) AS person_key,
    as_text(item, '$.givenName') AS given_name,
    as_text(item, '$.familyName') AS family_name
FROM live_webhooks,
    (VALUES ('eier', '$.owners'), ('mottaker', '$.recipients')) AS roles(role, path),
    unnest(as_list(doc, path)) WITH ORDINALITY AS listed(item, place)
WHERE topic = 'envelope' AND email != ''
QUALIFY row_number() OVER (
    PARTITION BY entity_key, role, email
    ORDER BY IF(role = 'eier', NULL, as_text(item, '$.uid')), place
) = 1
