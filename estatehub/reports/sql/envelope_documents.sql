SELECT
    entity_key AS envelope_id,
    (place - 1)::INT AS position,
    as_text(item, '$.uid') AS uid,
    replace(replace(uid, '/documents/', ''), '/envelopes/', '') AS signing_key,
    as_text(item, '$.name') AS name,
    list_max([as_time(s, '$.date') FOR s IN as_list(item, '$.signatures')]) AS signed_at,
    lower(coalesce(as_text(doc, '$.owner'), as_text(doc, '$.owners[0].email'))) AS owner,
    as_time(doc, '$.created') AS created_at,
    as_time(doc, '$.modified') AS modified_at
FROM live_webhooks, unnest(as_list(doc, '$.documents')) WITH ORDINALITY AS listed(item, place)
WHERE topic = 'envelope' AND uid != ''
