-- Projects and sales with the record of each channel side by side.
SELECT
    entity, id,
    IF(p.id IS NULL, 'webhook', 'poller') AS source,
    p.doc AS polled,
    w.doc AS pushed
FROM (SELECT * FROM polled_records WHERE id IS NOT NULL) p
FULL JOIN (SELECT topic AS entity, id, doc FROM current_webhooks) w USING (entity, id)
WHERE entity IN ('project', 'sale')
