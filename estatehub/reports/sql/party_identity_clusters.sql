WITH RECURSIVE links AS (
    SELECT contact_id, unnest(['number ' || kundenummer, 'org ' || bare_org_number(orgnr)]) AS link
    FROM merged_customers WHERE contact_id IS NOT NULL
),
bridges AS (SELECT DISTINCT a.link, b.link AS onward FROM links a JOIN links b USING (contact_id)),
reach(link, origin) AS (
    SELECT link, min(contact_id) FROM links WHERE link IS NOT NULL GROUP BY link
    UNION
    SELECT onward, origin FROM reach JOIN bridges USING (link)
),
members AS (
    SELECT contact_id, coalesce(min(origin), contact_id) AS cluster_id
    FROM links LEFT JOIN reach USING (link) GROUP BY contact_id
)
SELECT
    contact_id, cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(DISTINCT kundenummer) OVER (PARTITION BY cluster_id) AS customer_numbers
FROM members JOIN merged_customers USING (contact_id)
