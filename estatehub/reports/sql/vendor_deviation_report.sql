WITH companies AS (
    SELECT
        *, IF(trim(organisation_id, ' ') != '', organisation_id, NULL) AS vendor_id,
        count(*) OVER (PARTITION BY organisation_id) AS holders
    FROM paged_poll_sync
),
items AS (
    SELECT
        company_id, lower(trim(as_text(item, '$.name'), ' ')) AS label,
        as_text(item, '$.values[0].text') AS actual
    FROM companies,
        unnest(as_list(user_defined_fields, '$.items')) WITH ORDINALITY AS listed(item, place)
    QUALIFY place = min(place) OVER (PARTITION BY company_id, label)
),
wishes AS (
    SELECT
        vendor_id,
        unnest(['Klassifisering', 'Org.nr.', 'Lokasjon', 'Vurderingskommentar']) AS field,
        unnest([
            d.classification, org_number, nullif(trim(split_part(location, '"', 1), ' '), ''),
            nullif(trim(comment, ' '), '')
        ]) AS wish
    FROM vendor_desired_state d
    JOIN vendor_assessment USING (vendor_id)
    JOIN crm_vendor_contacts USING (contact_id)
),
compared(company_id, field, wish, actual, is_writable) AS (
    SELECT c.company_id, field, wish, actual, label IS NOT NULL
    FROM companies c
    JOIN wishes USING (vendor_id)
    LEFT JOIN items i ON i.company_id = c.company_id AND label = lower(field)
    UNION ALL
    SELECT
        company_id, unnest(['name', 'is_active']), unnest([d.name, d.is_active::VARCHAR]),
        unnest([c.name, c.is_active::VARCHAR]), true
    FROM companies c JOIN vendor_desired_state d USING (vendor_id)
),
findings AS (
    SELECT
        company_id,
        list(field ORDER BY field) FILTER (is_writable) AS differing,
        list(field ORDER BY field) FILTER (NOT is_writable) AS unwritable
    FROM compared WHERE wish IS NOT NULL AND wish IS DISTINCT FROM actual
    GROUP BY company_id
)
SELECT
    c.company_id,
    vendor_id,
    CASE WHEN c.company_id IS NULL THEN 'not_created' WHEN vendor_id IS NULL THEN 'unlinked'
         WHEN holders > 1 THEN 'ambiguous' WHEN d.vendor_id IS NULL THEN 'unknown_vendor'
         WHEN f.company_id IS NULL THEN 'in_sync' ELSE 'deviating' END AS status,
    coalesce(differing, []) AS differing,
    coalesce(unwritable, []) AS unwritable
FROM companies c
FULL JOIN vendor_desired_state d USING (vendor_id)
LEFT JOIN findings f ON f.company_id = c.company_id AND holders = 1
