WITH contacts AS (
    SELECT id, doc, as_text(doc, '$.orgnr') AS orgnr, as_json(doc, '$.userDefinedFields') AS f
    FROM live_webhooks WHERE topic = 'contact' AND id > 0
),
decoded AS (
    SELECT
        *,
        coalesce(as_text(f, '/crm:15'), as_text(f, '/Crm:15'), as_text(f, '/15')) AS vendor,
        coalesce(as_text(f, '/crm:16'), as_text(f, '/Crm:16'), as_text(f, '/16')) AS class,
        coalesce(as_text(f, '/crm:20'), as_text(f, '/Crm:20'), as_text(f, '/20')) AS comment,
        coalesce(as_text(f, '/crm:26'), as_text(f, '/Crm:26'), as_text(f, '/26')) AS assessed,
        coalesce(
            as_text(f, '/crm:16:DisplayText'),
            as_text(f, '/Crm:16:DisplayText'),
            as_text(f, '/16:DisplayText')
        ) AS class_label,
        coalesce(
            as_text(f, '/crm:8:DisplayText'),
            as_text(f, '/Crm:8:DisplayText'),
            as_text(f, '/8:DisplayText')
        ) AS place_label
    FROM contacts
)
SELECT
    id AS contact_id,
    nullif(digits_of(vendor), '0') AS vendor_number,
    as_text(doc, '$.nameDepartment') AS name_department,
    IF(orgnr != '', bare_org_number(orgnr), 'uuid-' || id) AS org_key,
    digits_of(class) AS class_code,
    regexp_replace(regexp_replace(class_label, '^NO:"', ''), '";$', '') AS classification,
    regexp_replace(regexp_replace(place_label, '^NO:"', ''), '";$', '') AS location,
    comment,
    IF(assessed LIKE '[%]' AND assessed NOT LIKE '%/0001 %',
       try_strptime(assessed, '[D:%m/%d/%Y %H:%M:%S.%n]'), NULL)::TIMESTAMP::TIMESTAMPTZ
        AS reviewed_at
FROM decoded
WHERE vendor_number IS NOT NULL OR (class != '[I:0]' AND orgnr != '')
