WITH cleaned AS (
    SELECT * REPLACE (
        IF(classification IS NULL, NULL, nullif(trim(split_part(classification, '"', 1), ' '), ''))
            AS classification
    )
    FROM vendor_assessment WHERE trim(vendor_id, ' ') != ''
),
classes AS (
    SELECT lower(trim(code, ' ')) AS label, as_flag(doc, '$.aktiv') AS class_active
    FROM listed_codes WHERE list_name = 'vendor_class'
    QUALIFY code = min(code) OVER (PARTITION BY label)
)
SELECT
    vendor_id,
    nullif(trim(a.name, ' '), '') AS name,
    nullif(trim(as_text(vendor, '$.gate_adresse'), ' '), '') AS address_road,
    nullif(trim(as_text(vendor, '$.kontakt_tlf'), ' '), '') AS phone,
    nullif(trim(c.email, ' '), '') AS email,
    classification,
    coalesce(bare_org_number(organisasjonsnummer), bare_org_number(c.orgnr)) AS org_number,
    NOT coalesce(
        blocked OR in_liquidation OR sanctioned OR stop OR aktiv ILIKE 'nei'
            OR engangsleverandor ILIKE 'ja' OR NOT class_active,
        false
    ) AS is_active,
    classification IS NOT NULL AND class_active IS NULL AS unknown_class
FROM cleaned a
JOIN erp_vendors USING (vendor_id)
JOIN crm_contacts c USING (contact_id)
LEFT JOIN classes ON label = lower(classification)
