-- The merged customers as they stood at each cutoff: every month's end, and the end of time.
WITH cutoffs AS (
    SELECT date_trunc('month', received_at) + INTERVAL 1 MONTH AS cutoff FROM webhook_events
    UNION SELECT TIMESTAMPTZ '2025-10-01 00:00:00Z'
    UNION SELECT TIMESTAMPTZ 'infinity'
),
pushed AS (
    SELECT * FROM cutoffs JOIN pushed_contact_values ON received_at < cutoff
    QUALIFY seq = max(seq) OVER (PARTITION BY cutoff, contact_id) AND usable
),
polled AS MATERIALIZED (
    SELECT
        id AS contact_id,
        as_text(doc, '$.number') AS number,
        as_text(doc, '$.nameDepartment') AS name_department,
        as_text(doc, '$.orgnr') AS orgnr,
        as_text(doc, '$.category') AS category,
        as_text(doc, '$.country') AS country,
        as_time(doc, '$.updatedDate') AS updated
    FROM polled_records WHERE entity = 'contact' AND id > 0 AND trim(name_department, ' ') != ''
),
erp AS MATERIALIZED (
    SELECT
        record_id AS kundenummer,
        as_text(doc, '$.navn') AS erp_name,
        as_text(doc, '$.by') AS erp_city,
        as_text(doc, '$.kontakt_epost') AS erp_email,
        as_text(doc, '$.kontakt_tlf') AS erp_phone,
        as_text(doc, '$.mva_nummer') AS erp_vat_number,
        as_text(doc, '$.adresse') AS adresse,
        as_text(doc, '$.gate_adresse') AS gate_adresse,
        as_text(doc, '$.postnummer') AS postnummer,
        as_text(doc, '$.region_id') AS region_id,
        as_text(doc, '$.kundegruppe') AS kundegruppe
    FROM polled_records WHERE entity = 'customer'
),
contacts AS (
    SELECT
        cutoff, contact_id,
        coalesce(nullif(w.number, ''), nullif(p.number, '')) AS kundenummer,
        coalesce(w.name_department, p.name_department) AS name_department,
        coalesce(nullif(w.orgnr, ''), nullif(p.orgnr, '')) AS orgnr,
        coalesce(nullif(w.category, ''), nullif(p.category, '')) AS category,
        p.category AS polled_category,
        coalesce(nullif(w.country, ''), nullif(p.country, '')) AS country,
        coalesce(w.updated, p.updated) AS updated,
        department, crm_email, crm_city, crm_phone
    FROM pushed w FULL JOIN (SELECT * FROM cutoffs, polled) p USING (cutoff, contact_id)
)
SELECT
    *,
    coalesce(erp_name, name_department) AS navn,
    coalesce(erp_city, crm_city) AS city,
    coalesce(erp_email, crm_email) AS email,
    coalesce(erp_phone, crm_phone) AS phone,
    coalesce(erp_vat_number, orgnr) AS vat_number,
    contact_id IS NOT NULL AND coalesce(category, '') NOT LIKE '%Utgått%' AS is_published
FROM contacts FULL JOIN (SELECT * FROM cutoffs, erp) USING (cutoff, kundenummer)
