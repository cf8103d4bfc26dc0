SELECT
    concat(
        grunn_id, '-', as_text(doc, '$.sone_id'), '-', as_text(doc, '$.leieobjekt_id'), '-',
        areal_type, '-', kontrakt_id
    ) AS id,
    upper(IF(bygg_id = '-', grunn_id, bygg_id)) AS building_id,
    areal_type, vacant AS vacant_area, price AS market_price, physical AS physical_area
FROM lettable_areas
WHERE kontrakt_id = '-' AND areal_type NOT IN ('EFA', 'BFA', 'MFA', 'NRA')
QUALIFY record_id = min(record_id) OVER (PARTITION BY id)
