SELECT
    'leasing' AS feed, building_id, owner_name AS name,
    coalesce(as_text(facility, '$.adresse'), as_text(building, '$.adresse')) AS address,
    as_text(owner, '$.firma_adresse') || ', ' || as_text(owner, '$.firma_postnummer') || ' '
        || as_text(owner, '$.firma_sted') AS postal_address,
    energy_use
FROM merged_properties
WHERE as_text(building, '$.firma_id') != ''
    AND coalesce(as_text(building, '$.bygg_type'), as_text(department, '$.byggtype'))
        IN ('Handel', 'Kontor')
UNION ALL
SELECT
    'search', building_id, coalesce(building_name, parcel_name, facility_name) AS name,
    coalesce(as_text(building, '$.adresse'), as_text(facility, '$.adresse')),
    NULL, energy_use
FROM merged_properties WHERE length(building_id) >= 6 AND name IS NOT NULL
