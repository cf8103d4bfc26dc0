SELECT
    project_id, name AS project_name, building_id, owner_name, owner_orgnr,
    as_text(building, '$.adresse') AS address,
    as_text(facility, '$.GnrBnr') AS parcel_number
FROM global_project LEFT JOIN merged_properties ON building_id = left(name, 6)
WHERE project_id != 0 AND project_type ILIKE '%property%'
