SELECT
    building_id,
    coalesce(department_name, building_name, facility_name) AS name,
    coalesce(as_text(facility, '$.adresse'), as_text(building, '$.adresse')) AS address,
    lower(as_text(building, '$.forvalter_epost')) AS manager_email,
    region, energy_use, energy_grade, heating_class,
    TRY_CAST(digits_of(complex) AS INT) AS complex_number,
    coalesce(p.total_area, 0) AS total_area,
    coalesce(p.vacant_area, 0) AS vacant_area,
    rtrim(rtrim(coalesce(p.total_area, 0)::VARCHAR::DECIMAL(38, 2)::VARCHAR, '0'), '.')
        AS area_text,
    has_department AS in_portal
FROM merged_properties p LEFT JOIN landlord_regions ON code = as_text(department, '$.firma_id')
