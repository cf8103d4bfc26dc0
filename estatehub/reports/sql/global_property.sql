SELECT
    building_id, has_department, department_name, building_name, parcel_name, owner_id, owner_name,
    owner_orgnr, facility_id, image_link, total_area, vacant_area, energy_grade, heating_class
FROM merged_properties
