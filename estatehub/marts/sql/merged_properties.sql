-- One row per building, with the whole record of each source that describes it.
WITH erp AS (
    SELECT
        record_id AS building_id,
        bool_or(entity = 'department') AS has_department,
        bool_or(entity = 'building') AS has_building,
        any_value(doc) FILTER (entity = 'department') AS department,
        any_value(doc) FILTER (entity = 'building') AS building,
        any_value(doc) FILTER (entity = 'parcel') AS parcel
    FROM polled_records GROUP BY record_id HAVING has_department OR has_building
),
owners AS (
    SELECT as_text(doc, '$.bygg_id') AS owned, record_id AS owner_id, doc AS owner
    FROM polled_records WHERE entity = 'building_owner'
    QUALIFY record_id = min(record_id) OVER (PARTITION BY owned)
),
facilities AS (
    SELECT DISTINCT trim(piece, ' ') AS covered, record_id AS facility_id, doc AS facility
    FROM polled_records, unnest(string_split(as_text(doc, '$.eiendnr'), ',')) AS listed(piece)
    WHERE entity = 'facility'
    QUALIFY record_id = min(record_id) OVER (PARTITION BY covered)
),
images AS (
    SELECT
        lower(as_text(doc, '$.byggNavnId')) AS pictured,
        as_text(doc, '$.bildearkivLink') AS image_link
    FROM polled_records WHERE entity = 'facility_image' AND image_link NOT LIKE '%/'
    QUALIFY record_id = max(record_id) OVER (PARTITION BY pictured)
),
grades AS (
    SELECT eiendnr, energy_grade, heating_class FROM building_energy_grades
    QUALIFY facility_id = min(facility_id) OVER (PARTITION BY eiendnr)
)
SELECT
    *,
    as_text(department, '$.bygg') AS department_name,
    as_text(building, '$.bygg_navn') AS building_name,
    as_text(parcel, '$.navn') AS parcel_name,
    as_text(owner, '$.firma_navn') AS owner_name,
    as_text(owner, '$.orgnummer') AS owner_orgnr,
    as_text(facility, '$.byggNavn') AS facility_name,
    as_text(facility, '$.kompleksnr') AS complex,
    coalesce(as_number(facility, '$.energiforbruk'), 0) AS energy_use
FROM erp
LEFT JOIN owners ON owned = IF(has_building, building_id, NULL)
LEFT JOIN facilities ON covered = building_id
LEFT JOIN images ON pictured = lower(facility_id)
LEFT JOIN building_area_totals ON bygg_id = building_id
LEFT JOIN grades ON eiendnr = building_id
