SELECT
    concat(building_id, '-', meter_id, '-', mnd, '-', reading_type, '-', unit) AS id,
    building_id, mnd,
    IF(reading_type LIKE '(Ingen%', reading_type, reading_type[:4]) AS type_code,
    IF(reading_type LIKE '(Ingen%', reading_type, reading_type[6:]) AS description,
    amount
FROM meter_readings
WHERE series = 'waste' AND reading_type != '(No chapter)'
QUALIFY seq = max(seq) OVER (PARTITION BY id) AND building_id IS NOT NULL
