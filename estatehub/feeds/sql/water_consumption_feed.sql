SELECT
    concat(building_id, '-', mnd) AS id,
    building_id, meter_id, mnd, reading_type, unit, amount,
    count(DISTINCT [concat(meter_id), concat(reading_type), concat(unit)]) OVER (PARTITION BY id)
        AS candidates
FROM meter_readings
WHERE series = 'water' AND building_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY id)
