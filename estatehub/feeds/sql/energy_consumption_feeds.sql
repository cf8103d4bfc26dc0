SELECT
    series,
    CASE series
        WHEN 'energy'
            THEN concat(building_id, '-', meter_id, '-', mnd, '-', reading_type, '-', unit)
        WHEN 'adjusted_energy' THEN concat(building_id, '-', reading_type, '-', unit, '-', mnd)
        ELSE concat(building_id, '-', reading_type, '-', unit, '-', mnd, '-', customer_number)
    END AS id,
    building_id, meter_id, customer_number, mnd, reading_type, unit, amount
FROM meter_readings
WHERE series IN ('energy', 'adjusted_energy', 'customer_energy')
QUALIFY seq = max(seq) OVER (PARTITION BY series, id) AND building_id IS NOT NULL AND unit != 'C'
