WITH measured AS (
    SELECT
        record_id AS facility_id,
        as_text(doc, '$.eiendnr') AS eiendnr,
        as_number(doc, '$.energiforbruk') AS energy_use,
        as_number(doc, '$.andelfossilt') AS fossil,
        as_integer(doc, '$.energiskalaid') AS scale,
        lower(as_text(doc, '$.bygningskategori')) AS kind,
        CASE WHEN kind LIKE '%kontor%' THEN 'Kontorbygning'
             WHEN kind LIKE '%forret%' THEN 'Forretningsbygning'
             WHEN kind LIKE '%hotell%' THEN 'Hotellbygning'
             WHEN kind LIKE '%industri%' THEN 'Lett industribygning, verksted'
             WHEN kind LIKE '%skole%' THEN 'Skolebygning'
             WHEN kind LIKE '%barne%' THEN 'Barnehage'
             WHEN kind LIKE '%kultur%' THEN 'Kulturbygning'
             WHEN kind LIKE '%univ%' THEN 'Universitets- og høgskolebygning' END AS category
    FROM polled_records
    WHERE entity = 'facility' AND eiendnr IS NOT NULL AND (energy_use > 0 OR fossil > 0)
),
grades AS (
    SELECT eiendnr, as_text(doc, '$.grade') AS grade, as_number(doc, '$.value') AS threshold
    FROM measured
    JOIN listed_codes ON scale = as_integer(doc, '$.energiskalaid')
        AND category = as_text(doc, '$.buildingcategoryname')
    WHERE list_name = 'energy_threshold' AND energy_use > 0 AND threshold >= energy_use
    QUALIFY row_number() OVER (PARTITION BY eiendnr ORDER BY threshold, grade) = 1
)
SELECT
    facility_id, eiendnr, energy_use, category,
    IF(energy_use != 0, coalesce(grade, 'G'), NULL) AS energy_grade,
    IF(fossil != 0, 5 - len([b FOR b IN [30, 47.5, 65, 82.5] IF fossil <= b]), NULL)::INT
        AS heating_class
FROM measured LEFT JOIN grades USING (eiendnr)
